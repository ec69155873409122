"""Incremental refresh of the KPI table after the raw tables have changed.

A change can only affect KPI rows of the vehicles it names before and after: counts
and rolling sums live in a vehicle's series, and the vehicle dimension rows of an id
(which label, and may duplicate, that id's rows) come only from records hashing to
that id.  A component label is the normalised name of the fact itself, so it stays as
long as that fact exists.  So the refresh recomputes every series of the changed
vehicles and keeps all other rows; the result equals a full rebuild.

The changed vehicles are found by comparing the raw tables with the versions that the
KPI table was built on, so it does not matter which jobs wrote to them in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.functions.scalars import vehicle_id
from qualitymart.operators.merge import row_changes
from qualitymart.plans import kpis, models

#: A version of the raw complaints and of the raw recalls.
RawTables = tuple[DataFrame, DataFrame]


def _vehicle_id() -> Column:
    return vehicle_id(F.col("make"), F.col("model"), F.col("model_year"))


def touched_vehicles(before: RawTables, after: RawTables) -> DataFrame:
    """Vehicle ids with a different number of rows on any date and component.

    Only the counts that the KPI table is derived from are compared."""
    found = []
    for old, new, clean, date in zip(
        before, after, (models.clean_complaints, models.clean_recalls), ("received_date", "report_date"), strict=True
    ):
        if old is not new:
            found.append(row_changes(kpis.staged_counts(clean(old), date), kpis.staged_counts(clean(new), date)).select(_vehicle_id().alias("vehicle_id")))
    if not found:
        return before[0].select(_vehicle_id().alias("vehicle_id")).limit(0)
    return (found[0] if len(found) == 1 else found[0].unionByName(found[1])).distinct()


def refresh_kpis(
    previous: DataFrame, before: RawTables, after: RawTables, materialize: Callable[[list[DataFrame]], list[DataFrame]]
) -> DataFrame:
    """The KPI table over ``after``, given ``previous`` built over ``before``.

    Pass the same frame twice for a table that has not changed; it is not compared.
    The stored tables have one row per key, so they are not de-duplicated
    again: rows of other vehicles go first, and what is left is aggregated
    once.  ``materialize`` stores the touched vehicles and that aggregate.
    """
    (vehicles,) = materialize([touched_vehicles(before, after)])

    def touched(rows: DataFrame) -> DataFrame:
        return rows.withColumn("vehicle_id", _vehicle_id()).join(vehicles, "vehicle_id", "left_semi")

    fresh = kpis.kpis_from_staging(touched(models.clean_complaints(after[0])), touched(models.clean_recalls(after[1])), materialize)
    kept = previous.select(*kpis.KPI_COLUMNS).join(vehicles, "vehicle_id", "left_anti")
    return kept.select(*kpis.KPI_COLUMNS).unionByName(fresh.select(*kpis.KPI_COLUMNS))
