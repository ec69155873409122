"""Data-quality assertions over staging, dimensions and facts.

Each check returns its violations; an empty result passes.  The report
turns the 23 assertions into one failure count each and runs them as one
Spark job: not-null counts of one relation share a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls) for every column, from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)").select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their
    count ``n``.  Partial aggregation absorbs a hot value before the shuffle."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` in the parent.
    NULL keys are filtered first: an anti join would keep them."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


def daily_volume(stg_c: DataFrame, date_col: str = "received_date") -> DataFrame:
    """Complaints per non-NULL date, with the previous date that had
    complaints and its count.

    The window is global, but it runs after the aggregation: one row per
    calendar day with complaints, so its size is bounded by the calendar
    span, not by the number of complaints.
    """
    daily = (
        stg_c.where(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).alias("received_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.orderBy("received_date")
    return daily.select(
        "received_date",
        "n",
        F.lag("received_date").over(w).alias("prev_date"),
        F.lag("n").over(w).alias("prev_n"),
    )


def volume_spikes(volume: DataFrame, factor: float = 10) -> DataFrame:
    """Dates whose count strictly exceeds ``factor`` times the previous
    date's; the first date never fails."""
    return volume.where(F.col("prev_n").isNotNull() & (F.col("n") > F.lit(factor) * F.col("prev_n"))).select(
        "received_date", "n", "prev_n"
    )


def check_volume_spike(stg_c: DataFrame, factor: float = 10, date_col: str = "received_date") -> DataFrame:
    """Received dates whose complaint count exceeds ``factor`` times the
    count on the previous date with complaints."""
    return volume_spikes(daily_volume(stg_c, date_col), factor)


def vehicle_volume_spikes(fact_c: DataFrame, factor: float = 10) -> DataFrame:
    """Per vehicle, received dates whose complaint count strictly exceeds
    ``factor`` times the count on that vehicle's previous date with
    complaints.  The window is partitioned by vehicle and holds one row per
    date with complaints, so a hot vehicle adds dates, not rows."""
    daily = fact_c.groupBy("vehicle_id", F.col("date_id").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("vehicle_id").orderBy("received_date")
    series = daily.select(
        "vehicle_id",
        "received_date",
        "n",
        F.lag("received_date").over(w).alias("prev_date"),
        F.lag("n").over(w).alias("prev_n"),
    )
    return series.where(F.col("prev_n").isNotNull() & (F.col("n") > F.lit(factor) * F.col("prev_n")))


NOT_NULL = [
    ("stg_recalls", "recall_pk"),
    ("stg_complaints", "complaint_pk"),
    ("dim_vehicle", "vehicle_id"),
    ("dim_component", "component_id"),
    ("dim_date", "date_id"),
    ("fact_recalls", "recall_pk"),
    ("fact_recalls", "vehicle_id"),
    ("fact_complaints", "complaint_pk"),
    ("fact_complaints", "vehicle_id"),
]
UNIQUE = [
    ("stg_recalls", "recall_pk"),
    ("stg_complaints", "complaint_pk"),
    ("dim_vehicle", "vehicle_id"),
    ("dim_component", "component_id"),
    ("dim_date", "date_id"),
    ("fact_recalls", "recall_pk"),
    ("fact_complaints", "complaint_pk"),
]
RELATIONSHIPS = [
    ("fact_recalls", "vehicle_id", "dim_vehicle", "vehicle_id"),
    ("fact_recalls", "component_id", "dim_component", "component_id"),
    ("fact_recalls", "date_id", "dim_date", "date_id"),
    ("fact_complaints", "vehicle_id", "dim_vehicle", "vehicle_id"),
    ("fact_complaints", "component_id", "dim_component", "component_id"),
    ("fact_complaints", "date_id", "dim_date", "date_id"),
]


def _rows(totals: DataFrame, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into report rows (relation, test,
    column_name, failures), one per (relation, test, column, total column)."""
    entries = [
        F.struct(
            F.lit(rel).alias("relation"),
            F.lit(test).alias("test"),
            F.lit(col).alias("column_name"),
            F.coalesce(F.col(total), F.lit(0)).cast("bigint").alias("failures"),
        )
        for rel, test, col, total in rows
    ]
    return totals.select(F.inline(F.array(*entries)))


def key_checks(df: DataFrame, relation: str, key: str, not_null: list[str]) -> DataFrame:
    """Not-null and unique on ``key`` and not-null on the other columns, from
    one aggregation grouped on the key (partial counts before the shuffle)."""
    extra = [c for c in not_null if c != key]
    per_value = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in extra]
    )
    totals = per_value.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("_key_nulls"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_dups"),
        *[F.sum(f"_null_{c}").alias(f"_nulls_{c}") for c in extra],
    )
    rows = [(relation, "not_null", key, "_key_nulls"), (relation, "unique", key, "_dups")]
    rows += [(relation, "not_null", c, f"_nulls_{c}") for c in extra]
    return _rows(totals, rows)


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``col`` that no parent row has, with their number of
    rows.  Rows are counted per value first, so a frequent value meets the
    join as one row."""
    counts = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    keys = parent.select(F.col(field).alias("_parent"))
    return counts.join(keys, counts[col] == keys["_parent"], "left_anti")


def orphan_checks(child: DataFrame, relation: str, links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Relationship checks of one child relation: the rows of non-NULL keys
    without a match in their parent."""
    report = None
    for col, parent, field in links:
        failures = orphan_keys(child, col, parent, field).agg(F.sum("n_rows").alias("_orphans"))
        rows = _rows(failures, [(relation, "relationships", col, "_orphans")])
        report = rows if report is None else report.unionByName(rows)
    return report


def quality_report(models: dict[str, DataFrame], spike_factor: float = 10) -> DataFrame:
    """Failure count for each of the 23 assertions: 9 not-null, 7 unique,
    6 relationships and the complaint volume spike.

    Each relation is scanned once for its key checks and each fact once
    more for its relationships, instead of once per assertion.
    """
    parts: list[DataFrame] = []
    for rel, key in UNIQUE:
        cols = [c for r, c in NOT_NULL if r == rel]
        parts.append(key_checks(models[rel], rel, key, cols))
    for child in ("fact_recalls", "fact_complaints"):
        links = [(col, models[parent], field) for c, col, parent, field in RELATIONSHIPS if c == child]
        parts.append(orphan_checks(models[child], child, links))
    spikes = check_volume_spike(models["stg_complaints"].select("received_date"), spike_factor)
    parts.append(
        _rows(spikes.agg(F.count(F.lit(1)).alias("_spikes")), [("stg_complaints", "volume_spike", "received_date", "_spikes")])
    )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def relationship_violations(models: dict[str, DataFrame]) -> DataFrame:
    """(relation, column_name, key_value, n_rows) for every non-NULL foreign
    key value absent from its dimension; dates rendered yyyy-MM-dd."""
    parts = []
    for child, col, parent, field in RELATIONSHIPS:
        parts.append(
            orphan_keys(models[child], col, models[parent], field).select(
                F.lit(child).alias("relation"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("key_value"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
