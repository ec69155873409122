"""Staging relations and the star schema.

stg_* clean and deduplicate the stored raw tables; the dimensions collect
every vehicle and component named by either feed; the facts keep dated
rows and hash their own dimension keys, so building them needs no join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitymart.functions.scalars import blank_to_null, component_id, normalize_component, utc_ntz, vehicle_id
from qualitymart.operators.merge import latest_per_key


def stg_complaints(raw: DataFrame) -> DataFrame:
    """Cleaned, normalised complaints: one row per complaint_pk, the row with
    the latest ingested_at."""
    return clean_complaints(latest_per_key(raw, "complaint_pk", [F.col("ingested_at").desc_nulls_last()]))


def clean_complaints(rows: DataFrame) -> DataFrame:
    """Blank text becomes NULL (trimming spaces only); the component keeps its
    cleaned spelling and gains a normalised one."""
    component_raw = blank_to_null(F.col("component"))
    return rows.select(
        "complaint_pk",
        "source",
        "source_id",
        blank_to_null(F.col("odi_number")).alias("odi_number"),
        blank_to_null(F.col("make")).alias("make"),
        blank_to_null(F.col("model")).alias("model"),
        F.col("model_year").cast("int").alias("model_year"),
        component_raw.alias("component_raw"),
        normalize_component(component_raw).alias("component_norm"),
        F.col("incident_date").cast("date").alias("incident_date"),
        F.col("received_date").cast("date").alias("received_date"),
        blank_to_null(F.col("state")).alias("state"),
        utc_ntz("ingested_at").alias("ingested_at"),
        "raw_payload",
    )


def stg_recalls(raw: DataFrame) -> DataFrame:
    """Cleaned, normalised recalls: one row per recall_pk, latest ingested_at."""
    return clean_recalls(latest_per_key(raw, "recall_pk", [F.col("ingested_at").desc_nulls_last()]))


def clean_recalls(rows: DataFrame) -> DataFrame:
    """Recalls cleaned as complaints are."""
    component_raw = blank_to_null(F.col("component"))
    return rows.select(
        "recall_pk",
        "source",
        "source_id",
        blank_to_null(F.col("make")).alias("make"),
        blank_to_null(F.col("model")).alias("model"),
        F.col("model_year").cast("int").alias("model_year"),
        component_raw.alias("component_raw"),
        normalize_component(component_raw).alias("component_norm"),
        F.col("report_date").cast("date").alias("report_date"),
        utc_ntz("ingested_at").alias("ingested_at"),
        "raw_payload",
    )


_VEHICLE = ["make", "model", "model_year"]


def dim_vehicle(stg_c: DataFrame, stg_r: DataFrame) -> DataFrame:
    """Every distinct (make, model, model_year) with a make, from both feeds,
    dated or not.  Each side is de-duplicated before the union so the
    shuffle carries distinct vehicles only."""
    c = stg_c.where(F.col("make").isNotNull()).select(*_VEHICLE).distinct()
    r = stg_r.where(F.col("make").isNotNull()).select(*_VEHICLE).distinct()
    vehicles = c.unionByName(r).distinct()
    return vehicles.select(
        vehicle_id(F.col("make"), F.col("model"), F.col("model_year")).alias("vehicle_id"), *_VEHICLE
    )


def dim_component(stg_r: DataFrame, stg_c: DataFrame) -> DataFrame:
    """Every distinct non-NULL normalised component name from both feeds."""
    r = stg_r.where(F.col("component_norm").isNotNull()).select(F.col("component_norm").alias("n")).distinct()
    c = stg_c.where(F.col("component_norm").isNotNull()).select(F.col("component_norm").alias("n")).distinct()
    names = r.unionByName(c).distinct()
    return names.select(component_id(F.col("n")).alias("component_id"), F.col("n").alias("component_name"))


def fact_recalls(stg_r: DataFrame) -> DataFrame:
    """Dated recalls with hashed vehicle and component keys; date_id is the
    report date."""
    return stg_r.where(F.col("report_date").isNotNull()).select(
        "recall_pk",
        vehicle_id(F.col("make"), F.col("model"), F.col("model_year")).alias("vehicle_id"),
        component_id(F.col("component_norm")).alias("component_id"),
        F.col("report_date").alias("date_id"),
        "source",
        "source_id",
        "component_raw",
        "component_norm",
        "ingested_at",
    )


def fact_complaints(stg_c: DataFrame) -> DataFrame:
    """Dated complaints with hashed vehicle and component keys; date_id is
    the received date, not the incident date."""
    return stg_c.where(F.col("received_date").isNotNull()).select(
        "complaint_pk",
        vehicle_id(F.col("make"), F.col("model"), F.col("model_year")).alias("vehicle_id"),
        component_id(F.col("component_norm")).alias("component_id"),
        F.col("received_date").alias("date_id"),
        "odi_number",
        "state",
        "source",
        "source_id",
        "component_raw",
        "component_norm",
        "ingested_at",
    )


def dim_date(fact_r: DataFrame, fact_c: DataFrame) -> DataFrame:
    """One row per calendar day from the earliest to the latest fact date.

    The bounds come from a two-row partial aggregate; the exploded range is
    bounded by the calendar span of the facts, not by their row count.
    """
    dates = fact_r.select("date_id").unionByName(fact_c.select("date_id"))
    bounds = dates.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_id")
    )


def build_models(
    raw_complaints: DataFrame,
    raw_recalls: DataFrame,
    materialize: Callable[[list[DataFrame]], list[DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """All staging relations, dimensions and facts, keyed by name.

    With ``materialize`` (which stores frames, for example as tables in the
    shared folder, and returns them read back) the staging relations are
    de-duplicated once, without their payload, and every dimension, fact and
    check reads that result instead of repeating the de-duplication
    shuffle.  Their ``raw_payload`` is then absent.
    """
    sc = stg_complaints(raw_complaints)
    sr = stg_recalls(raw_recalls)
    if materialize is not None:
        sc, sr = materialize([sc.drop("raw_payload"), sr.drop("raw_payload")])
    fr = fact_recalls(sr)
    fc = fact_complaints(sc)
    return {
        "stg_recalls": sr,
        "stg_complaints": sc,
        "dim_vehicle": dim_vehicle(sc, sr),
        "dim_component": dim_component(sr, sc),
        "dim_date": dim_date(fr, fc),
        "fact_recalls": fr,
        "fact_complaints": fc,
    }
