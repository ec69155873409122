"""How complaints change, arrive and shift between components over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymart.functions.scalars import utc_ntz
from qualitymart.operators.records import complaint_columns, with_record

#: Columns whose changes are named, in alphabetical order.
TRACKED = ["component", "incident_date", "make", "model", "model_year", "received_date", "state"]


def complaint_history(records: DataFrame) -> DataFrame:
    """Every version of every landed complaint, with the time in which it was current.

    A version is a run of records with the same payload text in arrival order, so a
    return to an earlier text starts a new one.  ``changed`` names the columns whose
    value differs from the version before.  Payloads are compared by their SHA-256;
    they are not shuffled."""
    mapped = with_record(records).select(
        "page", "pos", "landed_at", F.sha2("payload", 256).alias("_text"), *complaint_columns(F.col("landed_at"))
    )
    rows = mapped.select("complaint_pk", "page", "pos", "landed_at", "_text", *TRACKED)
    arrival = Window.partitionBy("complaint_pk").orderBy("page", "pos")
    new = (~F.col("_text").eqNullSafe(F.lag("_text").over(arrival))).cast("int")
    runs = rows.withColumn("_new", new).withColumn("version", F.sum("_new").over(arrival.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy("complaint_pk", F.col("version").cast("int").alias("version")).agg(
        F.count("*").alias("records"), F.min_by(F.struct("page", "pos", "landed_at", *TRACKED), F.struct("page", "pos")).alias("first")
    )
    order = Window.partitionBy("complaint_pk").orderBy("version")
    before = F.lag("first").over(order)
    versions = versions.withColumns({"_before": before, "valid_to": F.lead("first").over(order)["landed_at"]})
    differs = [F.when(~F.col("first")[c].eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in TRACKED]
    changed = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return versions.select(
        "complaint_pk",
        "version",
        "first.page",
        "first.pos",
        F.col("first.landed_at").alias("valid_from"),
        "valid_to",
        "records",
        *[f"first.{c}" for c in ("make", "model", "model_year", "component", "incident_date", "received_date", "state")],
        changed.alias("changed"),
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def arrival_lag(raw_complaints: DataFrame, records: DataFrame) -> DataFrame:
    """For each month of receipt, how many of its complaints had arrived after how
    many months.

    A complaint counts with the received date it has after all records are merged into
    the stored table, and arrives when it was first landed or stored.  One grouping by
    key over both sources gives both."""
    landed = with_record(records).select("page", "pos", utc_ntz("landed_at").alias("seen"), *complaint_columns(F.col("landed_at")))
    stored = raw_complaints.select("complaint_pk", "received_date", utc_ntz("ingested_at").alias("seen"))
    stored = stored.withColumns({"page": F.lit(None).cast("bigint"), "pos": F.lit(None).cast("int")})
    both = stored.unionByName(landed.select(*stored.columns))
    # NULL positions, those of stored rows, are the smallest
    last = F.max_by(F.struct("received_date"), F.struct(F.col("page").isNotNull().alias("landed"), "page", "pos"))
    complaints = both.groupBy("complaint_pk").agg(last["received_date"].alias("received_date"), F.min("seen").alias("seen"))
    month = F.trunc("received_date", "month").alias("received_month")
    lag = (_month_number(F.col("seen")) - _month_number(F.col("received_date"))).cast("int").alias("lag_months")
    counts = complaints.where("received_date IS NOT NULL").groupBy(month, lag).agg(F.count("*").alias("complaints"))
    of_month = Window.partitionBy("received_month")
    arrived = F.sum("complaints").over(of_month.orderBy("lag_months").rowsBetween(Window.unboundedPreceding, 0))
    found = counts.withColumns({"arrived": arrived, "_all": F.sum("complaints").over(of_month)})
    return found.select("received_month", "lag_months", "complaints", "arrived", (F.col("arrived") / F.col("_all")).alias("share"))


def component_share_by_vehicle(stg_complaints: DataFrame) -> DataFrame:
    """Each component's share of a vehicle's complaints per month, and its share in the
    vehicle's latest earlier month with any: 0 if it had none then, NULL in the first
    month."""
    vehicle = ["make", "model", "model_year"]
    month = F.trunc("received_date", "month").alias("month")
    counts = stg_complaints.where("received_date IS NOT NULL").groupBy(*vehicle, month, F.col("component_norm").alias("component")).agg(
        F.count("*").alias("complaints")
    )
    counts = counts.withColumn("_month", _month_number(F.col("month")))
    of_vehicle = Window.partitionBy(*vehicle)
    earlier = of_vehicle.orderBy("_month").rangeBetween(Window.unboundedPreceding, -1)
    whole = of_vehicle.orderBy("_month").rangeBetween(0, 0)
    shares = counts.withColumns({"vehicle_complaints": F.sum("complaints").over(whole), "_earlier": F.max("_month").over(earlier)})
    shares = shares.withColumn("share", F.col("complaints") / F.col("vehicle_complaints"))
    own = Window.partitionBy(*vehicle, "component").orderBy("_month")
    shares = shares.withColumn("_last", F.lag(F.struct("_month", "share")).over(own))
    previous = F.when(F.col("_last._month") == F.col("_earlier"), F.col("_last.share")).when(F.col("_earlier").isNotNull(), 0.0)
    return shares.select(*vehicle, "month", "component", "complaints", "vehicle_complaints", "share", previous.alias("previous_share"))
