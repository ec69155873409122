"""What recall campaigns cover, held against complaints.

Both sides meet on a vehicle (make, model and model year, by stripped upper-case
names) and a component (the normalised name up to its first colon).  Complaints are
counted per day, and repeated recall records and listings dropped, before anything is
joined, so a vehicle with very many complaints adds at most one row a day to a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymart.functions.scalars import blank_to_null, normalize_component, strip_text
from qualitymart.operators.records import map_recalls
from qualitymart.sources.landed import read_pages

VEHICLE = ["make", "model", "model_year"]
PART = [*VEHICLE, "component"]


def _named_vehicles(rows: DataFrame) -> DataFrame:
    """Rows with their vehicle's names as they are compared; those without one go."""
    named = rows.withColumns({c: F.upper(strip_text(F.col(c))) for c in ("make", "model")})
    return named.where((F.col("make") != "") & (F.col("model") != "") & F.col("model_year").isNotNull())


def component_group(component: Column) -> Column:
    """The normalised name up to its first colon; NULL when blank."""
    return F.substring_index(normalize_component(blank_to_null(component)), ":", 1)


def dated_complaints(raw_complaints: DataFrame) -> DataFrame:
    """Complaints with a received date, a vehicle and a component, as compared here."""
    rows = _named_vehicles(raw_complaints.where(F.col("received_date").isNotNull()))
    return rows.withColumn("component", component_group(F.col("component"))).where("component IS NOT NULL")


def dated_recalls(recall_pages: DataFrame) -> DataFrame:
    """Distinct (recall_pk, component, report_date) of the feed's records."""
    rows = map_recalls(read_pages(recall_pages), keep=()).select("recall_pk", component_group(F.col("component")).alias("component"), "report_date")
    return rows.where("component IS NOT NULL AND report_date IS NOT NULL").distinct()


def covered_vehicles(campaign_vehicles: DataFrame) -> DataFrame:
    """Distinct (recall_pk, make, model, model_year) that campaigns list."""
    key = F.concat(F.lit("nhtsa:"), strip_text(F.col("campaign_id"))).alias("recall_pk")
    return _named_vehicles(campaign_vehicles).select(key, *VEHICLE).distinct()


def recalled_parts(recall_pages: DataFrame, campaign_vehicles: DataFrame) -> DataFrame:
    """Every vehicle and component that a recall covers, with its report dates."""
    return dated_recalls(recall_pages).join(covered_vehicles(campaign_vehicles), "recall_pk")


def recall_complaint_overlap(raw_complaints: DataFrame, recall_pages: DataFrame, campaign_vehicles: DataFrame) -> DataFrame:
    """Vehicles and components with both recalls and complaints, and the days from
    the first complaint to the first recall (negative if the recall came first)."""
    complaints = dated_complaints(raw_complaints).groupBy(*PART).agg(
        F.count("*").alias("complaints"), F.min("received_date").alias("first_complaint")
    )
    recalls = recalled_parts(recall_pages, campaign_vehicles).groupBy(*PART, "recall_pk").agg(F.min("report_date").alias("report_date"))
    recalls = recalls.groupBy(*PART).agg(F.count("*").alias("recalls"), F.min("report_date").alias("first_recall"))
    return complaints.join(recalls, PART).select(
        *PART, "complaints", "recalls", "first_complaint", "first_recall", F.datediff("first_recall", "first_complaint").alias("days_to_recall")
    )


def _harm(payload: Column) -> Column:
    """Crash, fire and injuries as the payload states them: only JSON true, and JSON
    numbers in digits, count.  Texts and other numbers do not convert."""
    return F.from_json(payload, "struct<crash: boolean, fire: boolean, numberOfInjuries: bigint>", {"mode": "PERMISSIVE"})


def open_defects(raw_complaints: DataFrame, recall_pages: DataFrame, campaign_vehicles: DataFrame) -> DataFrame:
    """Vehicles and components with crash, fire or injury complaints received after
    the latest recall that covers them (not on its day), or that none covers."""
    harm = dated_complaints(raw_complaints).select(*PART, "received_date", _harm(F.col("raw_payload")).alias("harm"))
    daily = harm.groupBy(*PART, "received_date").agg(
        F.count("*").alias("complaints"),
        F.count_if(F.col("harm.crash")).alias("crashes"),
        F.count_if(F.col("harm.fire")).alias("fires"),
        F.sum(F.when(F.col("harm.numberOfInjuries") > 0, F.col("harm.numberOfInjuries")).otherwise(0)).alias("injuries"),
    )
    latest = recalled_parts(recall_pages, campaign_vehicles).groupBy(*PART).agg(F.max("report_date").alias("last_recall"))
    unanswered = daily.join(latest, PART, "left").where(F.col("last_recall").isNull() | (F.col("received_date") > F.col("last_recall")))
    totals = [F.sum(c).alias(c) for c in ("complaints", "crashes", "fires", "injuries")]
    return unanswered.groupBy(*PART, "last_recall").agg(*totals).where("crashes > 0 OR fires > 0 OR injuries > 0")


def recall_effect(raw_complaints: DataFrame, recall_pages: DataFrame, campaign_vehicles: DataFrame, window: int = 365) -> DataFrame:
    """For each recall that covers a vehicle, complaints about its vehicles and
    components in the ``window`` days before and after its first report date."""
    records, vehicles = dated_recalls(recall_pages), covered_vehicles(campaign_vehicles)
    recalls = records.groupBy("recall_pk").agg(F.min("report_date").alias("report_date")).join(
        vehicles.groupBy("recall_pk").agg(F.count("*").alias("vehicles")), "recall_pk"
    )
    daily = dated_complaints(raw_complaints).groupBy(*PART, "received_date").agg(F.count("*").alias("n"))
    parts = records.select("recall_pk", "component").distinct().join(vehicles, "recall_pk").join(recalls.select("recall_pk", "report_date"), "recall_pk")
    days = F.datediff("received_date", "report_date")
    near = parts.join(daily, PART).where(days.between(-window, window))
    counts = near.groupBy("recall_pk").agg(F.sum(F.when(days < 0, F.col("n"))).alias("before"), F.sum(F.when(days > 0, F.col("n"))).alias("after"))
    latest = raw_complaints.agg(F.max("received_date")).scalar()
    return recalls.join(counts, "recall_pk", "left").select(
        "recall_pk",
        "report_date",
        "vehicles",
        F.coalesce("before", F.lit(0)).alias("complaints_before"),
        F.coalesce("after", F.lit(0)).alias("complaints_after"),
        F.coalesce(latest >= F.date_add("report_date", window), F.lit(False)).alias("complete"),
    )


def first_answers(complaints: DataFrame, recalled: DataFrame) -> DataFrame:
    """Complaints that a recall answers, with the first that does: it covers their vehicle
    and component and was reported on the day they were received or later.

    ``complaints`` are as from ``dated_complaints``, ``recalled`` as from ``recalled_parts``.
    The answer is found once for each day on which a part has complaints, so complaints
    never meet all recalls of their part."""
    asked = complaints.select(*PART, F.col("received_date").alias("day")).distinct()
    recall = F.struct(F.col("day").alias("report_date"), "recall_pk").alias("answer")
    reported = recalled.groupBy(*PART, F.col("report_date").alias("day")).agg(F.min("recall_pk").alias("recall_pk"))
    days = asked.withColumn("asked", F.lit(True)).unionByName(reported.select(*PART, "day", recall), allowMissingColumns=True)
    from_then_on = Window.partitionBy(*PART).orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = days.withColumn("answer", F.min("answer").over(from_then_on)).where("asked AND answer IS NOT NULL")
    answers = answers.select(*PART, F.col("day").alias("received_date"), "answer.recall_pk", "answer.report_date")
    return complaints.join(answers, [*PART, "received_date"]).select("complaint_pk", *PART, "received_date", "recall_pk", "report_date")
