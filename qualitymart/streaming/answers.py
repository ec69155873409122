"""Which recall answered each complaint, kept while both feeds keep landing.

Complaint records and recall pages are read as streams by one query, so one checkpoint
covers both and a batch is applied whole or not at all.  The state holds the latest
version of every complaint, the recall records so far, and the answers.  A batch looks
up its own complaints among all recalls and its own recalls among all complaints.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymart.jobs import run_folder, table
from qualitymart.operators.merge import latest_per_key
from qualitymart.operators.records import map_complaints, map_recalls
from qualitymart.plans.coverage import PART, component_group, covered_vehicles, dated_complaints, first_answers
from qualitymart.sources.landed import explode_pages, is_empty_page
from qualitymart.streaming.merge import StateTable, newest_first, read_landed, run_stream, split_by_batch
from qualitymart.tables import COMPLAINT_RECORDS_COLUMNS, RECALL_PAGES_COLUMNS

_ANSWER_TYPE = (
    "complaint_pk string, make string, model string, model_year int, component string, received_date date, recall_pk string, report_date date"
)


def _complaints(batch: DataFrame) -> DataFrame:
    rows = map_complaints(batch.where("feed = 'complaints'").select("page", "pos", F.col("body").alias("payload")))
    return rows.select("complaint_pk", *PART, "received_date", F.col("page").alias("_page"), F.col("pos").alias("_pos"))


def _recalls(pages: DataFrame) -> DataFrame:
    """(page, recall_pk, component, report_date) of dated records that name a component."""
    rows = map_recalls(explode_pages(pages), keep=("page",)).withColumn("component", component_group(F.col("component")))
    return rows.where("component IS NOT NULL AND report_date IS NOT NULL").select("page", "recall_pk", "component", "report_date").distinct()


def answers_batch(state: StateTable, campaign_vehicles: DataFrame):
    """foreachBatch function that keeps ``state`` for rows of both feeds: ``feed``
    ('complaints' or 'recalls'), ``page``, ``pos`` and ``body``."""
    vehicles = covered_vehicles(campaign_vehicles)

    def answered(complaints: DataFrame, recalls: DataFrame) -> DataFrame:
        recalled = recalls.select("recall_pk", "component", "report_date").distinct().join(vehicles, "recall_pk")
        return first_answers(dated_complaints(complaints), recalled)

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= state.last_epoch():
            return
        snap = state.snapshots.current()
        last_stop = None if snap is None else snap.meta["stop_page"]
        pages = batch.where("feed = 'recalls'").select("page", "body")
        ends = [last_stop, pages.where(is_empty_page(F.col("body"))).agg(F.min("page")).first()[0]]
        stop = min((p for p in ends if p is not None), default=None)
        counts = F.lit(True) if stop is None else F.col("page") < F.lit(stop)

        landed, _ = state.stage(_complaints(batch))
        reported, _ = state.stage(_recalls(pages.where(counts)))
        held = landed.limit(0) if snap is None else state.read("complaints")
        others, earlier = split_by_batch(held, landed, "complaint_pk")
        latest, _ = state.stage(latest_per_key(earlier.unionByName(landed), "complaint_pk", newest_first()))
        complaints = others.unionByName(latest)
        recalls = reported if snap is None else state.read("recalls").where(counts).unionByName(reported)
        if snap is None or stop != last_stop:  # an earlier end of the feed takes recalls away
            answers = answered(complaints, recalls)
        else:
            kept, _ = split_by_batch(state.read("answers"), landed, "complaint_pk")
            found = kept.unionByName(answered(latest, recalls)).unionByName(answered(others, reported))
            first = F.min(F.struct("report_date", "recall_pk")).alias("first")
            answers = found.groupBy("complaint_pk", *PART, "received_date").agg(first).select(
                "complaint_pk", *PART, "received_date", "first.recall_pk", "first.report_date"
            )
        state.commit({"complaints": complaints, "recalls": recalls, "answers": answers}, epoch, stop_page=stop)

    return process


def stream_recall_answers(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Every complaint that a recall answered, with the first that did and the days it took.

    The result is the same however the two feeds interleave.  A corrected complaint is
    matched anew.  The vehicles that campaigns cover are a fixed table: a run given the
    ``state_dir`` of an earlier one expects the same."""
    folder = state_dir or run_folder(spark, "stream_recall_answers", out_root)
    state = StateTable(spark, f"{folder}/state")

    def landed(name: str, columns: list[tuple[str, str]]) -> DataFrame:
        return read_landed(spark, os.path.join(tables_dir, f"{name}.parquet"), columns, max_files_per_trigger)

    complaints = landed("complaint_records", COMPLAINT_RECORDS_COLUMNS).select(F.lit("complaints").alias("feed"), "page", "pos", F.col("payload").alias("body"))
    recalls = landed("recall_pages", RECALL_PAGES_COLUMNS).select(F.lit("recalls").alias("feed"), "page", F.lit(None).cast("int").alias("pos"), "body")
    process = answers_batch(state, table(spark, tables_dir, "campaign_vehicles"))
    run_stream(complaints.unionByName(recalls), process, f"{folder}/checkpoint").awaitTermination()
    answers = state.read("answers")
    answers = spark.createDataFrame([], _ANSWER_TYPE) if answers is None else answers
    return answers.withColumn("days_waited", F.datediff("report_date", "received_date"))
