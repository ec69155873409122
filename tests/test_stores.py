"""Malformed input, lasting stores, incremental refreshes and restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from qualitymart import jobs
from qualitymart.functions.fields import parse_record
from qualitymart.plans import ingest
from qualitymart.sources import landed
from qualitymart.streaming import jobs as stream_jobs
from tests.compare import normalize

AT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
FAILED = (PySparkException, Py4JJavaError)


def _rows(df, columns=None) -> list[tuple]:
    return normalize(tuple(r) for r in df.select(*(columns or df.columns)).collect())


@pytest.mark.parametrize("body", ['[{"a":1}][{"b":2}]', '[{"a":1}] x', '{"a":1}', "null", "", "[1", '[{"a":1}],[]'])
def test_malformed_page_fails(spark, body):
    pages = spark.createDataFrame([(1, body)], "page bigint, body string")
    with pytest.raises(FAILED):
        landed.read_pages(pages).collect()


@pytest.mark.parametrize("payload", ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{}', "{", "nope"])
def test_malformed_record_fails_or_is_null(spark, payload):
    rows = spark.createDataFrame([(payload,)], "payload string")
    with pytest.raises(FAILED):
        rows.select(parse_record("payload")).collect()
    assert rows.select(parse_record("payload", fail_on_malformed=False)).first()[0] is None


def test_text_that_looks_like_a_list_holds_no_records(spark):
    bodies = [(1, '{"results":"[{\\"a\\":1}]"}'), (2, '{"Results":[{"a":1}]}')]
    found = landed.read_envelopes(spark.createDataFrame(bodies, "response_id bigint, body string"))
    assert [r["response_id"] for r in found.collect()] == [2]


def test_reading_pages_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan", "plans only")
    table = jobs.table(spark, sf001, "recall_pages")
    before = len(tracker.getJobIdsForGroup("plan"))
    landed.read_pages(table)
    assert len(tracker.getJobIdsForGroup("plan")) == before


def test_upsert_ranks_the_batch_once(spark, sf001):
    stored = jobs.table(spark, sf001, "raw_complaints")
    batch = stored.withColumns({"page": F.lit(1), "pos": F.lit(1)})
    plan = ingest.merge_complaints(stored, batch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_run_ingest_takes_a_blank_year_as_unset(spark, sf001):
    report = jobs.run_ingest(spark, sf001, model="x", model_year="", ingest_time=AT).first()
    assert report["complaints_skipped"]


def test_runs_build_on_the_same_store(spark, sf001, scratch):
    jobs.upsert_raw(spark, sf001, ingest_time=AT, store=scratch)
    later = AT + dt.timedelta(days=1)
    found = jobs.ingest_envelopes(spark, sf001, ingest_time=later, store=scratch)
    landed_keys = jobs.complaint_keys(spark, sf001).select("complaint_pk").distinct()
    assert landed_keys.join(found, "complaint_pk", "left_anti").count() == 0
    assert {r[0] for r in found.select(F.unix_timestamp("ingested_at")).distinct().collect()} >= {int(AT.timestamp()), int(later.timestamp())}


def _land(spark, folder: str, pages: list[tuple[int, str]]) -> None:
    rows = spark.createDataFrame([(p, AT, b) for p, b in pages], "page bigint, fetched_at timestamp, body string")
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/recall_pages.parquet")


def test_recall_page_after_a_late_empty_page_changes_nothing(spark, sf001, scratch):
    """Page 3 lands before page 2, which is empty; the stream is restarted in between."""
    jobs.table(spark, sf001, "raw_recalls").limit(5).write.parquet(f"{scratch}/raw_recalls.parquet")
    record = lambda key: json.dumps([{"nhtsa_id": key, "manufacturer": "made up for the test"}])
    run = lambda: {r["recall_pk"] for r in stream_jobs.stream_ingest_recalls(spark, scratch, ingest_time=AT, state_dir=f"{scratch}/state").collect()}
    _land(spark, scratch, [(1, record("first"))])
    _land(spark, scratch, [(3, record("third"))])
    assert {"nhtsa:first", "nhtsa:third"} <= run()
    _land(spark, scratch, [(2, "[]")])
    assert "nhtsa:third" not in run() and "nhtsa:first" in run()
    _land(spark, scratch, [(4, record("fourth"))])
    assert "nhtsa:fourth" not in run() and len(run()) == 6
    _land(spark, scratch, [(0, '[{"nhtsa_id": "cut')])
    with pytest.raises(FAILED):
        run()


def test_streams_over_an_empty_folder_are_empty(spark, scratch):
    spark.createDataFrame([], "page bigint, pos int, landed_at timestamp, payload string").write.parquet(f"{scratch}/complaint_records.parquet")
    for job in ("stream_latest_complaints", "stream_daily_complaints", "stream_volume_spikes"):
        assert getattr(stream_jobs, job)(spark, scratch).count() == 0


def test_stream_spikes_match_the_latest_versions(spark, sf001):
    latest = jobs.latest_per_key(spark, sf001)
    dates = jobs.parse_dates(spark, sf001).join(latest.select("page", "pos"), ["page", "pos"], "left_semi")
    days = sorted((r[0], r[1]) for r in dates.where("received_date IS NOT NULL").groupBy("received_date").count().collect())
    want = [(d, n) for (d, n), (_, m) in zip(days[1:], days) if n > 2 * m]
    got = stream_jobs.stream_volume_spikes(spark, sf001, factor=2, max_files_per_trigger=1)
    assert want and _rows(got, ["received_date", "n"]) == normalize(want)
