"""Merges, resumable and streaming ingest, and incremental KPI refresh.

Every continuous or incremental path is checked against the one-shot batch
result it must equal.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from qualitymart import jobs
from qualitymart.plans import models
from qualitymart.streaming import jobs as stream_jobs
from qualitymart.tables import RAW_COMPLAINTS_COLUMNS, RAW_RECALLS_COLUMNS, select_columns
from tests import record_rules as rr
from tests.compare import normalize

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
_NO_TIME = [n for n, _ in RAW_COMPLAINTS_COLUMNS if n not in ("ingested_at", "raw_payload")]
_NO_TIME_R = [n for n, _ in RAW_RECALLS_COLUMNS if n not in ("ingested_at", "raw_payload")]


def _rows(df, cols):
    return normalize([tuple(r) for r in df.select(*cols).collect()])


def _json(df, col="raw_payload", key="complaint_pk"):
    return {r[key]: json.loads(r[col]) for r in df.select(key, col).collect()}


def test_upsert_raw_matches_dict_merge(spark, sf001):
    stored = {r["complaint_pk"]: r for r in pq.read_table(os.path.join(sf001, "raw_complaints.parquet")).to_pylist()}
    batch = {}
    for r in sorted(pq.read_table(os.path.join(sf001, "complaint_records.parquet")).to_pylist(), key=lambda r: (r["page"], r["pos"])):
        rec = json.loads(r["payload"])
        batch[rr.complaint_pk(rec)] = rr.map_complaint(rec)
    want = []
    for pk, row in stored.items():
        if pk not in batch:
            want.append(tuple(row[c] for c in _NO_TIME))
    want.extend(tuple(m[c] for c in _NO_TIME) for m in batch.values())
    got = jobs.upsert_raw(spark, sf001, ingest_time=AT)
    assert _rows(got, _NO_TIME) == normalize(want)
    assert got.where(F.col("complaint_pk").isin(list(batch))).where(F.col("ingested_at") != F.lit(AT)).count() == 0


def test_upsert_twice_is_idempotent(spark, sf001, scratch):
    once = jobs.upsert_raw(spark, sf001, ingest_time=AT)
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for t in ("complaint_records", "watchlist", "recall_pages", "raw_recalls", "complaint_responses"):
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), folder)
    once.write.parquet(os.path.join(folder, "raw_complaints.parquet"))
    twice = jobs.upsert_raw(spark, folder, ingest_time=AT)
    assert _rows(once, _NO_TIME + ["raw_payload", "ingested_at"]) == _rows(twice, _NO_TIME + ["raw_payload", "ingested_at"])


def test_untouched_rows_are_stored_rows_outside_batch(spark, sf001):
    keys = {rr.complaint_pk(json.loads(r["payload"])) for r in pq.read_table(os.path.join(sf001, "complaint_records.parquet")).to_pylist()}
    stored = pq.read_table(os.path.join(sf001, "raw_complaints.parquet")).to_pylist()
    want = sorted(r["complaint_pk"] for r in stored if r["complaint_pk"] not in keys)
    got = sorted(r[0] for r in jobs.untouched_rows(spark, sf001).select("complaint_pk").collect())
    assert got == want


def _landing_copy(spark, sf_dir, scratch, split_pages=True):
    """A copy of the tables where complaint_records is a folder of landed
    files, one per page, as files arrive in the landing zone."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder, exist_ok=True)
    for t in ("watchlist", "recall_pages", "raw_recalls", "raw_complaints", "complaint_responses"):
        shutil.copy(os.path.join(sf_dir, f"{t}.parquet"), folder)
    records = spark.read.parquet(os.path.join(sf_dir, "complaint_records.parquet"))
    landing = os.path.join(folder, "complaint_records.parquet")
    pages = sorted(r[0] for r in records.select("page").distinct().collect())
    os.makedirs(landing)
    for i, p in enumerate(pages if split_pages else []):
        records.where(F.col("page") == p).coalesce(1).write.parquet(os.path.join(scratch, f"page-{i}"))
    return folder, landing, pages


def _land(scratch, landing, i):
    src = os.path.join(scratch, f"page-{i}")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, f), os.path.join(landing, f"page-{i:05d}.parquet"))


def test_stream_ingest_in_several_batches_with_restart(spark, sf001, scratch):
    folder, landing, pages = _landing_copy(spark, sf001, scratch)
    half = len(pages) // 2
    for i in range(half):
        _land(scratch, landing, i)
    state_dir = os.path.join(scratch, "state")

    def run():
        return stream_jobs.stream_ingest_complaints(
            spark, folder, ingest_time=AT, max_files_per_trigger=1, state_dir=state_dir
        )

    run()
    for i in range(half, len(pages)):
        _land(scratch, landing, i)
    final = run()
    want = jobs.upsert_raw(spark, sf001, ingest_time=AT)
    assert _rows(final, _NO_TIME) == _rows(want, _NO_TIME)
    assert _json(final) == _json(want)


def test_stream_latest_and_daily_match_batch(spark, sf001, scratch):
    folder, landing, pages = _landing_copy(spark, sf001, scratch)
    for i in reversed(range(len(pages))):
        _land(scratch, landing, i)
    latest = stream_jobs.stream_latest_complaints(spark, folder, max_files_per_trigger=1)
    want = jobs.latest_per_key(spark, sf001)
    cols = ["complaint_pk", "page", "pos", "payload"]
    assert _rows(latest, cols) == _rows(want, cols)
    daily = stream_jobs.stream_daily_complaints(spark, folder, max_files_per_trigger=1)
    parsed = jobs.parse_dates(spark, sf001)
    batch_daily = (
        want.join(parsed, ["page", "pos"])
        .where(F.col("received_date").isNotNull())
        .groupBy("received_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert _rows(daily, ["received_date", "n"]) == _rows(batch_daily, ["received_date", "n"])


def test_reingest_after_stop_equals_one_run(spark, sf001):
    resumed = stream_jobs.reingest_after_stop(spark, sf001, ingest_time=AT, stop_after=2)
    once = jobs.ingest_complaints(spark, sf001, ingest_time=AT)
    assert _rows(resumed, _NO_TIME + ["raw_payload", "ingested_at"]) == _rows(once, _NO_TIME + ["raw_payload", "ingested_at"])


def test_stream_recalls_equal_one_merge(spark, sf001):
    streamed = stream_jobs.stream_ingest_recalls(spark, sf001, ingest_time=AT)
    stored = {r["recall_pk"]: r for r in pq.read_table(os.path.join(sf001, "raw_recalls.parquet")).to_pylist()}
    pages = sorted(pq.read_table(os.path.join(sf001, "recall_pages.parquet")).to_pylist(), key=lambda r: r["page"])
    batch = {}
    for p in pages:
        body = json.loads(p["body"])
        if not body:
            break
        for rec in body:
            batch[rr.recall_pk(rec)] = rr.map_recall(rec)
    want = [tuple(r[c] for c in _NO_TIME_R) for pk, r in stored.items() if pk not in batch]
    want += [tuple(m[c] for c in _NO_TIME_R) for m in batch.values()]
    assert _rows(streamed, _NO_TIME_R) == normalize(want)


def _dict_merge(stored_rows, key, batch):
    """Stored rows outside the batch, plus the batch's mapped rows."""
    out = [r for k, r in stored_rows.items() if k not in batch]
    out.extend(batch.values())
    return out


def test_ingest_envelopes_matches_dict_merge(spark, sf001):
    stored = {r["complaint_pk"]: r for r in pq.read_table(os.path.join(sf001, "raw_complaints.parquet")).to_pylist()}
    batch = {}
    responses = sorted(pq.read_table(os.path.join(sf001, "complaint_responses.parquet")).to_pylist(), key=lambda r: r["response_id"])
    for resp in responses:
        body = json.loads(resp["body"])
        chosen = body.get("results") or body.get("Results")
        if isinstance(chosen, list):
            for rec in chosen:
                batch[rr.complaint_pk(rec)] = rr.map_complaint(rec)
    want = [tuple(r[c] for c in _NO_TIME) for r in _dict_merge(stored, "complaint_pk", batch)]
    got = jobs.ingest_envelopes(spark, sf001, ingest_time=AT)
    assert _rows(got, _NO_TIME) == normalize(want)


def _recall_records(sf_dir):
    pages = sorted(pq.read_table(os.path.join(sf_dir, "recall_pages.parquet")).to_pylist(), key=lambda r: r["page"])
    out = []
    for p in pages:
        body = json.loads(p["body"])
        if not body:
            break
        out.extend(body)
    return out


def test_ingest_recalls_with_a_make_from_the_feed(spark, sf001):
    records = _recall_records(sf001)
    first = records[0]
    make_field = "manufacturer" if ("manufacturer" in first and "make" not in first) else "make"
    date_field = next((k for k in ("report_received_date", "report_receive_date", "recall_date", "date") if k in first), None)
    make = rr.text(records[0][make_field])[:4]
    lo, hi = dt.date(2015, 1, 1), dt.date(2019, 12, 31)
    batch = {}
    for rec in records:
        v = rec.get(make_field)
        if v is None or not rr.text(v).upper().startswith(make.upper()):
            continue
        if date_field is not None:
            d = rr.parse_date(rec.get(date_field))
            if d is None or not (lo <= d <= hi):
                continue
        batch[rr.recall_pk(rec)] = rr.map_recall(rec)
    stored = {r["recall_pk"]: r for r in pq.read_table(os.path.join(sf001, "raw_recalls.parquet")).to_pylist()}
    want = [tuple(r[c] for c in _NO_TIME_R) for r in _dict_merge(stored, "recall_pk", batch)]
    got = jobs.ingest_recalls(spark, sf001, make=make, start_date="2015-01-01", end_date="2019-12-31", ingest_time=AT)
    assert batch, "the chosen make should select records"
    assert _rows(got, _NO_TIME_R) == normalize(want)


def test_run_ingest_report(spark, sf001):
    report = jobs.run_ingest(spark, sf001, make="", start_date=" ", end_date=None, ingest_time=AT).first()
    assert report["make"] == "TESLA"
    assert (report["start_date"], report["end_date"]) == (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert report["complaints_skipped"] is True and report["complaints_extracted"] == 0
    assert report["recalls_extracted"] == report["recalls_loaded"]
    assert report["errors"] == []
    row = pq.read_table(os.path.join(sf001, "raw_complaints.parquet")).to_pylist()[0]
    full = jobs.run_ingest(spark, sf001, make="x", model=row["model"] or "M", model_year=2020, ingest_time=AT).first()
    assert full["complaints_skipped"] is False


def test_route_and_load_reports_each_file(spark, sf001):
    got = {(r["source"], r["page"]): (r["feed"], r["loaded"]) for r in jobs.route_and_load(spark, sf001, ingest_time=AT).collect()}
    pages = pq.read_table(os.path.join(sf001, "recall_pages.parquet")).to_pylist()
    for p in pages:
        body = json.loads(p["body"])
        feed, loaded = got[("recall_pages", p["page"])]
        assert loaded == (len(body) if body else 0)
        assert (feed == "invalid") == (not body)
    counts = {}
    for r in pq.read_table(os.path.join(sf001, "complaint_records.parquet")).to_pylist():
        counts[r["page"]] = counts.get(r["page"], 0) + 1
    for page, n in counts.items():
        assert got[("complaint_records", page)][1] == n


def test_route_and_load_merges_each_file_into_its_table(spark, sf001, scratch):
    import glob

    jobs.route_and_load(spark, sf001, ingest_time=AT, out_root=scratch)
    files = []
    for p in pq.read_table(os.path.join(sf001, "recall_pages.parquet")).to_pylist():
        body = json.loads(p["body"])
        files.append(("recall_pages", p["page"], list(enumerate(body))))
    by_page = {}
    for r in pq.read_table(os.path.join(sf001, "complaint_records.parquet")).to_pylist():
        by_page.setdefault(r["page"], []).append((r["pos"], json.loads(r["payload"])))
    files += [("complaint_records", page, rows) for page, rows in by_page.items()]
    batches = {"recalls": {}, "complaints": {}}
    for source, page, rows in sorted(files, key=lambda f: (f[0], f[1])):
        if not rows:
            continue
        first = min(rows, key=lambda t: t[0])[1]
        feed = "recalls" if ("nhtsa_id" in first or "manufacturer" in first) else "complaints"
        for _, rec in sorted(rows, key=lambda t: t[0]):
            if feed == "recalls":
                batches[feed][rr.recall_pk(rec)] = rr.map_recall(rec)
            else:
                batches[feed][rr.complaint_pk(rec)] = rr.map_complaint(rec)
    for feed, key, cols in (("complaints", "complaint_pk", _NO_TIME), ("recalls", "recall_pk", _NO_TIME_R)):
        stored = {r[key]: r for r in pq.read_table(os.path.join(sf001, f"raw_{feed}.parquet")).to_pylist()}
        want = [tuple(r[c] for c in cols) for r in _dict_merge(stored, key, batches[feed])]
        (path,) = glob.glob(os.path.join(scratch, "route_and_load", "*", f"raw_{feed}", "v*"))
        assert _rows(spark.read.parquet(path), cols) == normalize(want)


def test_build_marts_publishes_eight_relations(spark, sf001):
    from tests.plain_models import Plain

    report = {(r["layer"], r["name"]): r["rows"] for r in jobs.build_marts(spark, sf001).collect()}
    plain = Plain(sf001)
    assert len(report) == 8
    for (_, name), rows in report.items():
        assert rows == len(getattr(plain, name.removeprefix("mart_"))), name
    assert spark.table("stg_complaints").count() == report[("stg", "stg_complaints")]


def test_refresh_all_reports_over_the_merged_tables(spark, sf001):
    from qualitymart.plans import quality

    got = {(r["relation"], r["test"], r["column_name"]): r["failures"] for r in jobs.refresh_all(spark, sf001, ingest_time=AT).collect()}
    merged_c = select_columns(jobs.upsert_raw(spark, sf001, ingest_time=AT), RAW_COMPLAINTS_COLUMNS)
    merged_r = select_columns(stream_jobs.stream_ingest_recalls(spark, sf001, ingest_time=AT), RAW_RECALLS_COLUMNS)
    want = {
        (r["relation"], r["test"], r["column_name"]): r["failures"]
        for r in quality.quality_report(models.build_models(merged_c, merged_r)).collect()
    }
    assert len(got) == 23 and got == want


def test_run_ingest_counts_submitted_records(spark, sf001):
    records = _recall_records(sf001)
    first = records[0]
    make_field = "manufacturer" if ("manufacturer" in first and "make" not in first) else "make"
    make = rr.text(first[make_field])[:4]
    date_field = next((k for k in ("report_received_date", "report_receive_date", "recall_date", "date") if k in first), None)

    def in_window(r):
        if date_field is None:
            return True
        d = rr.parse_date(r.get(date_field))
        return d is not None and dt.date(2000, 1, 1) <= d <= dt.date(2100, 1, 1)

    passing = [
        r
        for r in records
        if r.get(make_field) is not None and rr.text(r[make_field]).upper().startswith(make.upper()) and in_window(r)
    ]
    report = jobs.run_ingest(
        spark, sf001, make=make, start_date="2000-01-01", end_date="2100-01-01", ingest_time=AT
    ).first()
    assert report["recalls_extracted"] == report["recalls_loaded"] == len(passing) > 0


def test_conform_raw_keeps_a_conforming_table_whole(spark, sf001, scratch):
    import glob

    got = jobs.conform_raw(spark, sf001, out_root=scratch)
    stored = jobs.table(spark, sf001, "raw_complaints")
    cols = [n for n, _ in RAW_COMPLAINTS_COLUMNS]
    assert _rows(got, cols) == _rows(stored, cols)
    (quarantine,) = glob.glob(os.path.join(scratch, "conform_raw", "*", "quarantine_complaints", "v*"))
    assert spark.read.parquet(quarantine).count() == 0
