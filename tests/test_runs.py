"""Runs that build on each other in one store: yearly ingests, versions committed
together, and a KPI table that stays right whichever job wrote.  All records are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from qualitymart import jobs, runs
from qualitymart.operators.merge import newest_rows, row_changes
from qualitymart.tables import SnapshotTable, commit_together
from tests import record_rules as rules
from tests.compare import normalize

AT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _rows(df, columns=None) -> list[tuple]:
    return normalize(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def plain_runs(folder: str) -> tuple[list[tuple], list[tuple]]:
    """The reports of yearly runs, record by record."""
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    landed = {"complaints": defaultdict(list), "recalls": defaultdict(list)}
    for r in sorted(read("complaint_records"), key=lambda r: (r["page"], r["pos"])):
        landed["complaints"][r["landed_at"].year].append(r["payload"])
    for page in sorted(read("recall_pages"), key=lambda p: p["page"]):
        if not (records := json.loads(page["body"])):
            break
        landed["recalls"][page["fetched_at"].year] += [json.dumps(r) for r in records]
    reports, history = [], []
    for feed, key, mapper in (("complaints", "complaint_pk", rules.map_complaint), ("recalls", "recall_pk", rules.map_recall)):
        stored = {r[key]: {**r, "raw_payload": json.loads(r["raw_payload"])} for r in read(f"raw_{feed}")}
        history.append((f"raw_{feed}", 0, None, len(stored), 0, 0, 0, []))
        for n, year in enumerate(sorted(landed["complaints"].keys() | landed["recalls"].keys()), 1):
            batch = {}
            for payload in landed[feed][year]:
                record = json.loads(payload)
                batch[mapper(record)[key]] = {**mapper(record), "raw_payload": record}
            held = batch.keys() & stored.keys()
            differ = {k: [c for c in batch[k] if batch[k][c] != stored[k][c]] for k in held}
            updated = sum(map(bool, differ.values()))
            stored |= batch
            new = len(batch) - len(held)
            reports.append((year, feed, len(landed[feed][year]), new, len(held), len(stored)))
            columns = sorted({c for cs in differ.values() for c in cs})
            history.append((f"raw_{feed}", n, year, len(stored), new, updated, len(stored) - new - updated, columns))
    return reports, history


def test_failed_run_leaves_both_last_versions(spark, sf001, scratch, monkeypatch):
    """The second run's recalls fail; a new attempt goes on from the first."""
    merge, seen = runs._merge_year, []

    def failing(spark, tables_dir, store, feed, batch, year):
        seen.append(year)
        if feed == "recalls" and len(set(seen)) == 2:
            raise RuntimeError("stopped")
        return merge(spark, tables_dir, store, feed, batch, year)

    with monkeypatch.context() as patched:
        patched.setattr(runs, "_merge_year", failing)
        with pytest.raises(RuntimeError, match="stopped"):
            runs.ingest_by_year(spark, sf001, scratch, AT)
    tables = [SnapshotTable(spark, f"{scratch}/raw_{feed}") for feed in runs.FEEDS]
    assert [[s.meta["run_year"] for s in t.history()] for t in tables] == [sorted(set(seen))[:1]] * 2
    assert runs.table_history(spark, sf001, scratch).count() == 4
    runs.ingest_by_year(spark, sf001, scratch, AT)
    assert {len(t.history()) for t in tables} == {1 + len(plain_runs(sf001)[0]) // 2}


def test_first_run_takes_the_given_rows_as_they_are(spark, sf001, scratch, monkeypatch):
    """Only the rows under the batch's keys are searched for replaced ones, not the whole table."""
    searched = []
    monkeypatch.setattr(runs, "newest_rows", lambda rows, key, version: searched.append(rows) or newest_rows(rows, key, version))
    some = runs._staged_by_year(spark, sf001, scratch, AT)["recalls"].where("crc32(recall_pk) % 2 = 0")
    _, meta = runs._merge_year(spark, sf001, scratch, "recalls", some, 2025)
    assert searched and max(rows.count() for rows in searched) == meta["held"] < jobs.table(spark, sf001, "raw_recalls").count()


def test_newest_rows_keep_repeated_and_missing_keys(spark):
    rows = [("a", 0, 1), ("a", 0, 2), ("b", 0, 3), ("b", 2, 4), (None, 0, 5), (None, 1, 6)]
    found = newest_rows(spark.createDataFrame(rows, "k string, version int, n int"), "k", "version")
    assert sorted(r.n for r in found.collect()) == [1, 2, 4, 5, 6]


def test_versions_become_current_together(spark, scratch):
    tables = [SnapshotTable(spark, f"{scratch}/{name}") for name in "ab"]
    for t in tables:
        t.write(spark.range(1), {"n": 1})
    for _ in range(2):
        paths = [t.begin() for t in tables]
        for path in paths:
            spark.range(2).write.parquet(path)
    assert [t.current().meta["n"] for t in tables] == [1, 1]
    commit_together(spark, scratch, [(path, {"n": 2}) for path in paths])
    assert [t.current().meta["n"] for t in tables] == [2, 2] and [len(t.history()) for t in tables] == [2, 2]


def test_row_changes_count_repeated_rows(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "n int, t string")
    after = spark.createDataFrame([("b", 2), (None, 1), ("x", 3), ("x", 3)], "t string, n int")
    want = [("removed", 1, None), ("removed", 3, "c"), ("added", 3, "x"), ("added", 3, "x")]
    assert _rows(row_changes(before, after)) == normalize(want)


def test_malformed_record_fails_without_a_new_version(spark, sf001, scratch):
    folder = f"{scratch}/tables"
    shutil.copytree(sf001, folder, copy_function=shutil.copyfile)  # the copies can be written to
    bad = spark.createDataFrame([(1, 0, AT, "{")], "page bigint, pos int, landed_at timestamp, payload string")
    pq.write_table(bad.toArrow(), f"{folder}/complaint_records.parquet")
    with pytest.raises((PySparkException, Py4JJavaError)):
        runs.ingest_by_year(spark, folder, scratch, AT)
    assert SnapshotTable(spark, f"{scratch}/raw_recalls").current() is None


def test_one_vehicle_needs_all_its_names(spark, sf001):
    for year in (None, " "):
        with pytest.raises(ValueError, match="required"):
            jobs.extract_complaints(spark, sf001, make="FORD", model="F1", model_year=year)
