"""Keys, mappers and date parsing against the record-at-a-time rules."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from qualitymart import jobs
from tests import record_rules as rr
from tests.compare import normalize

DIRS = ["sf001", "odd", "sf01"]


def _complaint_rows(sf_dir):
    t = pq.read_table(os.path.join(sf_dir, "complaint_records.parquet")).to_pylist()
    return [(r["page"], r["pos"], json.loads(r["payload"])) for r in t]


def _recall_rows(sf_dir):
    pages = sorted(pq.read_table(os.path.join(sf_dir, "recall_pages.parquet")).to_pylist(), key=lambda r: r["page"])
    out = []
    for p in pages:
        body = json.loads(p["body"])
        if not body:
            break
        out.extend((p["page"], i, rec) for i, rec in enumerate(body))
    return out


@pytest.mark.parametrize("which", DIRS)
def test_complaint_keys(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want = [(pg, pos, rr.complaint_pk(r)) for pg, pos, r in _complaint_rows(sf_dir)]
    got = [tuple(r) for r in jobs.complaint_keys(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_recall_keys(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want = [(pg, pos, rr.recall_pk(r)) for pg, pos, r in _recall_rows(sf_dir)]
    got = [tuple(r) for r in jobs.recall_keys(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)


_COMPLAINT_COLS = [
    "complaint_pk", "source", "source_id", "odi_number", "make", "model", "model_year",
    "component", "incident_date", "received_date", "state",
]
_RECALL_COLS = ["recall_pk", "source", "source_id", "make", "model", "model_year", "component", "report_date"]


@pytest.mark.parametrize("which", DIRS)
def test_map_complaints(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want = []
    for pg, pos, r in _complaint_rows(sf_dir):
        m = rr.map_complaint(r)
        want.append((pg, pos, *[m[c] for c in _COMPLAINT_COLS]))
    df = jobs.map_complaints(spark, sf_dir).select("page", "pos", *_COMPLAINT_COLS)
    got = [tuple(r) for r in df.collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_map_recalls(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want = []
    for pg, pos, r in _recall_rows(sf_dir):
        m = rr.map_recall(r)
        want.append((pg, pos, *[m[c] for c in _RECALL_COLS]))
    df = jobs.map_recalls(spark, sf_dir).select("page", "pos", *_RECALL_COLS)
    got = [tuple(r) for r in df.collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_parse_dates(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want = []
    for pg, pos, r in _complaint_rows(sf_dir):
        rec = rr.first_truthy(r, ("DateReceived", "date_received"))
        inc = rr.first_truthy(r, ("IncidentDate", "incident_date"))
        want.append((pg, pos, rr.text(rec), rr.parse_date(rec), rr.text(inc), rr.parse_date(inc)))
    got = [tuple(r) for r in jobs.parse_dates(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)
