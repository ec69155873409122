"""Feed profiles, audits and landed sources against record-at-a-time versions."""

from __future__ import annotations

import collections
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from qualitymart import jobs
from tests import record_rules as rr
from tests.compare import normalize

DIRS = ["sf001", "odd", "sf01"]

FIELDS = [
    ("id", ("ODINumber", "odi_number", "odiNumber", "complaint_number")),
    ("make", ("Make", "make")),
    ("model", ("Model", "model")),
    ("model_year", ("ModelYear", "model_year", "Year")),
    ("component", ("Component", "component")),
    ("incident_date", ("IncidentDate", "incident_date")),
    ("received_date", ("DateReceived", "date_received")),
    ("state", ("State", "state")),
    ("summary", ("Summary", "summary", "Description")),
]


def _records(sf_dir):
    rows = pq.read_table(os.path.join(sf_dir, "complaint_records.parquet")).to_pylist()
    return [(r["page"], r["pos"], r["landed_at"], r["payload"], json.loads(r["payload"])) for r in rows]


def _first_alias(r, aliases):
    for a in aliases:
        if r.get(a):
            return a
    return None


@pytest.mark.parametrize("which", DIRS)
def test_alias_usage(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    counts = collections.Counter()
    for *_, r in _records(sf_dir):
        for field, aliases in FIELDS:
            counts[(field, _first_alias(r, aliases))] += 1
    want = [(f, a, n) for (f, a), n in counts.items()]
    got = [tuple(r) for r in jobs.alias_usage(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_unparsed_fields(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    specs = [
        ("model_year", ("ModelYear", "model_year", "Year"), rr.parse_year),
        ("incident_date", ("IncidentDate", "incident_date"), rr.parse_date),
        ("received_date", ("DateReceived", "date_received"), rr.parse_date),
    ]
    want = []
    for page, pos, _, _, r in _records(sf_dir):
        for field, aliases, parser in specs:
            alias = _first_alias(r, aliases)
            if alias is not None and parser(r[alias]) is None:
                want.append((page, pos, field, alias, rr.text(r[alias])))
    got = [tuple(r) for r in jobs.unparsed_fields(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_latest_and_duplicate_keys(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    by_key = collections.defaultdict(list)
    for page, pos, landed, payload, r in _records(sf_dir):
        by_key[rr.complaint_pk(r)].append((page, pos, landed, payload))
    latest = [(k, *max(v, key=lambda t: (t[0], t[1]))) for k, v in by_key.items()]
    got = [tuple(r) for r in jobs.latest_per_key(spark, sf_dir).collect()]
    assert normalize(got) == normalize(latest)
    dups = []
    for k, v in by_key.items():
        if len(v) > 1:
            first, last = min(v, key=lambda t: (t[0], t[1])), max(v, key=lambda t: (t[0], t[1]))
            dups.append((k, len(v), len({t[3] for t in v}), first[0], first[1], last[0], last[1]))
    got = [tuple(r) for r in jobs.batch_duplicate_keys(spark, sf_dir).collect()]
    assert normalize(got) == normalize(dups)


@pytest.mark.parametrize("which", DIRS)
def test_approx_distinct_within_five_percent(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    exact = collections.defaultdict(set)
    for *_, r in _records(sf_dir):
        make = rr.first_truthy(r, ("Make", "make"))
        make = rr.strip(rr.text(make)).upper() if make is not None else None
        exact[make].add(rr.complaint_pk(r))
    got = {r["make"]: r["est_complaints"] for r in jobs.approx_distinct_complaints_by_make(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for make, keys in exact.items():
        assert abs(got[make] - len(keys)) <= 0.05 * len(keys), make


def test_approx_vehicles_by_component_within_five_percent(spark, sf01):
    fc = jobs.fact_complaints(spark, sf01)
    exact = {r[0]: r[1] for r in fc.groupBy("component_norm").agg(F.count_distinct("vehicle_id")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_distinct_vehicles_by_component(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _pages(sf_dir):
    return sorted(pq.read_table(os.path.join(sf_dir, "recall_pages.parquet")).to_pylist(), key=lambda r: r["page"])


@pytest.mark.parametrize("which", DIRS)
def test_route_records_and_payload_keys(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want_routes, want_keys = [], []
    for p in _pages(sf_dir):
        body = json.loads(p["body"])
        first = body[0] if body else None
        feed = "invalid" if not body else ("recalls" if ("nhtsa_id" in first or "manufacturer" in first) else "complaints")
        want_routes.append(("recall_pages", p["page"], len(body), feed))
        if body:
            want_keys.append(("recall_pages", p["page"], len(body), sorted(set(first))))
    pages = collections.defaultdict(list)
    for page, pos, _, _, r in _records(sf_dir):
        pages[page].append((pos, r))
    for page, rows in pages.items():
        first = min(rows, key=lambda t: t[0])[1]
        feed = "recalls" if ("nhtsa_id" in first or "manufacturer" in first) else "complaints"
        want_routes.append(("complaint_records", page, len(rows), feed))
        want_keys.append(("complaint_records", page, len(rows), sorted(set(first))))
    got = [tuple(r) for r in jobs.route_records(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want_routes)
    got = [tuple(r) for r in jobs.payload_keys(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want_keys)


def _position(t):
    return (t[0], t[1])


@pytest.mark.parametrize("which", DIRS)
def test_read_envelopes(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want = []
    for r in pq.read_table(os.path.join(sf_dir, "complaint_responses.parquet")).to_pylist():
        body = json.loads(r["body"])
        chosen = body.get("results") or body.get("Results")
        if isinstance(chosen, list):
            want.extend((r["response_id"], i, rec) for i, rec in enumerate(chosen))
    got = [(r["response_id"], r["pos"], json.loads(r["payload"])) for r in jobs.read_envelopes(spark, sf_dir).collect()]
    assert sorted(got, key=_position) == sorted(want, key=_position)


@pytest.mark.parametrize("which", DIRS)
def test_campaign_components(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    by_key = collections.defaultdict(list)
    for p in _pages(sf_dir):
        body = json.loads(p["body"])
        if not body:
            break
        for i, rec in enumerate(body):
            by_key[rr.recall_pk(rec)].append((p["page"], i, rr.text(rec.get("component"))))
    want = []
    for k, v in by_key.items():
        comps = sorted({c for *_, c in v if c is not None})
        if k.startswith("nhtsa:") and len(comps) >= 2:
            want.append((k, len(v), comps, max(v, key=lambda t: (t[0], t[1]))[2]))
    got = [tuple(r) for r in jobs.campaign_components(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_rekey_audit(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    want = []
    for feed, table, key, fn in (
        ("complaints", "raw_complaints", "complaint_pk", rr.complaint_pk),
        ("recalls", "raw_recalls", "recall_pk", rr.recall_pk),
    ):
        for r in pq.read_table(os.path.join(sf_dir, f"{table}.parquet")).to_pylist():
            try:
                payload = json.loads(r["raw_payload"])
            except (TypeError, ValueError):
                payload = None
            recomputed = fn(payload)
            if recomputed != r[key]:
                want.append((feed, r[key], recomputed))
    got = [tuple(r) for r in jobs.rekey_audit(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_upsert_changes(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    stored = {r["complaint_pk"]: r for r in pq.read_table(os.path.join(sf_dir, "raw_complaints.parquet")).to_pylist()}
    batch = collections.defaultdict(list)
    for page, pos, _, payload, r in _records(sf_dir):
        batch[rr.complaint_pk(r)].append((page, pos, payload, r))
    cols = ["source", "source_id", "odi_number", "make", "model", "model_year", "component",
            "incident_date", "received_date", "state", "source_updated_at"]
    want = []
    for k, v in batch.items():
        page, pos, payload, r = max(v, key=lambda t: (t[0], t[1]))
        m = rr.map_complaint(r)
        s = stored.get(k)
        if s is None:
            change = "inserted"
        else:
            same = all(m[c] == s[c] for c in cols) and json.loads(payload) == json.loads(s["raw_payload"])
            change = "unchanged" if same else "updated"
        want.append((k, change, len(v), page, pos))
    got = [tuple(r) for r in jobs.upsert_changes(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("which", DIRS)
def test_ingest_counts(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    recs = _records(sf_dir)
    pages = []
    for p in _pages(sf_dir):
        body = json.loads(p["body"])
        if not body:
            break
        pages.extend(body)
    first = pages[0] if pages else {}
    make_field = "manufacturer" if ("manufacturer" in first and "make" not in first) else "make"
    recalls = [r for r in pages if r.get(make_field) is not None]
    want = [
        ("recalls", len(recalls), len(recalls), len({rr.recall_pk(r) for r in recalls})),
        ("complaints", len(recs), len(recs), len({rr.complaint_pk(r[4]) for r in recs})),
    ]
    got = [tuple(r) for r in jobs.ingest_counts(spark, sf_dir).collect()]
    assert normalize(got) == normalize(want)

