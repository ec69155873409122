"""Recall coverage and complaint histories against plain Python, over whole tables
and over small rows.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from qualitymart import jobs
from qualitymart.plans import coverage, histories
from tests import record_rules as rules
from tests.compare import normalize

UTC = dt.timezone.utc


def rows_of(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def same(df, want: list[tuple]) -> None:
    got = normalize(tuple(r) for r in df.collect())
    assert got == normalize(want) and got


def component(text: str | None) -> str | None:
    text = (text or "").strip(" ")
    for space in "\t\n\r\f\x0b":
        text = text.replace(space, " ")
    while "  " in text:
        text = text.replace("  ", " ")
    return text.lower().split(":")[0] if text else None


def vehicle(r: dict) -> tuple | None:
    make, model = ((r[c] or "").strip().upper() for c in ("make", "model"))
    return (make, model, r["model_year"]) if make and model and r["model_year"] is not None else None


def plain_parts(complaints, pages, listed):
    """Complaints and recalls of every vehicle and component that has any."""
    told, recalled, covered = defaultdict(list), defaultdict(set), defaultdict(set)
    for r in complaints:
        if r["received_date"] and vehicle(r) and component(r["component"]) is not None:
            told[*vehicle(r), component(r["component"])].append(r)
    for r in listed:
        if vehicle(r):
            covered[f"nhtsa:{r['campaign_id'].strip()}"].add(vehicle(r))
    for page in sorted(pages, key=lambda p: p["page"]):
        records = json.loads(page["body"])
        if not records:
            break
        for r in map(rules.map_recall, records):
            if r["report_date"] and component(r["component"]) is not None:
                for v in covered[r["recall_pk"]]:
                    recalled[*v, component(r["component"])].add((r["recall_pk"], r["report_date"]))
    return told, recalled, covered


def tables(folder: str):
    return [rows_of(folder, n) for n in ("raw_complaints", "recall_pages", "campaign_vehicles")]


def plain_overlap(told, recalled):
    for part in told.keys() & recalled.keys():
        first, recall = min(r["received_date"] for r in told[part]), min(d for _, d in recalled[part])
        yield (*part, len(told[part]), len({k for k, _ in recalled[part]}), first, recall, (recall - first).days)


def plain_defects(told, recalled):
    for part, complaints in told.items():
        last = max((d for _, d in recalled.get(part, ())), default=None)
        harm = [json.loads(r["raw_payload"]) for r in complaints if last is None or r["received_date"] > last]
        crashes, fires = (sum(h.get(c) is True for h in harm) for c in ("crash", "fire"))
        injuries = sum(n for n in (h.get("numberOfInjuries") for h in harm) if type(n) is int and n > 0)
        if crashes or fires or injuries:
            yield (*part, last, len(harm), crashes, fires, injuries)


def plain_effect(told, recalled, covered, latest, window):
    dates, parts = defaultdict(list), defaultdict(set)
    for part, recalls in recalled.items():
        for key, date in recalls:
            dates[key].append(date)
            parts[key].add(part)
    for key, found in dates.items():
        days = [(r["received_date"] - min(found)).days for p in parts[key] for r in told.get(p, ())]
        before, after = sum(-window <= d < 0 for d in days), sum(0 < d <= window for d in days)
        yield key, min(found), len(covered[key]), before, after, latest >= min(found) + dt.timedelta(window)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_recalls_against_complaints(spark, request, which):
    folder = request.getfixturevalue(which)
    complaints, pages, listed = tables(folder)
    told, recalled, covered = plain_parts(complaints, pages, listed)
    same(jobs.recall_complaint_overlap(spark, folder), list(plain_overlap(told, recalled)))
    same(jobs.open_defects(spark, folder), list(plain_defects(told, recalled)))
    latest = max(r["received_date"] for r in complaints if r["received_date"])
    for window in (365, 30):
        same(jobs.recall_effect(spark, folder, window=window), list(plain_effect(told, recalled, covered, latest, window)))


RAW = "make string, model string, model_year int, component string, received_date date, raw_payload string"


def test_only_complaints_after_the_last_recall_are_open(spark):
    """The recall's own day does not count, and only true booleans and whole numbers do."""
    day = dt.date(2020, 5, 1)
    told = [
        (day, {"crash": True}),
        (day + dt.timedelta(1), {"crash": "true", "fire": True, "numberOfInjuries": 2}),
        (day + dt.timedelta(2), {"crash": 1, "Fire": True, "numberOfInjuries": 2.0}),
        (day + dt.timedelta(3), {"numberOfInjuries": "4", "fire": None}),
        (day - dt.timedelta(9), {"crash": True, "numberOfInjuries": 7}),
    ]
    raw = spark.createDataFrame([(" ford", "f1 ", 2019, "Brakes:Hose", d, json.dumps(h)) for d, h in told], RAW)
    record = {"nhtsa_id": " 9 ", "component": "BRAKES", "report_date": "2020-05-01"}
    pages = spark.createDataFrame([(1, json.dumps([record, record | {"report_date": "2019-01-01"}]))], "page bigint, body string")
    listed = spark.createDataFrame([("9", "Ford", "F1", 2019)] * 2, "campaign_id string, make string, model string, model_year int")
    same(coverage.open_defects(raw, pages, listed), [("FORD", "F1", 2019, "brakes", day, 3, 0, 1, 2)])
    same(coverage.recall_complaint_overlap(raw, pages, listed), [("FORD", "F1", 2019, "brakes", 5, 1, day - dt.timedelta(9), dt.date(2019, 1, 1), -477)])


@pytest.mark.parametrize("job", ["recall_complaint_overlap", "open_defects"])
def test_complaints_are_counted_before_they_meet_recalls(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    complaint_side = plan.split("Join", 1)[1].split("Relation", 1)[0]
    assert "Aggregate" in complaint_side


def plain_history(records: list[dict]):
    by_key = defaultdict(list)
    for r in records:
        mapped = rules.map_complaint(json.loads(r["payload"]))
        by_key[mapped["complaint_pk"]].append((r["page"], r["pos"], r["landed_at"], r["payload"], mapped))
    for key, seen in by_key.items():
        runs = []
        for row in sorted(seen, key=lambda r: r[:2]):
            if runs and runs[-1][0][3] == row[3]:
                runs[-1].append(row)
            else:
                runs.append([row])
        for n, run in enumerate(runs):
            page, pos, start, _, now = run[0]
            changed = [c for c in histories.TRACKED if n and runs[n - 1][0][4][c] != now[c]]
            values = [now[c] for c in ("make", "model", "model_year", "component", "incident_date", "received_date", "state")]
            yield key, n + 1, page, pos, start, runs[n + 1][0][2] if n + 1 < len(runs) else None, len(run), *values, changed


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_complaint_history(spark, request, which):
    folder = request.getfixturevalue(which)
    same(jobs.complaint_history(spark, folder), list(plain_history(rows_of(folder, "complaint_records"))))


def test_return_to_an_earlier_text_is_a_new_version(spark):
    texts = ['{"odi_number":"1","make":"a"}', '{"odi_number":"1","make":"b"}', '{"odi_number": "1","make":"b"}', '{"odi_number":"1","make":"a"}']
    landed = [{"page": p, "pos": 0, "landed_at": dt.datetime(2020, 1, p, tzinfo=UTC), "payload": t} for p, t in enumerate([texts[0], *texts], 1)]
    records = spark.createDataFrame([tuple(r.values()) for r in landed], "page bigint, pos int, landed_at timestamp, payload string")
    found = histories.complaint_history(records).orderBy("version").collect()
    assert [(r["version"], r["page"], r["records"], r["changed"]) for r in found] == [(1, 1, 2, []), (2, 3, 1, ["make"]), (3, 4, 1, []), (4, 5, 1, ["make"])]
    same(histories.complaint_history(records), list(plain_history(landed)))


def plain_lags(stored: list[dict], records: list[dict]):
    seen = {r["complaint_pk"]: (r["received_date"], r["ingested_at"]) for r in stored}
    for r in sorted(records, key=lambda r: (r["page"], r["pos"])):
        mapped = rules.map_complaint(json.loads(r["payload"]))
        earlier = seen.get(mapped["complaint_pk"], (None, r["landed_at"]))[1]
        seen[mapped["complaint_pk"]] = mapped["received_date"], min(earlier, r["landed_at"])
    counts = Counter((d.replace(day=1), (t.year - d.year) * 12 + t.month - d.month) for d, t in seen.values() if d)
    for (month, lag), n in counts.items():
        arrived = sum(m for (other, at), m in counts.items() if other == month and at <= lag)
        yield month, lag, n, arrived, arrived / sum(m for (other, _), m in counts.items() if other == month)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_arrival_lag(spark, request, which):
    folder = request.getfixturevalue(which)
    same(jobs.arrival_lag(spark, folder), list(plain_lags(rows_of(folder, "raw_complaints"), rows_of(folder, "complaint_records"))))


def test_lag_of_complaints_found_in_one_source_or_before_their_date(spark):
    at = lambda *d: dt.datetime(*d, tzinfo=UTC)
    day = dt.date(2020, 3, 9)
    stored = [("odi:1", day, at(2020, 5, 31, 23, 59)), ("odi:2", day, at(2020, 3, 1)), ("odi:3", day, at(2020, 4, 1))]
    landed = [
        (1, 0, at(2020, 1, 31, 23), '{"odi_number":"2","date_received":"2020-03-31"}'),
        (2, 0, at(2020, 4, 1), '{"odi_number":"3","date_received":"soon"}'),
        (3, 0, at(2020, 6, 1), '{"odi_number":"4","date_received":"2020-03-01"}'),
    ]
    found = histories.arrival_lag(
        spark.createDataFrame(stored, "complaint_pk string, received_date date, ingested_at timestamp"),
        spark.createDataFrame(landed, "page bigint, pos int, landed_at timestamp, payload string"),
    )
    month = dt.date(2020, 3, 1)
    same(found, [(month, -2, 1, 1, 1 / 3), (month, 2, 1, 2, 2 / 3), (month, 3, 1, 3, 1.0)])


def plain_shares(staged: list):
    counts = Counter(((r["make"], r["model"], r["model_year"]), r["received_date"].replace(day=1), r["component_norm"]) for r in staged if r["received_date"])
    totals = Counter()
    for (car, month, _), n in counts.items():
        totals[car, month] += n
    months = defaultdict(list)
    for car, month in totals:
        months[car].append(month)
    for (car, month, part), n in counts.items():
        earlier = max((m for m in months[car] if m < month), default=None)
        previous = None if earlier is None else counts.get((car, earlier, part), 0) / totals[car, earlier]
        yield *car, month, part, n, totals[car, month], n / totals[car, month], previous


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_component_shares(spark, request, which):
    folder = request.getfixturevalue(which)
    staged = jobs.stg_complaints(spark, folder).select("make", "model", "model_year", "received_date", "component_norm").collect()
    same(jobs.component_share_by_vehicle(spark, folder), list(plain_shares(staged)))


def test_share_before_a_month_without_complaints(spark):
    told = [(None, "m", 1, dt.date(2020, m, 5), c) for m, c in ((1, "a"), (1, None), (4, "a"), (5, None), (5, "b"))]
    found = histories.component_share_by_vehicle(spark.createDataFrame(told, "make string, model string, model_year int, received_date date, component_norm string"))
    shares = {(r["month"].month, r["component"]): (r["share"], r["previous_share"]) for r in found.collect()}
    assert shares == {(1, "a"): (0.5, None), (1, None): (0.5, None), (4, "a"): (1.0, 0.5), (5, None): (0.5, 0.0), (5, "b"): (0.5, 0.0)}
