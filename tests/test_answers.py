"""The recall that answered each complaint, kept over two streams, against plain Python.
All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from qualitymart import jobs
from qualitymart.streaming.answers import stream_recall_answers
from tests import record_rules as rules
from tests.compare import normalize
from tests.test_histories import component, plain_parts, rows_of, vehicle
from tests.test_stores import FAILED

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def plain_answers(records, pages, listed):
    _, recalled, _ = plain_parts([], pages, listed)
    latest = {}
    for r in sorted(records, key=lambda r: (r["page"], r["pos"])):
        mapped = rules.map_complaint(json.loads(r["payload"]))
        latest[mapped["complaint_pk"]] = mapped
    for key, c in latest.items():
        if c["received_date"] and vehicle(c) and component(c["component"]) is not None:
            part = *vehicle(c), component(c["component"])
            later = [(date, pk) for pk, date in recalled.get(part, ()) if date >= c["received_date"]]
            if later:
                date, pk = min(later)
                yield key, *part, c["received_date"], pk, date, (date - c["received_date"]).days


def found(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_answers_over_whole_feeds(spark, request, which):
    folder = request.getfixturevalue(which)
    want = normalize(plain_answers(*[rows_of(folder, n) for n in ("complaint_records", "recall_pages", "campaign_vehicles")]))
    assert want and found(stream_recall_answers(spark, folder)) == want


def test_feeds_that_land_in_turns(spark, scratch):
    """After each landing the answers are those of everything so far: a recall before its
    complaint and after it, a corrected complaint, an earlier recall that lands late, and
    an empty page that ends the feed before recalls which have landed already."""
    listed = [{"campaign_id": f" C{i} ", "make": "Acme", "model": "one", "model_year": 2020} for i in range(5)]
    spark.createDataFrame([(i, *r.values()) for i, r in enumerate(listed)], "entry_id bigint, campaign_id string, make string, model string, model_year int").write.parquet(
        f"{scratch}/campaign_vehicles.parquet"
    )
    seen = {"complaint_records": [], "recall_pages": []}

    def complaint(key, day, part="BRAKES:DISC"):
        return json.dumps({"ODINumber": key, "Make": "ACME", "Model": "One", "ModelYear": 2020, "Component": part, "DateReceived": day})

    def recall(key, day):
        return {"nhtsa_id": key, "component": "Brakes", "report_date": day}

    def land(name: str, page: int, body: list) -> None:
        if name == "recall_pages":
            new, kind = [(page, AT, json.dumps(body))], "page bigint, fetched_at timestamp, body string"
        else:
            new, kind = [(page, i, AT, b) for i, b in enumerate(body)], "page bigint, pos int, landed_at timestamp, payload string"
        names = [c.split()[0] for c in kind.split(", ")]
        seen[name] += [dict(zip(names, r)) for r in new]
        spark.createDataFrame(new, kind).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    def check() -> int:
        want = normalize(plain_answers(seen["complaint_records"], seen["recall_pages"], listed))
        assert found(stream_recall_answers(spark, scratch, state_dir=f"{scratch}/state")) == want
        return len(want)

    land("recall_pages", 1, [recall("C0", "2021-05-01"), recall("C1", "2020-01-01")])
    land("complaint_records", 1, [complaint(1, "2021-05-01"), complaint(2, "2021-05-02"), complaint(3, "2020-01-01", "ENGINE")])
    assert check() == 1
    land("recall_pages", 4, [recall("C3", "2022-01-01"), recall("C2", "2022-01-01")])
    assert check() == 2
    land("complaint_records", 2, [complaint(1, "2023-01-01"), complaint(3, "2020-01-01")])
    assert check() == 2
    land("complaint_records", 0, [complaint(2, "2019-01-01")])
    land("recall_pages", 2, [recall("C4", "2021-06-01")])
    assert check() == 2
    land("recall_pages", 3, [])
    assert check() == 2
    land("recall_pages", 0, "no list")
    with pytest.raises(FAILED):
        stream_recall_answers(spark, scratch, state_dir=f"{scratch}/state")


def test_no_landed_rows(spark, sf001, scratch):
    for name in ("complaint_records", "recall_pages", "campaign_vehicles"):
        jobs.table(spark, sf001, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert stream_recall_answers(spark, scratch).count() == 0
