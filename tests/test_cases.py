"""Hand-built cases for the rules that are easy to get wrong.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qualitymart.operators.merge import upsert
from qualitymart.operators.records import complaint_keys, map_complaints, map_recalls, recall_keys
from qualitymart.plans import ingest, quality
from qualitymart.sources import landed
from qualitymart.tables import RAW_COMPLAINTS_COLUMNS, ddl

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

RECALLS = [
    '{"nhtsa_id":" 24V001 ","manufacturer":"Acme, Inc.","component":"AIR  BAGS","report_received_date":"2024-01-02T00:00:00.000"}',
    '{"NHTSA_ID":"24V002","make":"ACME","report_date":"2024-1-3"}',
    '{"nhtsa_id":"  ","NHTSA_ID":"24V003","manufacturer":" acme ","component":"brakes","report_received_date":"2024-01-04","subject":" Leak "}',
    '{"nhtsa_id":"24V004","manufacturer":"ACME","recall_date":"2024-01-05"}',
    "{}",
]
COMPLAINTS = [
    '{"ODINumber":1001,"Make":"ACME","Model":"Z","ModelYear":"2024","Component":"AIR BAGS","IncidentDate":"2023-12-30","DateReceived":"2024-01-02","State":"CA"}',
    '{"odiNumber":1002,"make":"ACME","date_received":"01/02/2024"}',
    '{"ODINumber":0,"odi_number":"1003","Make":"","make":"acme","Year":" 2023 "}',
    '{"Make":"Acme","Model":"z","ModelYear":"2024.0","Component":"Seats","DateReceived":"2024-01-03","Description":" Loose "}',
    '{"odi_number":"","complaint_number":"C-9","make":"","DateReceived":"2024-01-04"}',
]
DIGEST_A = "2a89285025a770c22e488ea5e2e4c4ce44d1382cdeb4127c27e1e035df32b688"
DIGEST_B = "be5be69f55e91af25e54ecc2154d4da359b67b3b27e25f5cc0b3ff54eb74dff3"
DIGEST_C = "6294e7500ff8dda712ee86d8a9516a89473d033310d5bc7113ea2fc708c15ada"


def _records(spark, payloads):
    return spark.createDataFrame([(1, i, p) for i, p in enumerate(payloads)], "page bigint, pos int, payload string")


def test_recall_keys_and_columns(spark):
    recs = _records(spark, RECALLS)
    keys = [r["recall_pk"] for r in recall_keys(recs).orderBy("pos").collect()]
    assert keys == ["nhtsa:24V001", "nhtsa:24V002", "hash:" + DIGEST_A, "nhtsa:24V004", "hash:" + DIGEST_B]
    rows = map_recalls(recs, AT).orderBy("pos").collect()
    assert [r["source_id"] for r in rows] == [" 24V001 ", None, "  ", "24V004", None]
    assert [r["make"] for r in rows] == ["Acme, Inc.", "ACME", " acme ", "ACME", None]
    assert [r["report_date"] for r in rows] == [
        dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4), None, None
    ]
    assert all(r["model"] is None and r["model_year"] is None for r in rows)


def test_complaint_keys_and_columns(spark):
    recs = _records(spark, COMPLAINTS)
    keys = [r["complaint_pk"] for r in complaint_keys(recs).orderBy("pos").collect()]
    assert keys == ["odi:1001", "odi:1002", "odi:1003", "hash:" + DIGEST_C, "odi:C-9"]
    rows = map_complaints(recs, AT).orderBy("pos").collect()
    assert [r["odi_number"] for r in rows] == ["1001", None, "1003", None, ""]
    assert [r["make"] for r in rows] == ["ACME", "ACME", "acme", "Acme", ""]
    assert [r["model_year"] for r in rows] == [2024, None, 2023, None, None]
    assert [r["received_date"] for r in rows] == [dt.date(2024, 1, 2), None, None, dt.date(2024, 1, 3), dt.date(2024, 1, 4)]


def test_truthiness_of_non_strings(spark):
    # Made-up records: falsy numbers, booleans and containers fall through; "0" does not.
    recs = _records(
        spark,
        [
            '{"ODINumber":0.0,"odi_number":false,"odiNumber":[],"complaint_number":{}}',
            '{"ODINumber":"0"}',
            '{"ODINumber":" \\u2003","odi_number":"7"}',
            '{"Year":0}',
            '{"ODINumber":true}',
        ],
    )
    keys = [r["complaint_pk"] for r in complaint_keys(recs).orderBy("pos").collect()]
    assert keys[0].startswith("hash:")
    assert keys[1] == "odi:0"
    assert keys[2].startswith("hash:")
    assert keys[4] == "odi:true"
    years = [r["model_year"] for r in map_complaints(recs, AT).orderBy("pos").collect()]
    assert years[3] == 0


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-03-04", dt.date(2021, 3, 4)),
        ("2021-03-04T00:00:00.000", dt.date(2021, 3, 4)),
        ("2021-3-4", dt.date(2021, 3, 4)),
        (" 2021-3-4 ", dt.date(2021, 3, 4)),
        ("03/04/2021", None),
        ("2021-3-4T00", None),
        ("2021-03- 4", None),
        ("0000-01-01", None),
        ("2021-02-30", None),
        ("2024", None),
        ("٢٠٢١-03-04", None),
        ("", None),
    ],
)
def test_parse_date(spark, text, expected):
    from qualitymart.functions.scalars import parse_date

    got = spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t")).alias("d")).first()["d"]
    assert got == expected


def test_upsert_cases(spark):
    schema = "k string, state string, page bigint, pos int"
    order = [F.col("page").desc(), F.col("pos").desc()]

    def run(stored, batch):
        s = spark.createDataFrame(stored, schema)
        b = spark.createDataFrame(batch, schema)
        return sorted((r["k"], r["state"]) for r in upsert(s, b, "k", order, ["k", "state"]).collect())

    assert run([("a", "CA", 0, 0), ("b", "NY", 0, 1)], [("b", None, 1, 0), ("c", "TX", 1, 1)]) == [
        ("a", "CA"), ("b", None), ("c", "TX")
    ]
    assert run([("a", "CA", 0, 0)], []) == [("a", "CA")]
    assert run([], [("a", "CA", 1, 0), ("a", "WA", 1, 1)]) == [("a", "WA")]


def _raw(spark, mapped, columns):
    return mapped.select(*[n for n, _ in columns])


def test_component_normalisation(spark):
    df = spark.createDataFrame([("\tAir  Bags ",), ("   ",), ("\t",)], "component string")
    from qualitymart.functions.scalars import blank_to_null, normalize_component

    got = [r[0] for r in df.select(normalize_component(blank_to_null(F.col("component")))).collect()]
    assert got == [" air bags", None, " "]


def _series(spark, rows):
    return spark.createDataFrame(
        rows, "date_id date, vehicle_id string, component_id string, recall_count bigint, complaint_count bigint"
    )


WINDOW_CASES = [
    ("2024-01-01", 1, 1, 1, None, 1, 1, 1),
    ("2024-01-02", 2, 3, 3, None, 3, 3, 3),
    ("2024-01-03", 3, 6, 6, None, 6, 6, 6),
    ("2024-01-10", 0, 6, 6, None, 0, 6, -6),
    ("2024-01-11", 5, 11, 11, None, 5, 11, -1),
    ("2024-01-12", 6, 17, 17, None, 11, 17, 5),
    ("2024-01-13", 7, 24, 24, None, 18, 24, 12),
    ("2024-01-14", 8, 31, 32, 30, 26, 32, 20),
    ("2024-02-20", 9, 38, 41, 35, 9, 9, 9),
    ("2024-02-21", 10, 45, 51, 39, 19, 19, 19),
]


def test_quality_checks_catch_planted_defects(spark):
    one = spark.createDataFrame([("a",), (None,), (None,)], "x string")
    assert quality.check_not_null(one, "x").count() == 2
    dup = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "x string")
    assert [r["x"] for r in quality.check_unique(dup, "x").collect()] == ["a"]
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "x string")
    parent = spark.createDataFrame([("a",)], "x string")
    assert [r["x"] for r in quality.check_relationship(child, "x", parent, "x").collect()] == ["z", "z"]
    days = [("2024-01-01", 1), ("2024-01-02", 10), ("2024-01-03", 1), ("2024-01-09", 11), (None, 50)]
    stg = spark.createDataFrame(
        [(None if d is None else dt.date.fromisoformat(d),) for d, n in days for _ in range(n)], "received_date date"
    )
    spikes = [(r["received_date"], r["n"], r["prev_n"]) for r in quality.check_volume_spike(stg).collect()]
    assert spikes == [(dt.date(2024, 1, 9), 11, 1)]


def _pages(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, AT, b) for i, b in enumerate(bodies)], "page bigint, fetched_at timestamp, body string"
    )


def test_read_and_limit_pages(spark):
    bodies = ['[{"a":1},{"a":2}]', '[{"a":3}]', "[]", '[{"a":4},{"a":5},{"a":6},{"a":7},{"a":8}]']
    pages = _pages(spark, bodies)
    assert landed.read_pages(pages).count() == 3
    assert landed.limit_pages(pages, 0).count() == 2
    assert landed.limit_pages(pages, 1).count() == 2
    assert landed.limit_pages(pages, 2).count() == 3
    assert landed.limit_pages(pages, 10).count() == 3


def test_malformed_page_fails(spark):
    pages = _pages(spark, ['[{"a":1}', "[]"])
    with pytest.raises(Exception):
        landed.read_pages(pages).collect()
    with pytest.raises(Exception):
        landed.read_pages(_pages(spark, ['{"a":1}'])).collect()


def test_read_envelopes(spark):
    bodies = [
        '{"results":[],"Results":[{"a":1}]}',
        '{"results":{"a":1},"Results":[{"a":1}]}',
        "{}",
        '{"Count":2,"results":[{"a":1},{"b":2}]}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "response_id bigint, body string")
    got = sorted((r["response_id"], r["pos"]) for r in landed.read_envelopes(df).collect())
    assert got == [(0, 0), (3, 0), (3, 1)]


def test_route_detect_and_profile(spark):
    pages = _pages(spark, ["[" + RECALLS[0] + "]", "[" + RECALLS[1] + "]", "[]"])
    crecs = spark.createDataFrame([(7, 0, AT, COMPLAINTS[0])], "page bigint, pos int, landed_at timestamp, payload string")
    routes = {(r["source"], r["page"]): r["feed"] for r in landed.route_records(pages, crecs).collect()}
    assert routes == {
        ("recall_pages", 1): "recalls",
        ("recall_pages", 2): "complaints",
        ("recall_pages", 3): "invalid",
        ("complaint_records", 7): "complaints",
    }
    for first, expected in ((RECALLS[0], ("manufacturer", "report_received_date")), (RECALLS[1], ("make", None)), (RECALLS[3], ("manufacturer", "recall_date"))):
        row = landed.detect_fields(_records(spark, [first])).first()
        assert (row["make_field"], row["date_field"]) == expected
    keys = {r["page"]: r["first_keys"] for r in landed.payload_keys(pages, crecs).collect()}
    assert keys[1] == sorted(["nhtsa_id", "manufacturer", "component", "report_received_date"])
    assert 3 not in keys


def test_make_prefix_and_date_window(spark):
    recs = _records(
        spark,
        [
            '{"manufacturer":"Acme, Inc.","report_received_date":"2024-01-02"}',
            '{"manufacturer":" acme ","report_received_date":"2024-01-02"}',
            '{"report_received_date":"2024-01-02"}',
            '{"manufacturer":"ACME","report_received_date":"2024-01-05"}',
            '{"manufacturer":"ACME","report_received_date":"2024-01-01"}',
            '{"manufacturer":"ACME","report_received_date":null}',
            '{"manufacturer":"ACME","report_received_date":"2024-01-04"}',
        ],
    )
    got = ingest.extract_recalls(recs, ("manufacturer", "report_received_date"), "acme", "2024-01-02", "2024-01-04")
    assert sorted(r["pos"] for r in got.collect()) == [0, 6]
    none = ingest.extract_recalls(recs, ("manufacturer", None), "A_ME", None, None)
    assert none.count() == 0


def test_extract_complaints_ignores_dates_and_needs_vehicle(spark):
    recs = _records(spark, [COMPLAINTS[0], COMPLAINTS[3], '{"Make":" acme ","Model":"z ","ModelYear":2024,"DateReceived":"1999-01-01"}'])
    assert ingest.extract_complaints(recs, "ACME", "Z", 2024).count() == 2
    for model, year in ((None, 2024), ("Z", None)):
        with pytest.raises(ValueError, match="required"):
            ingest.extract_complaints(recs, "ACME", model, year)


def test_conform_quarantines_broken_rows(spark):
    from qualitymart.plans.audits import conform_complaints

    cols = ddl(RAW_COMPLAINTS_COLUMNS)
    base = [None] * 14
    rows = []
    for pk, payload, source in (("a", "{}", None), ("b", "{}", "nhtsa"), ("b", "{}", "nhtsa"), (None, "{}", "x"), ("c", None, "x")):
        r = list(base)
        r[0], r[13], r[1] = pk, payload, source
        rows.append(tuple(r))
    raw = spark.createDataFrame(rows, cols)
    good, bad = conform_complaints(raw, F.lit(AT).cast("timestamp"))
    g = good.collect()
    assert [(r["complaint_pk"], r["source"]) for r in g] == [("a", "socrata")]
    assert g[0]["ingested_at"] is not None
    assert sorted(r["reason"] for r in bad.collect()) == [
        "complaint_pk is NULL", "complaint_pk is not unique", "complaint_pk is not unique", "raw_payload is NULL"
    ]


def test_vehicle_volume_spikes(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    # Made-up daily counts: vehicle v jumps 1 -> 11 after a gap; w moves 2 -> 20, exactly 10x.
    for vid, day, n in (("v", 0, 1), ("v", 5, 11), ("v", 6, 1), ("w", 0, 2), ("w", 1, 20)):
        rows += [(f"{vid}{day}-{i}", vid, start + dt.timedelta(days=day)) for i in range(n)]
    fc = spark.createDataFrame(rows, "complaint_pk string, vehicle_id string, date_id date")
    got = [(r["vehicle_id"], r["received_date"], r["n"], r["prev_n"]) for r in quality.vehicle_volume_spikes(fc).collect()]
    assert got == [("v", start + dt.timedelta(days=5), 11, 1)]


def test_detect_fields_without_records_gives_one_row(spark):
    empty = spark.createDataFrame([], "page bigint, pos int, payload string")
    rows = landed.detect_fields(empty).collect()
    assert len(rows) == 1
    assert (rows[0]["page"], rows[0]["pos"], rows[0]["make_field"], rows[0]["date_field"]) == (None, None, "make", None)
