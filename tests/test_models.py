"""Staging, star schema, KPIs and checks against a row-by-row version."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qualitymart import jobs
from qualitymart.functions.scalars import utc_ntz
from tests.compare import normalize
from tests.plain_models import Plain

QUERIES = [
    "stg_complaints", "stg_recalls", "dim_vehicle", "dim_component", "dim_date", "fact_recalls", "fact_complaints",
    "daily_complaints", "daily_recalls", "align_daily", "rolling_complaints", "complaint_trend", "calendar_kpis",
    "daily_quality_kpis", "current_kpis", "daily_volume", "check_not_null", "check_relationship",
]


@pytest.fixture(scope="module")
def plain():
    made = {}
    return lambda sf_dir: made.setdefault(sf_dir, Plain(sf_dir))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_plain_version(spark, request, plain, which, name):
    sf_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, sf_dir)
    want = getattr(plain(sf_dir), name)
    assert normalize(map(tuple, got.collect())) == normalize(tuple(r[c] for c in got.columns) for r in want)
    assert want or name == "check_relationship"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_checks_match_plain_version(spark, request, plain, which):
    sf_dir = request.getfixturevalue(which)
    report = {tuple(r)[:3]: r["failures"] for r in jobs.quality_report(spark, sf_dir).collect()}
    assert len(report) == 23 and report == plain(sf_dir).failures()
    spikes = jobs.check_volume_spike(spark, sf_dir, factor=3)
    want = [(r["received_date"], r["n"], r["prev_n"]) for r in plain(sf_dir).spikes(3)]
    assert want and normalize(tuple(r) for r in spikes.select("received_date", "n", "prev_n").collect()) == normalize(want)


def test_ingest_time_is_utc_in_any_session_zone(spark):
    """Both instants read 01:30 in New York on the night the clocks go back."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp'2024-11-03 05:30:00Z' AS at UNION ALL SELECT timestamp'2024-11-03 06:30:00Z'")
        got = {r[0] for r in rows.select(utc_ntz("at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30)}


def test_estimates_of_small_groups_are_close(spark):
    from qualitymart.plans.audits import approx_distinct_vehicles_by_component

    rows = spark.range(2000 * 15).select((F.col("id") % 2000).cast("string").alias("component_norm"), F.md5(F.col("id").cast("string")).alias("vehicle_id"))
    found = approx_distinct_vehicles_by_component(rows)
    assert found.where(F.abs(F.col("est_vehicles") - 15) > 0.75).count() == 0
