"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from qualitymart import jobs

# Queries whose plans are checked; the daily-volume series is the only
# window allowed to run without partitioning (one row per calendar day).
QUERIES = [
    "kpi_table",
    "current_kpis",
    "calendar_kpis",
    "complaint_trend",
    "quality_report",
    "check_relationship",
    "map_complaints",
    "complaint_keys",
    "alias_usage",
    "latest_per_key",
    "batch_duplicate_keys",
    "upsert_changes",
    "untouched_rows",
    "filter_vehicles",
    "normalize_components",
    "read_envelopes",
    "route_records",
    "campaign_components",
    "vehicle_volume_spikes",
]
GLOBAL_WINDOW_OK = {"daily_volume", "check_volume_spike"}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES + sorted(GLOBAL_WINDOW_OK))
def test_no_python_udf_and_partitioned_windows(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if name not in GLOBAL_WINDOW_OK:
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), line


def test_latest_per_key_limits_before_the_shuffle(spark, sf001):
    plan = jobs.latest_per_key(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture()
def long_plan_strings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_date_window_reaches_the_scan(spark, sf001, long_plan_strings):
    plan = jobs.filter_date_window(spark, sf001)._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(received_date", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(received_date", plan)


def test_kpi_build_reads_the_raw_tables_only_through_one_aggregate(spark, sf001):
    plan = _plan(jobs.kpi_table(spark, sf001))
    final = plan.split("== Initial Plan ==")[0]
    assert "raw_complaints.parquet" not in final and "raw_recalls.parquet" not in final


def test_staging_scan_prunes_the_payload(spark, sf001, long_plan_strings):
    plan = jobs.fact_complaints(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("raw_payload" not in s for s in schemas)
