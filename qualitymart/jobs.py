"""Runnable jobs: one function per query, taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``: the landed
feeds (``complaint_records``, ``complaint_responses``, ``recall_pages``),
the stored raw tables (``raw_complaints``, ``raw_recalls``) and the
``watchlist``.  Jobs that write (merged raw tables, marts, quarantines,
stream checkpoints) put their output in a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``) unless ``out_root`` is
given, and return a frame read back from what they wrote.

Runs build on each other when they are given the same ``store``, a lasting
folder: each reads the raw tables that the last one left there, commits its
own as new versions, and publishes marts beside them.  A run that fails leaves
the versions before it current.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qualitymart.functions.scalars import starts_with_ci, strip_text
from qualitymart.operators.merge import untouched_rows as _untouched_rows
from qualitymart.operators.merge import upsert
from qualitymart.operators.records import complaint_columns, recall_columns, with_record
from qualitymart.operators.records import complaint_keys as _complaint_keys
from qualitymart.operators.records import map_complaints as _map_complaints
from qualitymart.operators.records import map_recalls as _map_recalls
from qualitymart.operators.records import recall_keys as _recall_keys
from qualitymart.plans import audits, coverage, histories, ingest, kpis, models, quality, repairs
from qualitymart.plans.incremental import refresh_kpis
from qualitymart.session import shared_dir
from qualitymart.sources import landed
from qualitymart.streaming.merge import merge_positioned, with_position
from qualitymart.tables import (
    CAMPAIGN_VEHICLES_COLUMNS,
    COMPLAINT_RECORDS_COLUMNS,
    COMPLAINT_RESPONSES_COLUMNS,
    RAW_COMPLAINTS_COLUMNS,
    RAW_RECALLS_COLUMNS,
    RAW_TABLES,
    RECALL_PAGES_COLUMNS,
    WATCHLIST_COLUMNS,
    SnapshotTable,
    conform_schema,
    fingerprint,
    read_table,
    select_columns,
)

T = TypeVar("T")

_INPUTS = {
    "complaint_records": COMPLAINT_RECORDS_COLUMNS,
    "complaint_responses": COMPLAINT_RESPONSES_COLUMNS,
    "recall_pages": RECALL_PAGES_COLUMNS,
    "raw_complaints": RAW_COMPLAINTS_COLUMNS,
    "raw_recalls": RAW_RECALLS_COLUMNS,
    "watchlist": WATCHLIST_COLUMNS,
    "campaign_vehicles": CAMPAIGN_VEHICLES_COLUMNS,
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns."""
    return read_table(spark, os.path.join(tables_dir, f"{name}.parquet"), _INPUTS[name])


def run_folder(spark: SparkSession, job: str, out_root: str | None = None) -> str:
    """A fresh output folder for one run of ``job``."""
    root = out_root or f"{shared_dir(spark)}/qualitymart"
    return f"{root.rstrip('/')}/{job}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def stored_table(spark: SparkSession, tables_dir: str, feed: str, store: str | None) -> DataFrame:
    """A stored raw table ('complaints' or 'recalls') as the last run left it
    in ``store``, or the input table when nothing is stored there yet."""
    kept = SnapshotTable(spark, f"{store}/raw_{feed}").read() if store else None
    return table(spark, tables_dir, f"raw_{feed}") if kept is None else select_columns(kept, RAW_TABLES[feed][1])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _ingest_time(ingest_time: dt.datetime | None) -> dt.datetime:
    return ingest_time if ingest_time is not None else _now()


def _models(spark: SparkSession, tables_dir: str, shared: bool = False) -> dict[str, DataFrame]:
    """The models over the stored tables.  ``shared`` writes the
    de-duplicated staging (no payload) once into the shared checkpoint
    folder, for jobs that read the models many times."""
    return models.build_models(
        table(spark, tables_dir, "raw_complaints"),
        table(spark, tables_dir, "raw_recalls"),
        materialize if shared else None,
    )


def materialize(frames: list[DataFrame]) -> list[DataFrame]:
    """Write several frames to the shared folder concurrently; read back."""
    return run_concurrently([lambda d=d: _checkpoint(d) for d in frames])


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a table written once into the shared checkpoint
    folder and read back.  (``DataFrame.checkpoint`` would compute an
    unpersisted plan twice: once for its action, once for the write.)"""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/qualitymart/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_concurrently(tasks: list[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions from driver threads so their jobs share
    the cluster instead of queueing; results in task order.  The first
    failure is raised after every task has finished."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]


def _stage(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a batch once (cutting its lineage, so JSON is parsed once) and
    count its rows from the same write."""
    obs = Observation(f"staged-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


# --------------------------------------------------------------------------
# Landed sources
# --------------------------------------------------------------------------


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall pages as one ordered record set, up to the first empty page."""
    return landed.read_pages(table(spark, tables_dir, "recall_pages"))


def limit_pages(spark: SparkSession, tables_dir: str, max_pages: int = 1) -> DataFrame:
    """Records of at most ``max(1, max_pages)`` leading recall pages."""
    return landed.limit_pages(table(spark, tables_dir, "recall_pages"), max_pages)


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint records inside per-vehicle API response envelopes."""
    return landed.read_envelopes(table(spark, tables_dir, "complaint_responses"))


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file classified as recall or complaint data."""
    return landed.route_records(table(spark, tables_dir, "recall_pages"), table(spark, tables_dir, "complaint_records"))


def payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and first-record key list of every non-empty landed file."""
    return landed.payload_keys(table(spark, tables_dir, "recall_pages"), table(spark, tables_dir, "complaint_records"))


def detect_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recall feed's make and date field names, from its first record."""
    return landed.detect_fields(landed.first_page_records(table(spark, tables_dir, "recall_pages")))


def recall_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary key of every landed recall record."""
    return _recall_keys(read_pages(spark, tables_dir))


def complaint_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary key of every landed complaint record."""
    return _complaint_keys(table(spark, tables_dir, "complaint_records"))


def map_recalls(spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None) -> DataFrame:
    """Every landed recall record mapped to the stored recall columns."""
    return _map_recalls(read_pages(spark, tables_dir), _ingest_time(ingest_time))


def map_complaints(spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None) -> DataFrame:
    """Every landed complaint record mapped to the stored complaint columns."""
    return _map_complaints(table(spark, tables_dir, "complaint_records"), _ingest_time(ingest_time))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received and incident date texts of every complaint record, parsed."""
    return audits.parse_dates(table(spark, tables_dir, "complaint_records"))


def unparsed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint fields with a value that will load as NULL."""
    return audits.unparsed_fields(table(spark, tables_dir, "complaint_records"))


def alias_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each spelling supplies each complaint field."""
    return audits.alias_usage(table(spark, tables_dir, "complaint_records"))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landed version of every complaint."""
    return audits.latest_records(table(spark, tables_dir, "complaint_records"))


def batch_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by more than one landed complaint row."""
    return audits.batch_duplicate_keys(table(spark, tables_dir, "complaint_records"))


def campaign_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall campaigns whose records name several components."""
    return audits.campaign_components(table(spark, tables_dir, "recall_pages"))


def approx_distinct_complaints_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct complaints per make among all landed records."""
    return audits.approx_distinct_complaints_by_make(table(spark, tables_dir, "complaint_records"))


def extract_recalls(
    spark: SparkSession,
    tables_dir: str,
    make: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Landed recall records for a make prefix and report-date window; without
    a make, that of the most stored recalls."""
    make = _most_recalled_make(spark, tables_dir) if make is None else make
    fields = _detected_fields(spark, tables_dir)
    return ingest.extract_recalls(read_pages(spark, tables_dir), fields, make, start_date, end_date).select(
        "page", "pos", "payload"
    )


def _detected_fields(spark: SparkSession, tables_dir: str) -> tuple[str, str | None]:
    row = detect_fields(spark, tables_dir).first()
    return row["make_field"], row["date_field"]


def _most_recalled_make(spark: SparkSession, tables_dir: str) -> str:
    """The make of the most stored recalls (one aggregated row reaches the driver)."""
    makes = table(spark, tables_dir, "raw_recalls").where(F.col("make").isNotNull()).groupBy("make").count()
    top = makes.orderBy(F.desc("count"), "make").first()
    return "" if top is None else top["make"]


def extract_complaints(
    spark: SparkSession, tables_dir: str, make: str | None = None, model: str | None = None, model_year: int | None = None
) -> DataFrame:
    """Landed complaint records of one vehicle.  Without any parameter it is the
    active watch-list vehicle with the most stored complaints; if there is none,
    the result is empty."""
    records = table(spark, tables_dir, "complaint_records")
    if make is None and model is None and model_year is None:
        make, model, model_year = _most_complained_watched_vehicle(spark, tables_dir)
        if make is None:
            return records.select("page", "pos", "payload").limit(0)
    return ingest.extract_complaints(records, make, model, model_year).select("page", "pos", "payload")


def _most_complained_watched_vehicle(spark: SparkSession, tables_dir: str) -> tuple[str | None, str | None, int | None]:
    """The active watch-list vehicle with the most stored complaints (one
    aggregated row reaches the driver)."""
    raw = table(spark, tables_dir, "raw_complaints")
    watched = ingest.watched_vehicles(table(spark, tables_dir, "watchlist"))
    keyed = raw.select(
        F.upper(strip_text(F.col("make"))).alias("_v_make"),
        F.upper(strip_text(F.col("model"))).alias("_v_model"),
        F.col("model_year").alias("_v_year"),
    )
    top = (
        keyed.join(watched, ["_v_make", "_v_model", "_v_year"], "left_semi")
        .groupBy("_v_make", "_v_model", "_v_year")
        .count()
        .orderBy(F.desc("count"), "_v_make", "_v_model", "_v_year")
        .first()
    )
    if top is None:
        return None, None, None
    return top["_v_make"], top["_v_model"], top["_v_year"]


# --------------------------------------------------------------------------
# Filters over the stored tables
# --------------------------------------------------------------------------


def filter_make_prefix(spark: SparkSession, tables_dir: str, make: str | None = None) -> DataFrame:
    """Stored recalls whose make starts with ``make``, case-insensitively;
    without a make, that of the most stored recalls."""
    make = _most_recalled_make(spark, tables_dir) if make is None else make
    raw = table(spark, tables_dir, "raw_recalls")
    return raw.where(F.col("make").isNotNull() & starts_with_ci(F.col("make"), make)).select("recall_pk", "make")


def filter_date_window(
    spark: SparkSession,
    tables_dir: str,
    start_date: str | None = ingest.DEFAULT_START,
    end_date: str | None = ingest.DEFAULT_END,
) -> DataFrame:
    """Stored complaints received inside an inclusive, optionally open window."""
    raw = table(spark, tables_dir, "raw_complaints")
    lo, hi = ingest.as_date(start_date), ingest.as_date(end_date)
    # Plain comparisons (a NULL date fails them) reach the Parquet scan as
    # pushed filters, so row groups outside the window are skipped.
    if lo is not None:
        raw = raw.where(F.col("received_date") >= F.lit(lo))
    if hi is not None:
        raw = raw.where(F.col("received_date") <= F.lit(hi))
    return raw.select("complaint_pk", "received_date")


def filter_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored complaints about any vehicle on the active watch list."""
    raw = table(spark, tables_dir, "raw_complaints")
    wl = table(spark, tables_dir, "watchlist").where(F.col("active"))
    vehicles = wl.select(
        F.upper(strip_text(F.col("make"))).alias("_v_make"),
        F.upper(strip_text(F.col("model"))).alias("_v_model"),
        F.col("model_year").alias("_v_year"),
    ).distinct()
    keyed = raw.select(
        "complaint_pk",
        "make",
        "model",
        "model_year",
        F.upper(strip_text(F.col("make"))).alias("_v_make"),
        F.upper(strip_text(F.col("model"))).alias("_v_model"),
        F.col("model_year").alias("_v_year"),
    )
    return keyed.join(vehicles, ["_v_make", "_v_model", "_v_year"], "left_semi").select(
        "complaint_pk", "make", "model", "model_year"
    )


# --------------------------------------------------------------------------
# Models, KPIs and checks
# --------------------------------------------------------------------------


def stg_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, normalised, de-duplicated complaints from the stored table."""
    return models.stg_complaints(table(spark, tables_dir, "raw_complaints"))


def stg_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, normalised, de-duplicated recalls from the stored table."""
    return models.stg_recalls(table(spark, tables_dir, "raw_recalls"))


def dim_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (make, model, model_year) with a make, from both feeds."""
    return _models(spark, tables_dir)["dim_vehicle"]


def dim_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct normalised component name from both feeds."""
    return _models(spark, tables_dir)["dim_component"]


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day from the earliest to the latest fact date."""
    return _models(spark, tables_dir)["dim_date"]


def fact_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated recalls with hashed vehicle and component keys."""
    return _models(spark, tables_dir)["fact_recalls"]


def fact_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated complaints (by received date) with hashed vehicle and component keys."""
    return _models(spark, tables_dir)["fact_complaints"]


def daily_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint count per received date, vehicle and component."""
    return kpis.daily_complaints(_models(spark, tables_dir)["fact_complaints"])


def daily_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall count per report date, vehicle and component."""
    return kpis.daily_recalls(_models(spark, tables_dir)["fact_recalls"])


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _models(spark, tables_dir)
    return kpis.align_daily(kpis.daily_complaints(m["fact_complaints"]), kpis.daily_recalls(m["fact_recalls"]))


def align_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily recall and complaint counts side by side on date, vehicle and component."""
    return _aligned(spark, tables_dir)


def rolling_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7- and 30-row rolling complaint sums over each vehicle-component series."""
    return kpis.rolling_complaints(_aligned(spark, tables_dir))


def complaint_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 7-row complaint sums and growth from complaints alone."""
    return kpis.complaint_trend(_models(spark, tables_dir)["fact_complaints"])


def calendar_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows with calendar-day windows: last 7 and 30 days and 7-day growth."""
    return kpis.calendar_kpis(_aligned(spark, tables_dir))


def kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI table over the stored raw tables.  The daily counts that it is
    derived from are written to the shared folder when this is called."""
    return kpis.kpis_from_staging(
        models.stg_complaints(table(spark, tables_dir, "raw_complaints")),
        models.stg_recalls(table(spark, tables_dir, "raw_recalls")),
        materialize,
    )


def daily_quality_kpis(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the KPI table in full, write it and return it as written."""
    folder = run_folder(spark, "daily_quality_kpis", out_root)
    snap = SnapshotTable(spark, f"{folder}/mart/mart_daily_quality_kpis").write(kpi_table(spark, tables_dir))
    return spark.read.parquet(snap.path)


def current_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest KPI row of every vehicle-component series."""
    return kpis.current_kpis_from_staging(
        models.stg_complaints(table(spark, tables_dir, "raw_complaints")),
        models.stg_recalls(table(spark, tables_dir, "raw_recalls")),
        materialize,
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of each of the 23 assertions over the models."""
    return quality.quality_report(_models(spark, tables_dir, shared=True))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the cleaned complaint staging relation."""
    return quality.null_counts(_models(spark, tables_dir)["stg_complaints"])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids on more than one vehicle dimension row."""
    return quality.check_unique(_models(spark, tables_dir)["dim_vehicle"], "vehicle_id")


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact foreign keys with no row in their dimension."""
    return quality.relationship_violations(_models(spark, tables_dir, shared=True))


def check_volume_spike(spark: SparkSession, tables_dir: str, factor: float = 10) -> DataFrame:
    """Received dates whose complaints exceed ``factor`` times the previous date's."""
    return quality.check_volume_spike(_models(spark, tables_dir)["stg_complaints"], factor)


def vehicle_volume_spikes(spark: SparkSession, tables_dir: str, factor: float = 10) -> DataFrame:
    """Per vehicle, received dates whose complaints exceed ``factor`` times
    the vehicle's previous date with complaints."""
    return quality.vehicle_volume_spikes(_models(spark, tables_dir)["fact_complaints"], factor)


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per received date with the previous date that had any."""
    return quality.daily_volume(_models(spark, tables_dir)["stg_complaints"])


def normalize_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored component spelling with its normalised name and counts per feed."""
    return audits.normalize_components(table(spark, tables_dir, "raw_complaints"), table(spark, tables_dir, "raw_recalls"))


def rekey_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose key differs from the key their own payload gives."""
    return audits.rekey_audit(table(spark, tables_dir, "raw_complaints"), table(spark, tables_dir, "raw_recalls"))


def approx_distinct_vehicles_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles complained about per normalised component."""
    return audits.approx_distinct_vehicles_by_component(_models(spark, tables_dir)["fact_complaints"])


# --------------------------------------------------------------------------
# Recalls against complaints, and complaints over time
# --------------------------------------------------------------------------


def _coverage_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [table(spark, tables_dir, n) for n in ("raw_complaints", "recall_pages", "campaign_vehicles")]


def recall_complaint_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and components with both recalls and complaints, and which came first."""
    return coverage.recall_complaint_overlap(*_coverage_tables(spark, tables_dir))


def open_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and components with harm complaints that no recall has answered."""
    return coverage.open_defects(*_coverage_tables(spark, tables_dir))


def recall_effect(spark: SparkSession, tables_dir: str, window: int = 365) -> DataFrame:
    """Complaints in the ``window`` days before and after each recall."""
    return coverage.recall_effect(*_coverage_tables(spark, tables_dir), window)


def complaint_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every landed complaint, and when it was current."""
    return histories.complaint_history(table(spark, tables_dir, "complaint_records"))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's complaints had arrived after how many months."""
    return histories.arrival_lag(table(spark, tables_dir, "raw_complaints"), table(spark, tables_dir, "complaint_records"))


def component_share_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's share of a vehicle's monthly complaints, beside its last share."""
    return histories.component_share_by_vehicle(stg_complaints(spark, tables_dir))


# --------------------------------------------------------------------------
# Merges into the stored tables
# --------------------------------------------------------------------------


def _merge_and_write(
    spark: SparkSession,
    folder: str,
    feed: str,
    stored: DataFrame,
    batch: DataFrame,
    order: tuple[str, ...] = ("page", "pos"),
    meta: dict | None = None,
) -> tuple[DataFrame, int]:
    """Stage a mapped batch, merge it into ``stored`` and commit the result
    as a new snapshot of ``<folder>/raw_<feed>``.  Returns the committed
    table and the number of batch rows."""
    staged, n = _stage(batch, f"{folder}/staged_{feed}/{uuid.uuid4().hex}")
    if feed == "complaints":
        merged = ingest.merge_complaints(stored, staged, order)
    else:
        merged = ingest.merge_recalls(stored, staged)
    meta = dict(meta or {})
    meta.update({"extracted": n, "loaded": n})
    snap = SnapshotTable(spark, f"{folder}/raw_{feed}").write(merged, meta)
    return spark.read.parquet(snap.path), n


def upsert_raw(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Merge every landed complaint record into the stored complaint table."""
    folder = store or run_folder(spark, "upsert_raw", out_root)
    batch = ingest.map_complaint_batch(table(spark, tables_dir, "complaint_records"), _ingest_time(ingest_time))
    merged, _ = _merge_and_write(spark, folder, "complaints", stored_table(spark, tables_dir, "complaints", store), batch)
    return merged


def upsert_recalls(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Merge every landed recall record into the stored recall table."""
    folder = store or run_folder(spark, "upsert_recalls", out_root)
    batch = ingest.map_recall_batch(read_pages(spark, tables_dir), _ingest_time(ingest_time))
    merged, _ = _merge_and_write(spark, folder, "recalls", stored_table(spark, tables_dir, "recalls", store), batch)
    return merged


def backfill_complaints(spark: SparkSession, tables_dir: str, out_root: str | None = None, store: str | None = None) -> DataFrame:
    """Fill gaps in the stored complaints from their own payloads, as a new version."""
    folder = store or run_folder(spark, "backfill_complaints", out_root)
    repaired = repairs.backfill_complaints(stored_table(spark, tables_dir, "complaints", store))
    return spark.read.parquet(SnapshotTable(spark, f"{folder}/raw_complaints").write(repaired).path)


def merge_split_complaints(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Merge every landed complaint record, then keep only the latest row of each complaint
    that has no id and was stored under several keys."""
    folder = store or run_folder(spark, "merge_split_complaints", out_root)
    batch = ingest.map_complaint_batch(table(spark, tables_dir, "complaint_records"), _ingest_time(ingest_time))
    batch, _ = _stage(batch.withColumnsRenamed({"page": "_page", "pos": "_pos"}), f"{folder}/staged_complaints/{uuid.uuid4().hex}")
    merged = _checkpoint(merge_positioned(with_position(stored_table(spark, tables_dir, "complaints", store)), batch, "complaint_pk"))
    return spark.read.parquet(SnapshotTable(spark, f"{folder}/raw_complaints").write(repairs.merge_split_complaints(merged)).path)


def untouched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored complaint rows a merge of all landed records leaves alone."""
    keys = _complaint_keys(table(spark, tables_dir, "complaint_records"))
    return _untouched_rows(table(spark, tables_dir, "raw_complaints"), keys, "complaint_pk")


def upsert_changes(spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None) -> DataFrame:
    """What merging all landed complaint records would do to each key."""
    batch = ingest.map_complaint_batch(table(spark, tables_dir, "complaint_records"), _ingest_time(ingest_time))
    return audits.upsert_changes(table(spark, tables_dir, "raw_complaints"), batch)


def ingest_complaints(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Landed complaints of every active watch-list vehicle, upserted."""
    folder = store or run_folder(spark, "ingest_complaints", out_root)
    selected = ingest.select_watched_complaints(
        table(spark, tables_dir, "complaint_records"), table(spark, tables_dir, "watchlist")
    )
    batch = ingest.map_complaint_batch(selected, _ingest_time(ingest_time))
    merged, _ = _merge_and_write(spark, folder, "complaints", stored_table(spark, tables_dir, "complaints", store), batch)
    return merged


def ingest_envelopes(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Complaint records inside API responses, upserted."""
    folder = store or run_folder(spark, "ingest_envelopes", out_root)
    records = read_envelopes(spark, tables_dir)
    batch = ingest.map_complaint_batch(records, _ingest_time(ingest_time), order=("response_id", "pos"))
    merged, _ = _merge_and_write(
        spark, folder, "complaints", stored_table(spark, tables_dir, "complaints", store), batch, order=("response_id", "pos")
    )
    return merged


def ingest_recalls(
    spark: SparkSession,
    tables_dir: str,
    make: str = ingest.DEFAULT_MAKE,
    start_date: str | None = ingest.DEFAULT_START,
    end_date: str | None = ingest.DEFAULT_END,
    ingest_time: dt.datetime | None = None,
    out_root: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Recall feed filtered by make prefix and date window, upserted.  A
    blank make or date takes its default."""
    folder = store or run_folder(spark, "ingest_recalls", out_root)
    merged, _ = _ingest_recalls_into(
        spark,
        tables_dir,
        folder,
        store,
        ingest.with_default(make, ingest.DEFAULT_MAKE),
        ingest.as_date(ingest.with_default(start_date, ingest.DEFAULT_START)),
        ingest.as_date(ingest.with_default(end_date, ingest.DEFAULT_END)),
        _ingest_time(ingest_time),
    )
    return merged


def _ingest_recalls_into(spark, tables_dir, folder, store, make, start_date, end_date, ingest_time):
    records = read_pages(spark, tables_dir)
    selected = ingest.extract_recalls(records, _detected_fields(spark, tables_dir), make, start_date, end_date)
    batch = ingest.map_recall_batch(selected, ingest_time)
    return _merge_and_write(spark, folder, "recalls", stored_table(spark, tables_dir, "recalls", store), batch)


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    make: str | None = ingest.DEFAULT_MAKE,
    start_date: str | None = ingest.DEFAULT_START,
    end_date: str | None = ingest.DEFAULT_END,
    model: str | None = None,
    model_year: int | str | None = None,
    ingest_time: dt.datetime | None = None,
    out_root: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """One ingest run: recalls for a make and window, then complaints of one
    vehicle when model and year are given; returns the one-row run report.
    A blank make or date takes its default (dates: calendar 2024).  The recall table stays written if
    the complaint step fails."""
    started = _now()
    folder = store or run_folder(spark, "run_ingest", out_root)
    at = _ingest_time(ingest_time)
    make = ingest.with_default(make, ingest.DEFAULT_MAKE)
    start = ingest.as_date(ingest.with_default(start_date, ingest.DEFAULT_START))
    end = ingest.as_date(ingest.with_default(end_date, ingest.DEFAULT_END))
    _, recalls_n = _ingest_recalls_into(spark, tables_dir, folder, store, make, start, end, at)
    model, model_year = ingest.blank_to_none(model), ingest.blank_to_none(model_year)
    skipped = model is None or model_year is None
    complaints_n = 0
    if not skipped:
        selected = ingest.extract_complaints(table(spark, tables_dir, "complaint_records"), make, model, model_year)
        batch = ingest.map_complaint_batch(selected, at)
        _, complaints_n = _merge_and_write(
            spark, folder, "complaints", stored_table(spark, tables_dir, "complaints", store), batch
        )
    report = [(make, start, end, recalls_n, recalls_n, complaints_n, complaints_n, skipped, [], started, _now())]
    return spark.createDataFrame(
        report,
        "make string, start_date date, end_date date, recalls_extracted bigint, recalls_loaded bigint, "
        "complaints_extracted bigint, complaints_loaded bigint, complaints_skipped boolean, "
        "errors array<string>, started_at timestamp, finished_at timestamp",
    )


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted and loaded counts per feed for an ingest of all landed
    records, with the number of distinct keys among them."""
    records = read_pages(spark, tables_dir)
    selected = ingest.extract_recalls(records, _detected_fields(spark, tables_dir), "", None, None)
    recalls = _recall_keys(selected).agg(
        F.count(F.lit(1)).alias("extracted"), F.count_distinct("recall_pk").alias("distinct_keys")
    )
    complaints = _complaint_keys(table(spark, tables_dir, "complaint_records")).agg(
        F.count(F.lit(1)).alias("extracted"), F.count_distinct("complaint_pk").alias("distinct_keys")
    )
    return recalls.select(
        F.lit("recalls").alias("feed"), "extracted", F.col("extracted").alias("loaded"), "distinct_keys"
    ).unionByName(
        complaints.select(
            F.lit("complaints").alias("feed"), "extracted", F.col("extracted").alias("loaded"), "distinct_keys"
        )
    )


def route_and_load(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None
) -> DataFrame:
    """Load every landed file into the table its first record points to;
    report each file's feed and submitted record count."""
    folder = run_folder(spark, "route_and_load", out_root)
    at = _ingest_time(ingest_time)
    pages = table(spark, tables_dir, "recall_pages")
    crecs = table(spark, tables_dir, "complaint_records")
    routes = landed.route_records(pages, crecs)
    records = (
        landed.explode_pages(pages)
        .select(F.lit("recall_pages").alias("_file_source"), "page", "pos", "payload")
        .unionByName(crecs.select(F.lit("complaint_records").alias("_file_source"), "page", "pos", "payload"))
    )
    routed = records.join(
        routes.select(F.col("source").alias("_file_source"), "page", "feed"), ["_file_source", "page"]
    )
    order = ("_file_source", "page", "pos")
    for feed in ("recalls", "complaints"):
        cols = recall_columns(at) if feed == "recalls" else complaint_columns(at)
        mapped = with_record(routed.where(F.col("feed") == feed)).select(*order, *cols)
        staged, _ = _stage(mapped, f"{folder}/staged_{feed}")
        key = "recall_pk" if feed == "recalls" else "complaint_pk"
        columns = ingest.RECALL_COLUMNS if feed == "recalls" else ingest.COMPLAINT_COLUMNS
        merged = upsert(
            table(spark, tables_dir, f"raw_{feed}"), staged, key, [F.col(c).desc() for c in order], columns
        )
        SnapshotTable(spark, f"{folder}/raw_{feed}").write(merged)
    loaded = F.when(F.col("feed") == "invalid", F.lit(0)).otherwise(F.col("n_records")).cast("bigint")
    return routes.select("source", "page", "feed", loaded.alias("loaded"))


def conform_raw(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the stored complaint table's declared rules; rows breaking them go to a
    quarantine table with their reason.  Returns the conforming rows."""
    folder = run_folder(spark, "conform_raw", out_root)
    raw = conform_schema(spark.read.parquet(os.path.join(tables_dir, "raw_complaints.parquet")), RAW_COMPLAINTS_COLUMNS)
    good, bad = audits.conform_complaints(raw, F.lit(_now()).cast("timestamp"))
    _, snap = run_concurrently(
        [
            lambda: SnapshotTable(spark, f"{folder}/quarantine_complaints").write(bad),
            lambda: SnapshotTable(spark, f"{folder}/raw_complaints").write(good),
        ]
    )
    return select_columns(spark.read.parquet(snap.path), RAW_COMPLAINTS_COLUMNS)


# --------------------------------------------------------------------------
# Mart builds
# --------------------------------------------------------------------------

MART_TABLES = ["dim_vehicle", "dim_component", "dim_date", "fact_recalls", "fact_complaints"]


def _date_sorted(df: DataFrame) -> DataFrame:
    """Sort each write task's rows by date (no shuffle), so Parquet min/max
    statistics let readers of a date range skip row groups."""
    return df.sortWithinPartitions("date_id") if "date_id" in df.columns else df


def publish_marts(
    spark: SparkSession, raw_complaints: DataFrame, raw_recalls: DataFrame, mart_root: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build every model and publish it by layer: staging as temporary views
    (``stg_recalls``, ``stg_complaints``), marts written in full into one new
    build folder that becomes current only once every table is written.

    The marts read one de-duplicated staging per feed, checkpointed without
    its payload, instead of repeating the de-duplication for every table.
    Returns the published relations (marts read back, staging as that
    checkpoint) and the row counts.
    """
    built = models.build_models(raw_complaints, raw_recalls, materialize)
    models.stg_recalls(raw_recalls).createOrReplaceTempView("stg_recalls")
    models.stg_complaints(raw_complaints).createOrReplaceTempView("stg_complaints")
    builds = SnapshotTable(spark, mart_root)
    build_path = builds.begin()
    counts: dict[str, int] = {}
    def write_mart(name: str) -> Callable[[], int]:
        def run() -> int:
            obs = Observation(f"{name}-{uuid.uuid4().hex}")
            _date_sorted(built[name]).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(
                f"{build_path}/{name}"
            )
            return int(obs.get["rows"])

        return run

    for name, n in zip(MART_TABLES, run_concurrently([write_mart(n) for n in MART_TABLES])):
        counts[name] = n
    published = {n: spark.read.parquet(f"{build_path}/{n}") for n in MART_TABLES}
    kpi = kpis.daily_quality_kpis(
        published["fact_recalls"], published["fact_complaints"], published["dim_vehicle"], published["dim_component"]
    )
    obs = Observation(f"kpis-{uuid.uuid4().hex}")
    _date_sorted(kpi).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{build_path}/mart_daily_quality_kpis")
    counts["mart_daily_quality_kpis"] = int(obs.get["rows"])
    published["mart_daily_quality_kpis"] = spark.read.parquet(f"{build_path}/mart_daily_quality_kpis")
    counts["stg_recalls"] = built["stg_recalls"].count()
    counts["stg_complaints"] = built["stg_complaints"].count()
    builds.commit(build_path, {"rows": counts})
    published["stg_recalls"] = built["stg_recalls"]
    published["stg_complaints"] = built["stg_complaints"]
    rows = [("stg", n, counts[n]) for n in ("stg_recalls", "stg_complaints")] + [
        ("mart", n, counts[n]) for n in MART_TABLES + ["mart_daily_quality_kpis"]
    ]
    report = spark.createDataFrame(rows, "layer string, name string, rows bigint")
    return published, report


def build_marts(spark: SparkSession, tables_dir: str, out_root: str | None = None, store: str | None = None) -> DataFrame:
    """Rebuild and publish every staging relation, dimension, fact and the
    KPI table from the stored raw tables; one row per published relation."""
    folder = store or run_folder(spark, "build_marts", out_root)
    _, report = publish_marts(
        spark, stored_table(spark, tables_dir, "complaints", store), stored_table(spark, tables_dir, "recalls", store), f"{folder}/mart"
    )
    return report


def refresh_all(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Merge all landed recalls and complaints into the raw tables, rebuild
    the marts and return the quality report over the rebuilt models."""
    folder = store or run_folder(spark, "refresh_all", out_root)
    at = _ingest_time(ingest_time)
    recalls_batch = ingest.map_recall_batch(read_pages(spark, tables_dir), at)
    complaints_batch = ingest.map_complaint_batch(table(spark, tables_dir, "complaint_records"), at)
    (raw_r, _), (raw_c, _) = run_concurrently(
        [
            lambda: _merge_and_write(spark, folder, "recalls", stored_table(spark, tables_dir, "recalls", store), recalls_batch),
            lambda: _merge_and_write(
                spark, folder, "complaints", stored_table(spark, tables_dir, "complaints", store), complaints_batch
            ),
        ]
    )
    published, _ = publish_marts(
        spark, select_columns(raw_c, RAW_COMPLAINTS_COLUMNS), select_columns(raw_r, RAW_RECALLS_COLUMNS), f"{folder}/mart"
    )
    return quality.quality_report(published)


def _source(spark: SparkSession, tables_dir: str, feed: str, store: str) -> dict[str, str]:
    """Where the raw table of ``feed`` lies now: a version in ``store``, which never
    changes, or the input table with what tells whether it has been replaced."""
    snap = SnapshotTable(spark, f"{store}/raw_{feed}").current()
    if snap is not None:
        return {"path": snap.path}
    path = os.path.join(tables_dir, f"raw_{feed}.parquet")
    return {"path": path, "files": fingerprint(spark, path)}


def _is_there(spark: SparkSession, source: dict[str, str]) -> bool:
    return "files" not in source or fingerprint(spark, source["path"]) == source["files"]


def refresh_kpi_table(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Bring the KPI table in ``store`` up to date with the raw tables there,
    whichever jobs have written to them since.

    Each version of the KPI table records the raw tables that it was built on.  The
    vehicles whose counts differ from those are recomputed.  Without such a record, or
    if an input table has been replaced since, the KPI table is built in full."""
    kept = SnapshotTable(spark, f"{store}/mart_daily_quality_kpis")
    now = {feed: _source(spark, tables_dir, feed, store) for feed in RAW_TABLES}
    snap = kept.current()
    built_on = None if snap is None else snap.meta.get("built_on")
    if built_on == now:
        return spark.read.parquet(snap.path)
    frames = {}  # one frame for each source, so that an unchanged table is not compared

    def read(source: dict[str, str], feed: str) -> DataFrame:
        if source["path"] not in frames:
            kept_raw = SnapshotTable(spark, f"{store}/raw_{feed}")
            rows = spark.read.parquet(source["path"]) if "files" in source else kept_raw.rows_of(kept_raw.at(source["path"]))
            frames[source["path"]] = select_columns(rows, RAW_TABLES[feed][1])
        return frames[source["path"]]

    raw = read(now["complaints"], "complaints"), read(now["recalls"], "recalls")
    if built_on is not None and all(_is_there(spark, s) for s in built_on.values()):
        before = read(built_on["complaints"], "complaints"), read(built_on["recalls"], "recalls")
        fresh = refresh_kpis(spark.read.parquet(snap.path), before, raw, materialize)
    else:
        fresh = kpis.kpis_from_staging(models.stg_complaints(raw[0]), models.stg_recalls(raw[1]), materialize)
    return spark.read.parquet(kept.write(fresh, {"built_on": now}).path)


def kpi_incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    ingest_time: dt.datetime | None = None,
    out_root: str | None = None,
    store: str | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Merge landed complaint records (all, or ``records``), then bring the KPI
    table up to date by recomputing only the vehicles that have changed.

    The KPI table that an earlier run left in ``store`` is used; without one
    it is built first."""
    folder = store or run_folder(spark, "kpi_incremental_refresh", out_root)
    stored = stored_table(spark, tables_dir, "complaints", store)
    records = table(spark, tables_dir, "complaint_records") if records is None else records
    batch = ingest.map_complaint_batch(records, _ingest_time(ingest_time))
    steps = [lambda: _stage(batch, f"{folder}/staged_complaints/{uuid.uuid4().hex}")[0]]
    if SnapshotTable(spark, f"{folder}/mart_daily_quality_kpis").current() is None:
        steps.append(lambda: refresh_kpi_table(spark, tables_dir, folder))
    staged = run_concurrently(steps)[0]
    SnapshotTable(spark, f"{folder}/raw_complaints").write(ingest.merge_complaints(stored, staged))
    return refresh_kpi_table(spark, tables_dir, folder)
