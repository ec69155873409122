"""Runs that build on each other in one lasting store, and what they changed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymart import jobs
from qualitymart.functions.scalars import utc_ntz
from qualitymart.operators.merge import latest_per_key, newest_rows, row_changes, untouched_rows
from qualitymart.plans import audits, ingest, kpis
from qualitymart.sources import landed
from qualitymart.tables import RAW_TABLES, SnapshotTable, commit_together, version_number

FEEDS = ("complaints", "recalls")
#: A version is made up of at most this many, so that reading it stays cheap.
MAX_PARTS = 50


def _staged_by_year(spark: SparkSession, tables_dir: str, folder: str, at: dt.datetime) -> dict[str, DataFrame]:
    """Every landed record mapped once and written by the UTC year in which it landed."""
    pages = jobs.table(spark, tables_dir, "recall_pages")
    complaints = jobs.table(spark, tables_dir, "complaint_records").withColumn("run_year", F.year(utc_ntz("landed_at")))
    recalls = landed.read_pages(pages).join(pages.select("page", F.year(utc_ntz("fetched_at")).alias("run_year")), "page")
    batches = {
        "complaints": ingest.map_complaint_batch(complaints, at, order=("run_year", "page", "pos")),
        "recalls": ingest.map_recall_batch(recalls, at, order=("run_year", "page", "pos")),
    }

    def write(feed: str) -> DataFrame:
        path = f"{folder}/staged_{feed}/{uuid.uuid4().hex}"
        batches[feed].write.partitionBy("run_year").parquet(path, compression="zstd")
        return spark.read.schema(batches[feed].schema).parquet(path)

    return dict(zip(FEEDS, jobs.run_concurrently([lambda f=f: write(f) for f in FEEDS]), strict=True))


def _comparable(rows: DataFrame, version: int) -> DataFrame:
    """Rows as versions keep them: with their payload's digest and their version."""
    return rows.withColumns({"payload_digest": audits.payload_digest(F.col("raw_payload")), "stored_in": F.lit(version)})


def _merge_year(spark: SparkSession, tables_dir: str, store: str, feed: str, batch: DataFrame, year: int) -> tuple[str, dict]:
    """Write the next version of one raw table, without making it current: its path
    and what the run changed.

    The version holds the year's rows, which replace those that the last ones have
    under the same keys.  The whole table is written when there is no such version to
    build on, or when the versions in use have become many or mostly outdated."""
    key, columns = RAW_TABLES[feed]
    names = [c for c, _ in columns]
    table = SnapshotTable(spark, f"{store}/raw_{feed}")
    last, path = table.current(), table.begin()
    number = version_number(path)
    if last is not None and "parts" in last.meta:
        parts, kept, before = last.meta["parts"], last.meta["kept_rows"], last.meta["rows"]
        stored = table.parts_of(last)
    else:
        given = jobs.stored_table(spark, tables_dir, feed, store)
        parts, kept, before = [], 0, given.count()
        stored = _comparable(given, 0)
    winners = latest_per_key(batch, key, [F.col("page").desc(), F.col("pos").desc()]).select(*names)
    winners = _comparable(winners, number)
    whole = not parts or len(parts) >= MAX_PARTS or kept > 2 * before
    if whole:
        (winners,) = jobs.materialize([winners])
        newest = newest_rows(stored, key, "stored_in") if parts else stored  # the given table has no replaced rows
        untouched = untouched_rows(newest, winners, key)
        untouched.withColumn("stored_in", F.lit(number)).unionByName(winners).write.parquet(path, compression="zstd")
    else:
        winners.write.parquet(path, compression="zstd")
        winners = spark.read.parquet(path)
    held = newest_rows(stored.join(winners.select(key), key, "left_semi"), key, "stored_in")
    effect = audits.merge_effect(held, winners, key, names).first()
    merged = winners.count()
    rows, inserted = before + merged - effect["held"], merged - effect["held"]
    return path, {
        "key": key,
        "parts": [number] if whole else [*parts, number],
        "kept_rows": rows if whole else kept + merged,
        "run_year": year,
        "extracted": batch.count(),
        "held": effect["held"],
        "rows": rows,
        "inserted": inserted,
        "updated": effect["updated"],
        "unchanged": rows - inserted - effect["updated"],
        "changed_columns": effect["changed_columns"],
    }


def ingest_by_year(spark: SparkSession, tables_dir: str, store: str, ingest_time: dt.datetime | None = None) -> None:
    """One run for each UTC year in which a record landed, in order.

    A run merges its year's complaints and recalls into the raw tables that the last
    one left in ``store``, and commits both new versions together.  If it fails, both
    last versions stay current."""
    at = ingest_time if ingest_time is not None else dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    staged = _staged_by_year(spark, tables_dir, store, at)
    years = staged["complaints"].select("run_year").union(staged["recalls"].select("run_year")).distinct()
    for year in sorted(r[0] for r in years.collect()):
        versions = jobs.run_concurrently(
            [lambda f=f: _merge_year(spark, tables_dir, store, f, staged[f].where(F.col("run_year") == year), year) for f in FEEDS]
        )
        commit_together(spark, store, versions)


def successive_ingests(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Load the landed feeds year by year, each run on the tables of the run before,
    then rebuild the marts; one row for each run and feed."""
    folder = store or jobs.run_folder(spark, "successive_ingests", out_root)
    earlier = {feed: len(SnapshotTable(spark, f"{folder}/raw_{feed}").history()) for feed in FEEDS}
    ingest_by_year(spark, tables_dir, folder, ingest_time)
    jobs.publish_marts(spark, *[jobs.stored_table(spark, tables_dir, feed, folder) for feed in FEEDS], f"{folder}/mart")
    report = [
        (m["run_year"], feed, m["extracted"], m["inserted"], m["held"], m["rows"])
        for feed in FEEDS
        for m in (s.meta for s in SnapshotTable(spark, f"{folder}/raw_{feed}").history()[earlier[feed] :])
    ]
    return spark.createDataFrame(report, "run_year int, feed string, extracted bigint, inserted bigint, updated bigint, stored_rows bigint")


def table_history(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Every version of the raw tables in ``store``, from the notes committed with it.

    Version 0 is the input table.  Versions that other jobs wrote have no run year
    and no counts."""
    rows = []
    for feed in FEEDS:
        given = jobs.table(spark, tables_dir, f"raw_{feed}").count()
        rows.append((f"raw_{feed}", 0, None, given, 0, 0, 0, []))
        for number, snap in enumerate(SnapshotTable(spark, f"{store}/raw_{feed}").history(), 1):
            counts = [snap.meta.get(c) for c in ("run_year", "rows", "inserted", "updated", "unchanged", "changed_columns")]
            rows.append((f"raw_{feed}", number, *counts))
    return spark.createDataFrame(
        rows,
        "table_name string, version int, run_year int, rows bigint, inserted bigint, updated bigint, unchanged bigint, "
        "changed_columns array<string>",
    )


def store_history(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Load the landed feeds year by year and list what each run did to each table."""
    folder = store or jobs.run_folder(spark, "store_history", out_root)
    ingest_by_year(spark, tables_dir, folder, ingest_time)
    return table_history(spark, tables_dir, folder)


def kpi_changes(
    spark: SparkSession, tables_dir: str, ingest_time: dt.datetime | None = None, out_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Let three jobs write to the same store, bring its KPI table up to date once,
    and return every KPI row that this removed or added."""
    folder = store or jobs.run_folder(spark, "kpi_changes", out_root)
    before = jobs.refresh_kpi_table(spark, tables_dir, folder)
    for job in (jobs.ingest_envelopes, jobs.upsert_recalls, jobs.upsert_raw):
        job(spark, tables_dir, ingest_time=ingest_time, store=folder)
    after = jobs.refresh_kpi_table(spark, tables_dir, folder)
    return row_changes(before.select(*kpis.KPI_COLUMNS), after)
