"""Streaming and resumable ingest jobs, one per query, taking
``(spark, tables_dir)``.

The landed tables are read as file streams (``<tables_dir>/<name>.parquet``
is itself a landed file; a folder of landed files works the same way) with
an ``availableNow`` trigger: the query processes everything that has landed,
checkpoints it and stops, and a later run given the same ``state_dir``
picks up only new files.  Without ``state_dir`` the state goes to a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymart.jobs import materialize, run_folder, table
from qualitymart.operators.merge import latest_per_key
from qualitymart.operators.records import COMPLAINT_RECEIVED, REC, complaint_columns, complaint_pk, recall_columns, with_record
from qualitymart.plans import ingest, kpis, models
from qualitymart.plans.incremental import refresh_kpis
from qualitymart.plans.quality import volume_spikes
from qualitymart.functions.fields import first_truthy
from qualitymart.functions.scalars import parse_date
from qualitymart.sources.landed import explode_pages, is_empty_page
from qualitymart.streaming.merge import (
    StateTable,
    batch_time,
    merge_positioned,
    newest_first,
    read_landed,
    run_stream,
    split_by_batch,
    with_position,
)
from qualitymart.tables import (
    COMPLAINT_RECORDS_COLUMNS,
    RAW_COMPLAINTS_COLUMNS,
    RAW_RECALLS_COLUMNS,
    RECALL_PAGES_COLUMNS,
    SnapshotTable,
    read_table,
    select_columns,
)

_COMPLAINT_NAMES = [n for n, _ in RAW_COMPLAINTS_COLUMNS]
_RECALL_NAMES = [n for n, _ in RAW_RECALLS_COLUMNS]


def _landed(spark: SparkSession, tables_dir: str, name: str, columns, max_files: int | None = None) -> DataFrame:
    return read_landed(spark, os.path.join(tables_dir, f"{name}.parquet"), columns, max_files)


def _positioned_complaints(batch: DataFrame, at: dt.datetime) -> DataFrame:
    mapped = with_record(batch).select("page", "pos", *complaint_columns(at))
    return mapped.select(*_COMPLAINT_NAMES, F.col("page").alias("_page"), F.col("pos").alias("_pos"))


# --------------------------------------------------------------------------
# Complaint table
# --------------------------------------------------------------------------


def complaint_merge_batch(state: StateTable, seed: DataFrame, ingest_time: dt.datetime | None):
    """foreachBatch function merging landed complaint records into the
    complaint table held in ``state`` (starting from ``seed``)."""

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= state.last_epoch():
            return
        current = state.read("complaints")
        if current is None:
            current = with_position(seed.select(*_COMPLAINT_NAMES))
        incoming, _ = state.stage(_positioned_complaints(batch, batch_time(ingest_time)))
        state.commit({"complaints": merge_positioned(current, incoming, "complaint_pk")}, epoch)

    return process


def stream_ingest_complaints(
    spark: SparkSession,
    tables_dir: str,
    ingest_time: dt.datetime | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Continuously merge landed complaint files into the stored complaint
    table; returns the table once everything landed has been merged."""
    folder = state_dir or run_folder(spark, "stream_ingest_complaints", out_root)
    state = StateTable(spark, f"{folder}/state")
    stream = _landed(spark, tables_dir, "complaint_records", COMPLAINT_RECORDS_COLUMNS, max_files_per_trigger)
    q = run_stream(
        stream, complaint_merge_batch(state, table(spark, tables_dir, "raw_complaints"), ingest_time), f"{folder}/checkpoint"
    )
    q.awaitTermination()
    current = state.read("complaints")
    if current is None:
        return table(spark, tables_dir, "raw_complaints")
    return select_columns(current, RAW_COMPLAINTS_COLUMNS)


# --------------------------------------------------------------------------
# Recall table
# --------------------------------------------------------------------------


def stream_ingest_recalls(
    spark: SparkSession,
    tables_dir: str,
    ingest_time: dt.datetime | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Continuously merge landed recall pages into the stored recall table
    until the feed's first empty page; that page and later ones change
    nothing, whatever order they land in.

    The mapped records of every batch stay with the state.  When an empty page
    lands after pages that follow it, the table is rebuilt without those."""
    folder = state_dir or run_folder(spark, "stream_ingest_recalls", out_root)
    state = StateTable(spark, f"{folder}/state")
    seed = table(spark, tables_dir, "raw_recalls")

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= state.last_epoch():
            return
        snap = state.snapshots.current()
        meta = {} if snap is None else snap.meta
        stops = [meta.get("stop_page"), batch.where(is_empty_page(F.col("body"))).agg(F.min("page").alias("p")).first()["p"]]
        stop = min((s for s in stops if s is not None), default=None)
        pages = batch if stop is None else batch.where(F.col("page") < F.lit(stop))
        mapped = with_record(explode_pages(pages)).select("page", "pos", *recall_columns(batch_time(ingest_time)))
        incoming, path = state.stage(mapped.select(*_RECALL_NAMES, F.col("page").alias("_page"), F.col("pos").alias("_pos")))
        paths = [*meta.get("batches", []), path]
        if snap is None or stop != meta.get("stop_page"):
            current = with_position(seed.select(*_RECALL_NAMES))
            incoming = spark.read.parquet(*paths)
            incoming = incoming if stop is None else incoming.where(F.col("_page") < F.lit(stop))
        else:
            current = state.read("recalls")
        state.commit({"recalls": merge_positioned(current, incoming, "recall_pk")}, epoch, stop_page=stop, batches=paths)

    stream = _landed(spark, tables_dir, "recall_pages", RECALL_PAGES_COLUMNS, max_files_per_trigger)
    run_stream(stream, process, f"{folder}/checkpoint").awaitTermination()
    current = state.read("recalls")
    return seed if current is None else select_columns(current, RAW_RECALLS_COLUMNS)


# --------------------------------------------------------------------------
# Latest versions, daily counts and spikes
# --------------------------------------------------------------------------


_LATEST_TYPE = "complaint_pk string, _page bigint, _pos int, received_date date"
_PAYLOAD_TYPE = "landed_at timestamp, payload string"
_DAILY_TYPE = "received_date date, n bigint"


def _keyed(batch: DataFrame, payloads: bool) -> DataFrame:
    """Landed rows with their key, position and parsed received date."""
    return with_record(batch).select(
        complaint_pk().alias("complaint_pk"),
        F.col("page").alias("_page"),
        F.col("pos").alias("_pos"),
        parse_date(first_truthy(REC, "payload", COMPLAINT_RECEIVED)).alias("received_date"),
        *(["landed_at", "payload"] if payloads else []),
    )


def latest_and_daily_batch(state: StateTable, payloads: bool):
    """foreachBatch function maintaining the latest version per complaint
    and the daily counts of latest versions by received date.

    Only the batch's keys are looked up in the latest table; the counts
    change by -1 at a replaced version's date and +1 at the new one, so a
    corrected date moves a complaint and late records still count.  Without
    ``payloads`` the state holds keys, positions and dates only.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= state.last_epoch():
            return
        incoming, _ = state.stage(_keyed(batch, payloads))
        rest, old = split_by_batch(_latest(state, payloads), incoming, "complaint_pk")
        new, _ = state.stage(latest_per_key(old.unionByName(incoming), "complaint_pk", newest_first()))
        delta = (
            old.select("received_date", F.lit(-1).alias("d"))
            .unionByName(new.select("received_date", F.lit(1).alias("d")))
            .where(F.col("received_date").isNotNull())
            .groupBy("received_date")
            .agg(F.sum("d").alias("d"))
        )
        counts = (
            _daily(state)
            .join(delta, "received_date", "full")
            .select("received_date", (F.coalesce("n", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("n"))
            .where(F.col("n") != 0)
        )
        state.commit({"latest": rest.unionByName(new), "daily": counts}, epoch)

    return process


def _latest(state: StateTable, payloads: bool) -> DataFrame:
    current = state.read("latest")
    kind = f"{_LATEST_TYPE}, {_PAYLOAD_TYPE}" if payloads else _LATEST_TYPE
    return state.spark.createDataFrame([], kind) if current is None else current


def _daily(state: StateTable) -> DataFrame:
    daily = state.read("daily")
    return state.spark.createDataFrame([], _DAILY_TYPE) if daily is None else daily


def _run_latest(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    out_root: str | None,
    max_files: int | None,
    state_dir: str | None,
    payloads: bool = False,
) -> StateTable:
    folder = state_dir or run_folder(spark, job, out_root)
    state = StateTable(spark, f"{folder}/state")
    stream = _landed(spark, tables_dir, "complaint_records", COMPLAINT_RECORDS_COLUMNS, max_files)
    run_stream(stream, latest_and_daily_batch(state, payloads), f"{folder}/checkpoint").awaitTermination()
    return state


def stream_latest_complaints(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Latest landed version of every complaint, maintained as files land."""
    state = _run_latest(spark, tables_dir, "stream_latest_complaints", out_root, max_files_per_trigger, state_dir, payloads=True)
    return _latest(state, payloads=True).select("complaint_pk", F.col("_page").alias("page"), F.col("_pos").alias("pos"), "landed_at", "payload")


def stream_daily_complaints(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Complaints per received date, each counted once at its latest version."""
    state = _run_latest(spark, tables_dir, "stream_daily_complaints", out_root, max_files_per_trigger, state_dir)
    return _daily(state).select("received_date", "n")


def stream_volume_spikes(
    spark: SparkSession,
    tables_dir: str,
    factor: float = 10,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Dates whose latest-version complaint count exceeds ``factor`` times the
    previous date's, over everything that has landed."""
    state = _run_latest(spark, tables_dir, "stream_volume_spikes", out_root, max_files_per_trigger, state_dir)
    w = Window.orderBy("received_date")
    volume = _daily(state).select("received_date", "n", F.lag("n").over(w).alias("prev_n"))
    return volume_spikes(volume, factor)


# --------------------------------------------------------------------------
# KPI table kept current
# --------------------------------------------------------------------------


def stream_kpis(
    spark: SparkSession,
    tables_dir: str,
    ingest_time: dt.datetime | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Merge landed complaint files into the complaint table and rewrite the
    KPI table after every batch, recomputing only the changed vehicles.

    Every version records the recalls that it was built on.  When a later run
    finds others, their vehicles are recomputed too, even if no complaint landed."""
    folder = state_dir or run_folder(spark, "stream_kpis", out_root)
    state = StateTable(spark, f"{folder}/state")
    seed = table(spark, tables_dir, "raw_complaints")
    kept = SnapshotTable(spark, f"{folder}/raw_recalls").write(table(spark, tables_dir, "raw_recalls")).path
    recalls = {kept: read_table(spark, kept, RAW_RECALLS_COLUMNS)}

    def recalls_at(path: str) -> DataFrame:
        return recalls.setdefault(path, read_table(spark, path, RAW_RECALLS_COLUMNS))

    def write_version(complaints: DataFrame | None, epoch: int) -> None:
        """Write the merged complaints, unless they stay as they are, and the KPI table."""
        snap = state.snapshots.current()
        path = state.snapshots.begin()
        held = snap.meta["complaints"] if complaints is None else f"{path}/complaints"
        if complaints is not None:
            complaints.write.parquet(held)
        after = read_table(spark, held, RAW_COMPLAINTS_COLUMNS)
        if snap is None:
            # No KPI table yet: build it once over the merged table.
            table_now = kpis.kpis_from_staging(models.stg_complaints(after), models.stg_recalls(recalls_at(kept)), materialize)
        else:
            before = after if complaints is None else read_table(spark, snap.meta["complaints"], RAW_COMPLAINTS_COLUMNS)
            old = before, recalls_at(snap.meta["recalls"])
            table_now = refresh_kpis(state.read("kpis"), old, (after, recalls_at(kept)), materialize)
        table_now.write.parquet(f"{path}/kpis")
        state.snapshots.commit(path, {"epoch": epoch, "complaints": held, "recalls": kept})

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= state.last_epoch():
            return
        snap = state.snapshots.current()
        current = with_position(seed.select(*_COMPLAINT_NAMES)) if snap is None else spark.read.parquet(snap.meta["complaints"])
        incoming, _ = state.stage(_positioned_complaints(batch, batch_time(ingest_time)))
        write_version(merge_positioned(current, incoming, "complaint_pk"), epoch)

    stream = _landed(spark, tables_dir, "complaint_records", COMPLAINT_RECORDS_COLUMNS, max_files_per_trigger)
    run_stream(stream, process, f"{folder}/checkpoint").awaitTermination()
    snap = state.snapshots.current()
    if snap is None:
        return kpis.kpis_from_staging(models.stg_complaints(seed), models.stg_recalls(recalls_at(kept)), materialize)
    if snap.meta["recalls"] != kept:
        write_version(None, state.last_epoch())
    return state.read("kpis").select(*kpis.KPI_COLUMNS)


# --------------------------------------------------------------------------
# Resumable batch ingest
# --------------------------------------------------------------------------


def resumable_complaint_ingest(
    spark: SparkSession,
    records: DataFrame,
    watchlist: DataFrame,
    stored: DataFrame,
    state_root: str,
    ingest_time: dt.datetime,
    commits: int = 4,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Upsert the watched vehicles' landed complaints in page order, in up
    to ``commits`` commits of consecutive page ranges.

    Each commit writes a new snapshot recording the last page it covers; a
    restarted run resumes after the last committed page.  Page ranges are
    cut at approximate page quantiles, so only ``commits`` numbers reach the
    driver.  With ``stop_after`` the run stops after that many commits (as
    a crash would) and returns None.
    """
    table_state = SnapshotTable(spark, state_root)
    snap = table_state.current()
    last_page = None if snap is None else snap.meta.get("last_page")
    current = stored if snap is None else select_columns(spark.read.parquet(snap.path), RAW_COMPLAINTS_COLUMNS)
    pending = records if last_page is None else records.where(F.col("page") > F.lit(last_page))
    fractions = [i / commits for i in range(1, commits)]
    cuts_row = pending.agg(F.percentile_approx("page", fractions).alias("q"), F.max("page").alias("hi")).first()
    if cuts_row["hi"] is None:
        return current
    cuts = sorted({int(c) for c in (cuts_row["q"] or [])} | {int(cuts_row["hi"])})
    done = 0
    lo = last_page
    for hi in cuts:
        part = pending.where(F.col("page") <= F.lit(hi))
        if lo is not None:
            part = part.where(F.col("page") > F.lit(lo))
        selected = ingest.select_watched_complaints(part, watchlist)
        # The merge reads the batch twice; stored, its JSON is parsed once.
        [batch] = materialize([ingest.map_complaint_batch(selected, ingest_time)])
        merged = ingest.merge_complaints(current, batch)
        snap = table_state.write(merged, {"last_page": hi})
        current = select_columns(spark.read.parquet(snap.path), RAW_COMPLAINTS_COLUMNS)
        lo = hi
        done += 1
        if stop_after is not None and done >= stop_after:
            return None
    return current


def reingest_after_stop(
    spark: SparkSession,
    tables_dir: str,
    ingest_time: dt.datetime | None = None,
    out_root: str | None = None,
    stop_after: int = 1,
) -> DataFrame:
    """Watch-list complaint ingest that stops after ``stop_after`` commits and
    is restarted; the restarted run finishes from the committed state."""
    folder = run_folder(spark, "reingest_after_stop", out_root)
    at = ingest_time if ingest_time is not None else batch_time(None)
    args = (
        table(spark, tables_dir, "complaint_records"),
        table(spark, tables_dir, "watchlist"),
        table(spark, tables_dir, "raw_complaints"),
        f"{folder}/raw_complaints",
        at,
    )
    resumable_complaint_ingest(spark, *args, stop_after=stop_after)
    return resumable_complaint_ingest(spark, *args)
