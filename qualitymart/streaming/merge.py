"""Continuous merges of landed files into the stored tables.

Landed files are read with Structured Streaming's file source, which keeps
the list of processed files in the query's checkpoint, so a restarted query
resumes where it stopped.  Each micro-batch is merged with
``foreachBatch`` into a versioned snapshot (see ``qualitymart.tables``):

* the merged state keeps each row's arrival position in two hidden
  columns (``_page``, ``_pos``; NULL for rows that came from the stored
  table), and a merge keeps per key the row with the greatest position, so
  files applied out of page order can never undo a later version;
* every committed version records the micro-batch (epoch) it applied; a
  batch replayed after a failure finds its epoch committed and is skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qualitymart.operators.merge import latest_per_key
from qualitymart.tables import SnapshotTable, is_dir, schema_of


def read_landed(
    spark: SparkSession, path: str, columns: list[tuple[str, str]], max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed Parquet files with a declared schema.

    ``path`` is a folder of landed files, or one landed file, in which case
    its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(schema_of(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def newest_first() -> list[Column]:
    return [F.col("_page").desc_nulls_last(), F.col("_pos").desc_nulls_last()]


def split_by_batch(current: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``current`` whose key the batch lacks, and those it has.

    The batch is a stored table, so its size is known when the joins are
    planned: the keys of a small one are broadcast, and ``current`` stays
    where it is.
    """
    keys = batch.select(key)
    return current.join(keys, key, "left_anti"), current.join(keys, key, "left_semi")


def merge_positioned(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Per key the row with the greatest arrival position; rows without a
    position (from the stored table) lose to any landed row.  Only rows with
    a key of the batch are compared."""
    rest, met = split_by_batch(current, batch, key)
    return rest.unionByName(latest_per_key(met.unionByName(batch), key, newest_first()))


def with_position(stored: DataFrame) -> DataFrame:
    """A stored table as merge state: arrival position unknown."""
    return stored.select("*", F.lit(None).cast("bigint").alias("_page"), F.lit(None).cast("int").alias("_pos"))


class StateTable:
    """Versioned state of a continuous merge: one or more named parts
    committed together, tagged with the last applied epoch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.snapshots = SnapshotTable(spark, root)

    def last_epoch(self) -> int:
        snap = self.snapshots.current()
        return -1 if snap is None else int(snap.meta.get("epoch", -1))

    def read(self, part: str) -> DataFrame | None:
        snap = self.snapshots.current()
        return None if snap is None else self.spark.read.parquet(f"{snap.path}/{part}")

    def stage(self, batch: DataFrame) -> tuple[DataFrame, str]:
        """Write a mapped batch once, next to the versions; read it back."""
        path = f"{self.snapshots.root}/batches/{uuid.uuid4().hex}"
        batch.write.parquet(path)
        return self.spark.read.parquet(path), path

    def commit(self, parts: dict[str, DataFrame], epoch: int, **meta) -> None:
        path = self.snapshots.begin()
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        self.snapshots.commit(path, {"epoch": epoch, **meta})


BatchFn = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame,
    process: BatchFn,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query.  ``available_now`` processes what has
    landed and stops; otherwise it runs on ``processing_time``."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_time(ingest_time: dt.datetime | None) -> dt.datetime:
    """Ingest time of one micro-batch: the given one, or the merge time."""
    return ingest_time if ingest_time is not None else dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
