"""Latest-version selection and keyed upsert.

The upsert reproduces ``INSERT ... ON CONFLICT DO UPDATE`` on a table that
is rewritten as a whole: stored rows whose key is absent from the batch are
kept as they are, and every batch key takes the batch's winning row in every
column, NULLs included, whatever the stored timestamps.  Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by`` (give it in
    descending order of recency and break every tie).

    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so a key holding a large share of rows is cut to one row per
    map task before it is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """Of each key, the rows with its greatest ``version``; rows without a key all stay."""
    newest = df.withColumn("_newest", F.max(version).over(Window.partitionBy(key)))
    return newest.where(F.col(key).isNull() | (F.col(version) == F.col("_newest"))).drop("_newest")


def untouched_rows(stored: DataFrame, batch_keys: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key the batch does not carry (the rows a merge keeps)."""
    keys = batch_keys.select(key).where(F.col(key).isNotNull())
    return stored.join(keys, on=key, how="left_anti")


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Merge ``batch`` into ``stored`` on ``key``.

    Duplicate keys within the batch are resolved by ``order_by`` (the first
    row wins, so pass arrival position descending).  The result has
    ``columns`` in order.
    """
    winners = latest_per_key(batch, key, order_by).select(*columns)
    kept = untouched_rows(stored.select(*columns), batch, key)
    return kept.unionByName(winners)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that only one of two versions of a table has: ``change``, 'removed'
    or 'added', and the columns of ``before``.  NULL equals NULL.

    Rows are counted with a sign, so equal ones cancel out, most of them before the
    shuffle; a row that one version has more often appears that many times."""
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.select(*before.columns, F.lit(1).alias("_n")))
    counted = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    times = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n"))).alias("_time")
    return counted.select(change, *before.columns, times).drop("_time")
