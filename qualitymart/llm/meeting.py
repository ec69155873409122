"""Every query vector with every candidate, in tasks of bounded memory.

Queries are dealt to groups of about ``GROUP`` rows and candidates to ``SLICES``
slices.  A task takes one group and one slice: it holds the queries, takes the
candidates in batches, and returns only the best of each query.  So the rows that
leave the tasks grow with the number of queries, and nothing passes the driver
but their count.  Candidates are sent once to each group of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP, SLICES = 32768, 32


def finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, NaN or infinite component."""
    return ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists as one matrix; shorter rows are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths().fill_null(0))
    rows = np.zeros((len(column), int(lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.asarray(column.flatten(), float)
    return rows


class BestLists:
    """The ``k`` best entries offered to each of many lists: larger scores first,
    then smaller ids.  ``least`` is the score that a new entry must reach."""

    def __init__(self, least: np.ndarray, k: int):
        self.least, self.k = least.astype(float), k
        self.found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def offer(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[lists]
        if not good.any():
            return
        new = lists[good], scores[good], ids[good]
        lists, scores, ids = (np.concatenate(x) for x in zip(self.found, new, strict=True))
        order = np.lexsort((ids, -scores, lists))
        lists = lists[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        order = order[rank < self.k]
        self.found = lists[rank < self.k], scores[order], ids[order]
        last = rank[rank < self.k] == self.k - 1
        self.least[self.found[0][last]] = self.found[1][last]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of a batch with equal group, slice and kind of row."""
    keys = np.stack([np.asarray(batch.column(c).cast(pa.int64())) for c in ("group", "slice", "candidate")])
    cuts = [0, *(np.flatnonzero(np.diff(keys, axis=1).any(axis=0)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield tuple(keys[:, start]), batch.slice(start, end - start)


def meet(queries: DataFrame, candidates: DataFrame, search: Callable, returns: str, order: tuple[Column, ...] = ()) -> DataFrame:
    """What ``search`` finds for ``queries`` among ``candidates``.

    Both have a column ``row`` that tells their rows apart.  ``search(table)`` is
    called with the queries of a task; its result has ``add(batch)``, which takes
    candidates in the order given, and ``result()``, a record batch with the
    columns ``returns``.
    """
    groups = max(1, -(-queries.count() // GROUP))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = queries.select("*", dealt(groups).alias("group"), every(SLICES).alias("slice"), F.lit(False).alias("candidate"))
    held = candidates.select("*", dealt(SLICES).alias("slice"), every(groups).alias("group"), F.lit(True).alias("candidate"))
    rows = asked.unionByName(held, allowMissingColumns=True).repartition(groups * SLICES, "group", "slice")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, task = None, [], None
        for batch in batches:
            for (group, part, candidate), rows in _runs(batch):
                if (group, part) != here:
                    if task is not None:
                        yield task.result()
                    here, waiting, task = (group, part), [], None
                if not candidate:
                    waiting.append(rows)
                elif waiting:
                    task = search(pa.Table.from_batches(waiting)) if task is None else task
                    task.add(rows)
        if task is not None:
            yield task.result()

    return rows.sortWithinPartitions("group", "slice", "candidate", *order).mapInArrow(run, returns)
