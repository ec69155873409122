"""Hard negatives: rows of another label that come close to a positive.

Each anchor's positives are the rows of its label with the largest inner
products.  A hard negative of a positive is a row of another label whose product
with the anchor lies in a window below that of the positive.

Vectors are cut into segments, and the mean and deviation of every segment are
stored with them.  Of two segments, the length times (product of the means plus
or minus product of the deviations) bounds the inner product.  A search first
bounds all pairs by long segments, then those left by shorter ones, and multiplies
out only what may still be among the best.

Rows without an id or label, and vectors that are null or hold null or non-finite
components, take no part.  Missing components at the end count as zero.  Products
are exact while a hundred times their value stays below 2**53.  Rows with equal
ids are candidates each, but not for one another.  An anchor without positives,
and a positive without negatives, gives no rows; neither does a positive with a
negative product, whose window is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymart.llm.meeting import BestLists, finite, matrix, meet
from qualitymart.llm.storage import stored

#: Components in a segment, from the first bound to the last.
SEGMENTS = (16, 4)
#: Pairs looked at together, and the share of them from which all are multiplied.
PAIRS, DENSE = 1 << 20, 0.05
#: Room for rounding, against the lengths of both vectors.
SLACK = 1e-9

_SUMMARIES = [f"{what}_{n}" for n in SEGMENTS for what in ("means", "deviations")]


def summarise(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """The mean and deviation of each segment, for all lengths in ``SEGMENTS``."""
    for n in SEGMENTS:
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % n)))
        segments = padded.reshape(len(vectors), padded.shape[1] // n, n)
        yield segments.mean(axis=2)
        yield segments.std(axis=2)


def _with_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [pa.array(list(s), pa.list_(pa.float64())) for s in summarise(matrix(batch.column("vector")))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, *_SUMMARIES])


class _Vectors:
    """Some rows with their labels and the summaries stored with them."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.ids = np.asarray(rows.column("vec_id"))
        self.labels = np.asarray(rows.column("label"))
        self.vectors = matrix(rows.column("vector"))
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.summaries = [matrix(rows.column(c)) for c in _SUMMARIES]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def scored_pairs(a: _Vectors, b: _Vectors, rows: np.ndarray, cols: np.ndarray, low: np.ndarray, high: np.ndarray, may: np.ndarray) -> tuple:
    """Pairs of ``rows`` of ``a`` and ``cols`` of ``b`` where ``may`` holds, with their
    products, of which none between ``low`` and ``high`` is missed."""
    for level, n in enumerate(SEGMENTS):
        some, any_ = may.any(axis=1), may.any(axis=0)
        rows, cols, low, high, may = rows[some], cols[any_], low[some], high[some], may[some][:, any_]
        if not may.size:
            break
        means, deviations = 2 * level, 2 * level + 1
        middle = n * _products(a.summaries[means][rows], b.summaries[means][cols])
        reach = n * _products(a.summaries[deviations][rows], b.summaries[deviations][cols])
        reach += SLACK * (1 + a.lengths[rows][:, None] * b.lengths[cols])
        may = may & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
    row, col = np.nonzero(may)
    if len(row) > DENSE * may.size:
        scores = _products(a.vectors[rows], b.vectors[cols])[row, col]
    else:
        width = min(a.vectors.shape[1], b.vectors.shape[1])
        scores = np.einsum("ij,ij->i", a.vectors[rows[row], :width], b.vectors[cols[col], :width])
    return rows[row], cols[col], scores


def _tiles(rows: np.ndarray, cols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``rows`` and ``cols`` in pieces of at most ``PAIRS`` pairs."""
    side = int(PAIRS**0.5)
    for c in range(0, len(cols), side):
        for r in range(0, len(rows), side):
            yield rows[r : r + side], cols[c : c + side]


class _Positives:
    """The best rows of each anchor's own label."""

    def __init__(self, k: int, anchors: pa.Table):
        self.rows = anchors.column("row").combine_chunks()
        self.anchors = _Vectors(anchors)
        self.best = BestLists(np.full(len(self.rows), -np.inf), k)

    def add(self, candidates: pa.RecordBatch) -> None:
        a, b = self.anchors, _Vectors(candidates)
        for label in np.intersect1d(a.labels, b.labels):
            for rows, cols in _tiles(np.flatnonzero(a.labels == label), np.flatnonzero(b.labels == label)):
                may = a.ids[rows][:, None] != b.ids[cols]
                anchor, other, scores = scored_pairs(a, b, rows, cols, self.best.least[rows], np.full(len(rows), np.inf), may)
                self.best.offer(anchor, scores, b.ids[other])

    def result(self) -> pa.RecordBatch:
        anchor, scores, ids = self.best.found
        return pa.RecordBatch.from_arrays([self.rows.take(pa.array(anchor)), pa.array(ids), pa.array(scores)], ["row", "positive_id", "positive_score"])


class _Negatives:
    """The best rows of other labels in the window below each positive."""

    def __init__(self, k: int, window: tuple[int, int], anchors: pa.Table):
        self.rows = anchors.column("row").combine_chunks()
        self.anchors = _Vectors(anchors)
        positives = anchors.column("positive_scores").combine_chunks()
        scores, counts = matrix(positives), np.asarray(positives.value_lengths())
        there = (np.arange(scores.shape[1]) < counts[:, None]) & (scores >= 0)
        # in hundredths of a product, so that whole numbers are compared
        self.low = np.where(there, window[0] * scores, np.inf)
        self.high = np.where(there, window[1] * scores, -np.inf)
        self.best = BestLists(self.low.ravel(), k)

    def add(self, candidates: pa.RecordBatch) -> None:
        a, b, slots = self.anchors, _Vectors(candidates), self.low.shape[1]
        for rows, cols in _tiles(np.arange(len(a.ids)), np.arange(len(b.ids))):
            least = self.best.least.reshape(-1, slots)[rows].min(axis=1) / 100
            may = (a.labels[rows][:, None] != b.labels[cols]) & (a.ids[rows][:, None] != b.ids[cols])
            anchor, other, scores = scored_pairs(a, b, rows, cols, least, self.high[rows].max(axis=1) / 100, may)
            for slot in range(slots):
                below = 100 * scores <= self.high[anchor, slot]
                self.best.offer(anchor[below] * slots + slot, 100 * scores[below], b.ids[other[below]])

    def result(self) -> pa.RecordBatch:
        place, scores, ids = self.best.found
        anchor, slot = np.divmod(place, max(1, self.low.shape[1]))
        arrays = [self.rows.take(pa.array(anchor)), pa.array(slot), pa.array(ids), pa.array(scores / 100)]
        return pa.RecordBatch.from_arrays(arrays, ["row", "slot", "negative_id", "negative_score"])


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each row where ``is_anchor`` holds and each of its best ``positives``, the
    best ``negatives`` with a product from ``window[0]`` to ``window[1]`` per cent of
    the positive's: anchor_id, positive_id, rank from 1, negative_id and both scores.
    Equal products rank by id."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(vector)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.xxhash64(label_col).alias("label"),
        vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    lists = ", ".join(f"{c} array<double>" for c in _SUMMARIES)
    rows = stored(rows.mapInArrow(_with_summaries, f"row bigint, vec_id bigint, label bigint, vector array<double>, asks boolean, {lists}"), "segments")
    anchors, everyone = rows.where("asks").drop("asks"), rows.drop("asks")

    found = meet(anchors, everyone, lambda a: _Positives(positives, a), "row bigint, positive_id bigint, positive_score double")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id"))
    found = found.withColumn("slot", place - 1).where(F.col("slot") < positives)
    found = stored(found, "positives")
    scores = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
    asking = stored(anchors.join(scores.select("row", F.col("found.positive_score").alias("positive_scores")), "row"), "anchors")

    below = meet(asking, everyone, lambda a: _Negatives(negatives, window, a), "row bigint, slot bigint, negative_id bigint, negative_score double")
    rank = F.row_number().over(Window.partitionBy("row", "slot").orderBy(F.desc("negative_score"), "negative_id"))
    below = below.withColumn("rank", rank).where(F.col("rank") <= negatives)
    named = found.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return below.join(named, ["row", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
