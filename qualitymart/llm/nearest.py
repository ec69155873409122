"""Exact search for the largest inner products.

Queries meet all vectors in tasks that hold some of the queries and take their share
of the vectors longest first, in buckets of similar length.  For each query, its
``k``-th best product so far and the length of a bucket's longest vector give the
least cosine that can still matter:

- above 1, the whole bucket is passed over;
- from ``COSINE`` on, few directions qualify, and the bucket is pruned by the
  query's largest coordinate, in which the vector has to come close to it;
- below, it is pruned by length alone.

What remains is multiplied out.

Vectors that are null or hold null or non-finite components take no part, nor
do rows without an id.  Components beyond the end of the shorter vector count as
zero.  Products are exact while they stay below 2**53.  Equal products rank by
id; rows with equal ids are candidates each, but not for one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymart.llm.meeting import BestLists, finite, matrix, meet
from qualitymart.llm.storage import stored

#: Vectors in a bucket at most, and the shortest against the longest of them.
BUCKET, SHORTEST = 2048, 0.9
#: Queries multiplied with a bucket at a time.
ASKED = 1024
COSINE = 0.6
#: Room for rounding in comparisons of lengths and cosines.
SLACK = 1e-9


def _buckets(ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths, start = np.linalg.norm(vectors, axis=1), 0
    while start < len(ids):
        end = min(start + BUCKET, int(np.searchsorted(-lengths, -SHORTEST * lengths[start], "right")))
        yield ids[start : max(end, start + 1)], vectors[start : max(end, start + 1)]
        start = max(end, start + 1)


class _Search:
    """The best matches of some queries among vectors that come longest first."""

    def __init__(self, k: int, queries: pa.Table):
        self.rows = queries.column("row").combine_chunks()
        self.ids, self.queries = np.asarray(queries.column("vec_id")), matrix(queries.column("vector"))
        self.lengths = np.linalg.norm(self.queries, axis=1)
        self.best = BestLists(np.full(len(self.ids), -np.inf), k)

    def add(self, candidates: pa.RecordBatch) -> None:
        for ids, vectors in _buckets(np.asarray(candidates.column("vec_id")), matrix(candidates.column("vector"))):
            width = min(vectors.shape[1], self.queries.shape[1])
            lengths = np.linalg.norm(vectors, axis=1)
            for start in range(0, len(self.ids), ASKED):
                self._search(np.arange(start, min(start + ASKED, len(self.ids))), ids, vectors[:, :width], lengths)

    def _offer(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        other = ids != self.ids[query]
        self.best.offer(query[other], scores[other], ids[other])

    def _search(self, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        least, product = self.best.least[asked], self.lengths[asked] * lengths[0]
        cosine = np.divide(least, product, out=np.where(least > 0, np.inf, -np.inf), where=product > 0) - SLACK
        close = np.flatnonzero((cosine >= COSINE) & (cosine <= 1))
        if len(close):
            units = vectors / np.maximum(lengths, SLACK)[:, None]
            for q, bound in zip(asked[close], cosine[close], strict=True):
                query = self.queries[q, : vectors.shape[1]]
                focus = int(np.abs(query).argmax())
                own = query[focus] / self.lengths[q]
                reach = np.sqrt(max(0.0, (1 - own**2) * (1 - bound**2))) + SLACK
                # the band of the threshold cosine, open towards the query itself
                low, high = own * bound - reach, own * bound + reach
                low, high = (low, np.inf) if own >= bound else (-np.inf, high) if -own >= bound else (low, high)
                rows = np.flatnonzero((units[:, focus] >= low) & (units[:, focus] <= high))
                self._offer(np.full(len(rows), q), vectors[rows] @ query, ids[rows])
        wide = asked[cosine < COSINE]
        if len(wide):
            least = self.best.least[wide]
            shortest = (least / np.maximum(self.lengths[wide], SLACK)).min() * (1 - SLACK)
            long = np.searchsorted(-lengths, -shortest, "right") if shortest > 0 else len(lengths)
            scores = self.queries[wide, : vectors.shape[1]] @ vectors[:long].T
            scores[self.ids[wide][:, None] == ids[:long]] = -np.inf
            if scores.shape[1] > self.best.k:  # only the bucket's own best can matter
                least = np.maximum(least, np.partition(scores, -self.best.k, axis=1)[:, -self.best.k])
            query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            self._offer(wide[query], scores[query, row], ids[row])

    def result(self) -> pa.RecordBatch:
        query, scores, ids = self.best.found
        arrays = [self.rows.take(pa.array(query)), pa.array(self.ids[query]), pa.array(ids), pa.array(scores)]
        return pa.RecordBatch.from_arrays(arrays, ["row", "query_id", "vec_id", "score"])


def largest_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest
    inner products: query_id, rank from 1, vec_id and score."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.col(id_col).isNotNull() & finite(vector)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("bigint").alias("vec_id"),
        vector.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    rows = stored(rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))), "vectors")
    found = meet(
        rows.where("asks").drop("asks"),
        rows.drop("asks"),
        lambda queries: _Search(k, queries),
        "row bigint, query_id bigint, vec_id bigint, score double",
        (F.desc("length"),),
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
