"""Hard negatives against all products worked out one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualitymart.llm import meeting, negatives
from tests.llm import plain

ROWS = "vec_id bigint, embedding array<double>, label int, row int, slot string"


def found(spark, rows, **options):
    vectors = spark.createDataFrame([(*r, 0, "x") for r in rows], ROWS)
    result = negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0, **options)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in result.select(columns).collect())


@pytest.mark.parametrize("pairs", [negatives.PAIRS, 64])
def test_negatives_match_plain_version(spark, monkeypatch, pairs):
    """Lengths differ, one vector is common, and many products are equal."""
    monkeypatch.setattr(negatives, "PAIRS", pairs)
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-4, 9, draw.choice([3, 16, 21])).tolist(), int(draw.integers(3))) for i in range(150)]
    rows += [(i, [2] * 16, i % 2) for i in range(150, 200)] + [(200, [], 1), (205, [0] * 8, 2)]
    rows = [(i, [float(x) for x in v], g) for i, v, g in rows]
    odd = [
        (300, None, 1),
        (305, [1.0, None], 1),
        (310, [float("nan")], 1),
        (315, [float("inf")], 1),
        (320, [9.0] * 9, None),
        (None, [9.0] * 9, 1),
    ]
    want = plain.hard_negatives(rows, {r[0] for r in rows if r[0] % 5 == 0}, 4, 3, (50, 95))
    assert want and found(spark, rows + odd, positives=4, negatives=3) == want


def test_no_vectors_or_one_label(spark):
    assert found(spark, []) == []
    assert found(spark, [(i, [1.0, 2.0], 1) for i in range(12)]) == []


def test_bounds_hold_and_miss_nothing():
    draw = np.random.default_rng(5)
    a, b = draw.normal(size=(40, 30)), draw.normal(size=(50, 30)) + 0.3
    parts = list(zip(negatives.summarise(a), negatives.summarise(b), strict=True))
    for level, n in enumerate(negatives.SEGMENTS):
        (ma, mb), (da, db) = parts[2 * level : 2 * level + 2]
        assert (np.abs(a @ b.T - n * ma @ mb.T) <= n * da @ db.T + 1e-9).all()


def test_best_lists_keep_ties_by_id():
    best = meeting.BestLists(np.full(2, -np.inf), 2)
    best.offer(np.array([0, 0, 1]), np.array([1.0, 1.0, 5.0]), np.array([9, 8, 1]))
    best.offer(np.array([0, 0]), np.array([1.0, 0.5]), np.array([3, 1]))
    assert [x.tolist() for x in best.found] == [[0, 0, 1], [1.0, 1.0, 5.0], [3, 8, 1]]
