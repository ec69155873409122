"""What the classifiers share: samples of labelled rows, and softmax."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Features that the driver holds for training, over all rows of a sample.
FEATURES = 20_000_000


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def balanced_sample(rows: DataFrame, label: Column, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows in all, as many of each label as there are, up to an
    equal share; drawn by a hash of the id, so runs agree.

    Labels are counted over all rows.  Rows without a label are left out.
    """
    rows = rows.where(label.isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label.alias("label")).agg(F.count("*")).collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, size / len(counts) / n))])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < share[label])


def within_features(rows: DataFrame, features_col: str, most: int | None = None) -> DataFrame:
    """``rows``, or so many of them that they have about ``most`` features together.

    A sample of a bounded number of rows can still be large if its texts are long."""
    most = FEATURES if most is None else most
    held = rows.agg(F.sum(F.size(features_col))).first()[0] or 0
    draw = F.pmod(F.xxhash64(features_col), F.lit(1 << 30)) / float(1 << 30)
    return rows if held <= most else rows.where(draw < most / held)
