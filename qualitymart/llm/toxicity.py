"""Toxic texts, found by a linear softmax over averaged subword embeddings.

A text is the bag of its words' character 3- to 5-grams, word borders included,
hashed into ``BUCKETS`` embeddings.  Embeddings and output weights are trained
together, so a misspelt word still scores by the pieces it shares with words that
were labelled.  Averages are scaled by ``GAIN``: a few words make a text toxic.

Training uses about ``SAMPLE`` labelled rows in all, as many of each label as
there are, up to half; fewer, if their texts are so long that they have more than
``training.FEATURES`` different subwords in all.  The prior is set back to the labels' true share, counted
over all of them.  Every text is scored whole.  A null, empty or wordless text
has the prior as its score; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.storage import stored
from qualitymart.llm.training import balanced_sample, softmax, within_features

BUCKETS, WIDTH, GRAMS = 1 << 15, 8, (3, 4, 5)
SAMPLE, EPOCHS, BATCH, RATE, DECAY, GAIN = 8000, 15, 64, 0.02, 1e-2, 20.0
#: The score from which a text counts as toxic.
TOXIC = 0.7

_LETTERS = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _LETTERS[_first : _last + 1] = np.arange(_first, _last + 1)
_LETTERS[65:91] = np.arange(97, 123)


def subwords(text: str | None) -> np.ndarray:
    """The bucket of each gram.  A gram holds a space only at its ends."""
    data = _LETTERS[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
    space, hashed, found = data == 32, data.astype(np.uint64), [np.zeros(0, np.int64)]
    inside = np.zeros(len(data), bool)
    for n in range(2, GRAMS[-1] + 1):
        if len(data) < n:
            break
        hashed = (hashed[: len(data) - n + 1] + data[n - 1 :] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if n > 2:
            inside = inside[: len(data) - n + 1] | space[n - 2 : -1]
        if n in GRAMS:
            found.append((hashed[~inside[: len(hashed)]] >> np.uint64(49)).view(np.int64))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """``scores`` holds what each bucket's embedding adds to the log-odds."""

    scores: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        own = subwords(text)
        odds = self.bias + (GAIN * self.scores[own].mean() if len(own) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(np.float64(odds), -700, 700))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, share: float) -> ToxicityModel:
    """``bags`` holds each text's buckets and their shares of it; ``share`` is
    the share of toxic texts among all."""
    rng = np.random.default_rng(0)
    values = [np.zeros((BUCKETS, WIDTH), np.float32), rng.normal(0, 1, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(bags)), -(-len(bags) // BATCH)):
            step += 1
            shares = np.zeros((len(rows), BUCKETS), np.float32)
            for row, i in enumerate(rows):
                shares[row, bags[i][0]] = GAIN * bags[i][1]
            embeddings, output, bias = values
            means = shares @ embeddings
            miss = softmax(means @ output + bias)
            miss[np.arange(len(rows)), toxic[rows]] -= 1
            miss /= len(rows)
            slopes = shares.T @ (miss @ output.T), means.T @ miss, miss.sum(axis=0)
            for value, slope, m, v in zip(values, slopes, first, second, strict=True):  # Adam
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= RATE * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8) + DECAY * value)
    embeddings, output, bias = values
    sampled = toxic.mean()
    prior = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return ToxicityModel(embeddings @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0] + prior))


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    own, counts = np.unique(subwords(text), return_counts=True)
    return own, counts / max(1, counts.sum())


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [bag(t.as_py()) for t in batch.column(1)]
        buckets = pa.array([b.astype(np.int16) for b, _ in found], pa.list_(pa.int16()))
        shares = pa.array([s.astype(np.float32) for _, s in found], pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), buckets, shares], ["toxic", "buckets", "shares"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts whose ids ``labels`` marks with 0 or 1.

    The sample is drawn from the labels, so only its few rows meet the texts."""
    rows = labels.where(F.col(label_col).isin(0, 1))
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).agg(F.count("*")).collect()}
    never = ToxicityModel(np.zeros(BUCKETS), -700.0)
    if len(counts) < 2:
        return never
    chosen = stored(balanced_sample(rows, F.col(label_col), id_col, sample).select(id_col, F.col(label_col).cast("int").alias("label")), "labels")
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("labelled")).join(chosen, id_col).select("label", "labelled")
    bags = stored(texts.mapInArrow(_bags, "toxic int, buckets array<smallint>, shares array<float>"), "bags")
    found = within_features(bags, "buckets").toArrow()
    toxic = found.column("toxic").to_numpy().astype(np.int64)
    if len(set(toxic.tolist())) < 2:
        return never
    bags = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(found.column("buckets"), found.column("shares"), strict=True)]
    return train(bags, toxic, counts[1] / sum(counts.values()))


def predict(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [id_col, "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {id_type}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = TOXIC) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py()) < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
