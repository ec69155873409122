"""Language identification by multinomial logistic regression.

Texts become TF-IDF vectors of character 1- to 3-grams, hashed into ``BUCKETS``
features.  Document frequencies are counted over all training texts.  The
weights are fitted by follow-the-regularised-leader with per-coordinate rates
and an elastic net, which leaves most of them at zero; a temperature fitted on
held-back rows makes the scores probabilities.

Only the regression itself uses a sample, of about ``SAMPLE`` rows in all,
spread evenly over the languages.  Every text is read whole.  Null texts and
texts without a letter are ``und`` with score 0, as is every text if nothing was
labelled.  Rows are handled one by one, so repeated rows and ids are fine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.storage import stored
from qualitymart.llm.training import balanced_sample, softmax, within_features

BUCKETS, GRAMS = 1 << 15, 3
SAMPLE, EPOCHS = 5000, 3
#: Learning rate, its offset, and the elastic net's two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.01, 0.1
UNKNOWN = "und"


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text in order, each with 1 + log of its count."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashed, found = np.zeros(len(points), np.uint64), np.zeros(BUCKETS, np.int64)
    for n in range(min(GRAMS, len(points))):
        hashed = (hashed[: len(points) - n] + points[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        found += np.bincount((hashed >> np.uint64(49)).view(np.int64), minlength=BUCKETS)
    own = np.flatnonzero(found)
    return own, 1 + np.log(found[own])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = counts * self.idf[own]
        return values / max(np.linalg.norm(values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own, counts = grams(text)
        chances = softmax(self.vector(own, counts) @ self.weights[own] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _document_counts(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts have each feature, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for text in batch.column(0):
                found[grams(text.as_py())[0]] += 1
                found[-1] += 1
        own = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(found[own])], ["feature", "n"])

    rows = texts.mapInArrow(count, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n")).collect()
    found = np.zeros(BUCKETS + 1, np.int64)
    for feature, n in rows:
        found[feature] = n
    return found[:-1], int(found[-1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [grams(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())), pa.array([c.astype(np.float32) for _, c in found], pa.list_(pa.float32()))],
            ["label", "features", "counts"],
        )


def fit(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from the rows of ``docs`` where ``training`` holds."""
    text = F.col(text_col).cast("string")
    rows = docs.where(training & F.col(lang_col).isNotNull() & text.isNotNull())
    found, n = _document_counts(rows.select(text.alias("text")))
    labelled = balanced_sample(rows, F.col(lang_col).cast("string"), id_col, sample)
    examples = labelled.select(F.col(lang_col).cast("string").alias("label"), text.alias("text"))
    examples = stored(examples.mapInArrow(_features, "label string, features array<int>, counts array<float>"), "examples")
    examples = within_features(examples, "features").toArrow()
    labels = examples.column("label").to_pylist()
    model = LanguageModel(sorted(set(labels)), np.zeros((BUCKETS, len(set(labels)))), np.log((1 + n) / (1 + found)) + 1)
    if not labels:
        return model
    target = np.array([model.languages.index(x) for x in labels])
    vectors = []
    for own, counts in zip(examples.column("features"), examples.column("counts"), strict=True):
        own = own.values.to_numpy()
        vectors.append((own, model.vector(own, counts.values.to_numpy())))
    order = np.random.default_rng(0).permutation(len(labels))
    held, used = np.split(order, [len(order) // 5])
    _follow_leader(model, vectors, target, used)
    if len(held):
        _calibrate(model, np.stack([x @ model.weights[own] for own, x in (vectors[i] for i in held)]), target[held])
    return model


def _follow_leader(model: LanguageModel, vectors: list, target: np.ndarray, order: np.ndarray) -> None:
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leader(own: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[own]) * np.maximum(np.abs(z[own]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[own])) / ALPHA + L2)

    for i in np.tile(order, EPOCHS):
        own, x = vectors[i]
        weights = leader(own)
        miss = softmax(x @ weights)
        miss[target[i]] -= 1
        slope = np.outer(x, miss)
        z[own] += slope - (np.sqrt(n[own] + slope**2) - np.sqrt(n[own])) / ALPHA * weights
        n[own] += slope**2
    model.weights[:] = leader(np.arange(BUCKETS))


def _calibrate(model: LanguageModel, scores: np.ndarray, target: np.ndarray) -> None:
    """The temperature at which the true languages are likeliest."""

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(target)), target] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            names, scores = pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, scores], [id_col, "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")
