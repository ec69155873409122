"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere,
in the same text or another, is removed.

The suffixes of all texts are never sorted as a whole.  Each task is a shard
with a sparse index of its own texts: of the suffixes at neighbouring positions,
the one whose first bytes hash lowest stands for all (its anchor), so equal
strings have equal anchors wherever they occur.  The strings of an anchor form a
block.  Shards are merged by refining the intervals of suffixes that share a
prefix, in one round for each size in ``BLOCKS``:

1. A block whose core, the bytes that all its strings contain, occurs nowhere
   else holds no repeats.
2. A block that occurs elsewhere as a whole holds only repeats.
3. Other blocks lie at the edge of a repeated passage.  One of each content is
   split into smaller blocks for the next round.

Blocks are told apart by two 64-bit hashes.  Null texts are empty, texts shorter
than ``LENGTH`` are kept whole, and a repeated row is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.storage import stored

#: Bytes of a string that counts as a repeat.
LENGTH = 400
#: Neighbouring strings settled at once in each round; up to 256.
BLOCKS = (256, 16, 1)
#: Bytes that decide on an anchor.
SEED_BYTES = 8


def _spread(length: int) -> int:
    """The number of strings that an anchor stands for at most."""
    return min(BLOCKS[0], length - SEED_BYTES)


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its position, and the first and last start of a string of
    ``length`` bytes that it stands for."""
    spread = _spread(length)
    n = len(data) - length + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3
    seeds = np.ndarray(n + spread - 1, "<u8", data, strides=(1,))
    least = (seeds * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered < spread:  # the least of twice as many, the leftmost among equals
        step = min(covered, spread - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first], first, np.append(first[1:], n) - 1


def place_of(at: int, far: int, near: int) -> int:
    """A block as one number: its anchor, and how many bytes before it the first
    and the last string start."""
    return at << 16 | far << 8 | near


def bounds(place: int) -> tuple[int, int, int]:
    return place >> 16, place >> 8 & 255, place & 255


def _hashes(data: bytes, at: int, far: int, near: int, size: int, length: int) -> tuple[int, int]:
    """Of a block's core and its whole content; ``at`` counts from the start of
    ``data``.  Cores are those of full blocks, so that cut ones meet them."""
    full = near // size * size
    core = xxhash.xxh3_64_intdigest(data[at - full : at - full - size + 1 + length], full)
    return core, xxhash.xxh3_64_intdigest(data[at - far : at - near + length], 256 + far)


def _found(batch: pa.RecordBatch, rows: list[int], places: list[int], single: list[bool], hashes: list[tuple[int, int]]) -> pa.RecordBatch:
    core, context = np.array(hashes, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
    keys = [batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)]
    columns = [*keys, pa.array(places, pa.int64()), pa.array(single, pa.bool_()), pa.array(core), pa.array(context)]
    return pa.RecordBatch.from_arrays(columns, ["id", "text_key", "place", "single", "core", "context"])


def _anchored(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks of all anchors."""
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, data in enumerate(batch.column(2)):
                data = data.as_py()
                for at, first, last in zip(*(x.tolist() for x in anchors(data, length)), strict=True):
                    rows.append(row)
                    places.append(place_of(at, at - first, at - last))
                    hashes.append(_hashes(data, at, at - first, at - last, _spread(length), length))
            yield _found(batch, rows, places, [True] * len(rows), hashes)

    return run


def _edges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each block that is to be split."""
        for batch in batches:
            for row, (packed, blocks) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                data, blocks = zstandard.decompress(packed.as_py()), blocks.as_py()
                same = pa.array(np.full(len(blocks), row))
                limits = [bounds(b["place"]) for b in blocks]
                columns = [
                    pa.array([at for at, _, _ in limits], pa.int64()),
                    pa.array([far for _, far, _ in limits], pa.int64()),
                    pa.array([data[at - far : at - near + length] for at, far, near in limits], pa.binary()),
                    pa.array([b["place"] for b in blocks], pa.int64()),
                    pa.array([b["single"] for b in blocks], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(same), batch.column(1).take(same), *columns], ["id", "text_key", "at", "before", "data", "place", "single"])

    return run


def _split(size: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of up to ``size`` strings."""
        for batch in batches:
            rows, places, single, hashes = [], [], [], []
            for row, (before, data, place, alone) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True)):
                at, far, near = bounds(place)
                for full in range(near // size * size, far + 1, size):
                    block = min(far, full + size - 1), max(near, full)
                    rows.append(row)
                    places.append(place_of(at, *block))
                    single.append(alone)
                    hashes.append(_hashes(data, before, *block, size, length))
            yield _found(batch, rows, places, single, hashes)

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as they are about to be shuffled."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        data = pa.array([pack(x.as_py()) for x in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), data], ["id", "text_key", "data"])


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, spans = [], []
            for packed, places in zip(batch.column(1), batch.column(2), strict=True):
                data = zstandard.decompress(packed.as_py())
                gone = np.zeros(len(data) + 2, np.int8)
                for at, far, near in map(bounds, places.as_py() or ()):
                    gone[1 + at - far : 1 + at - near + length] = 1
                kept.append(np.frombuffer(data, np.uint8)[gone[1:-1] == 0].tobytes())
                spans.append([{"start": a, "end": b} for a, b in np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, spans_type)], ["id", "kept", "removed"])

    return run


def _settle(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks that hold only repeats, and one of each content to be split.

    A block is ``single`` until it is known to repeat; others go on only because
    their strings may repeat those of a single one."""
    shared = blocks.groupBy("core").agg(F.count("*").alias("n"), (F.min("context") < F.max("context")).alias("varied"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-cores")  # apart from the join, so that a frequent core can be split there
    blocks = stored(blocks.join(shared, "core"), "shared-blocks")
    contents = blocks.where("varied").groupBy("core", "context")
    contents = contents.agg(F.count("*").alias("n"), F.min(F.struct("id", "text_key", "place", "single")).alias("one"))
    contents = stored(contents, "contents")
    copied = blocks.where("varied AND single").join(contents.where("n > 1").select("core", "context"), ["core", "context"])
    repeats = blocks.where("single AND NOT varied").select("id", "text_key", "place").union(copied.select("id", "text_key", "place"))
    rest = contents.select("one.id", "one.text_key", "one.place", (F.col("one.single") & (F.col("n") == 1)).alias("single"))
    return repeats, rest


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: its id, the bytes ``kept`` of its text, and
    the spans ``removed`` from it (byte offsets, end exclusive).

    A cut may fall inside a character, so what is kept is binary.
    """
    if length <= SEED_BYTES:
        raise ValueError(f"length must exceed {SEED_BYTES}")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("data")).select("id", F.xxhash64("data").alias("text_key"), "data")
    key = f"id {id_type}, text_key bigint"
    block = f"{key}, place bigint, single boolean, core bigint, context bigint"
    packed = texts.mapInArrow(_packed, f"{key}, data binary")

    repeats, rest = _settle(stored(texts.mapInArrow(_anchored(length), block), "blocks"))
    rest = rest.groupBy("id", "text_key").agg(F.collect_list(F.struct("place", "single")).alias("blocks"))
    edges = _joined(packed, rest, "inner").mapInArrow(_edges(length), f"{key}, at bigint, before bigint, data binary, place bigint, single boolean")
    edges = stored(edges, "edges")
    rest = edges
    for size in BLOCKS[1:]:
        if size < _spread(length):
            blocks = rest.select("id", "text_key", "before", "data", "place", "single").mapInArrow(_split(size, length), block)
            more, rest = _settle(stored(blocks, "blocks"))
            repeats = repeats.union(more)
            rest = _joined(edges.drop("place", "single"), rest.withColumn("at", F.shiftright("place", 16)), "inner", "at")

    repeats = repeats.groupBy("id", "text_key").agg(F.collect_set("place").alias("places"))
    cut = _joined(packed, repeats, "left").select("id", "data", "places")
    return cut.mapInArrow(_cut(length), f"id {id_type}, kept binary, removed array<struct<start:bigint,end:bigint>>").withColumnRenamed("id", id_col)


def _joined(texts: DataFrame, found: DataFrame, how: str, *also: str) -> DataFrame:
    """Joined by id, which may be null, text and further columns."""
    keys = ["id", "text_key", *also]
    found = found.withColumnsRenamed({k: f"found_{k}" for k in keys})
    same = [texts[k].eqNullSafe(found[f"found_{k}"]) for k in keys]
    return texts.join(found, same, how).drop(*[f"found_{k}" for k in keys])
