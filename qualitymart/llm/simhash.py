"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Two texts are linked if their 64-bit fingerprints differ in at most
``MAX_DISTANCE`` bits; a group is what links join, directly or through others.

With at most three differing bits, one of the two 32-bit halves differs in at
most one.  Each distinct fingerprint is therefore entered in a table under
both halves, and looks up its halves and their neighbours at one bit.  Of a
pair that differs in one bit of a half, the side with the 0 finds the other,
so only 0 bits are flipped.  Every match is verified over all 64 bits.

Copies of a fingerprint are merged first.  Within one table entry, links are
reduced to a spanning forest, so a large group of near copies costs one edge
for each fingerprint rather than one for each pair.  An entry of very many
fingerprints is split by the bytes of the other half: of four bytes, one is equal
where three bits differ, so each link is still found in one of the parts.

A null, empty or blank text has fingerprint zero and is linked like any other.
Rows without an id take part but cannot name a group; a group without any id
has a null one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fingerprints with the same half from which its entries are split.
LARGE = 10_000
#: Fingerprints compared at a time.
COMPARED = 1 << 21
#: Shingle hashes whose bits are counted at a time.
HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles."""
    words = (text or "").encode("utf-8").lower().split()  # of bytes: A-Z and ASCII space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[len(words) - n :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES):
        part = hashes[at : at + HASHES].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id of every row with its ``fingerprint``, a long with the 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {id_type}, fingerprint bigint")


def _lookups(prints: DataFrame) -> DataFrame:
    """Rows (half, key, fingerprint, probe): the table entries of both halves,
    and the probes of their neighbours with one more bit set."""
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("key")),
        F.struct(F.lit(1).alias("half"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("key")),
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b).cast("long") for b in range(32)])
    return (
        prints.select("fingerprint", F.explode(halves).alias("h"))
        .select("fingerprint", "h.half", "h.key", F.explode(flips).alias("flip"))
        .where(F.col("key").bitwiseAND(F.col("flip")) == 0)
        .select("half", F.col("key").bitwiseOR(F.col("flip")).alias("key"), "fingerprint", (F.col("flip") != 0).alias("probe"))
    )


def _large_entries(prints: DataFrame) -> DataFrame:
    """Entries (half, key) that get more than ``LARGE`` fingerprints, or as many
    probes from a neighbour."""
    own = _lookups(prints).where("NOT probe").groupBy("half", "key").count().where(F.col("count") > LARGE)
    flips = F.array(*[F.lit(b).cast("long") for b in (0, *(1 << b for b in range(32)))])
    return own.select("half", F.explode(F.transform(flips, lambda b: F.col("key").bitwiseOR(b))).alias("key")).distinct()


def _dealt(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Lookups with the ``entry`` in which they meet, one number for half, key and,
    where an entry is split, place and value of a byte of the other half."""
    rows = rows.join(large.withColumn("split", F.lit(True)), ["half", "key"], "left")
    other = F.when(F.col("half") == 0, F.col("fingerprint")).otherwise(F.shiftrightunsigned("fingerprint", 32))
    parts = [F.lit(i + 1).cast("long") * 256 + F.shiftrightunsigned(other, 8 * i).bitwiseAND(F.lit(255).cast("long")) for i in range(4)]
    part = F.explode(F.when(F.col("split"), F.array(*parts)).otherwise(F.array(F.lit(0).cast("long"))))
    entry = F.shiftleft("part", 33) + F.shiftleft(F.col("half").cast("long"), 32) + F.col("key")
    return rows.select("half", "key", "fingerprint", "probe", part.alias("part")).select(entry.alias("entry"), "fingerprint", "probe")


def _forest(prints: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Pairs at most ``distance`` bits apart that join each group in ``prints``.

    Each group grows from one member by all that are near it, so a dense group
    costs few comparisons and one pair for each further member.
    """
    left = np.arange(len(prints))
    front = left[:0]
    while len(left):
        if not len(front):
            front, left = left[:1], left[1:]
        part, front = np.split(front, [max(1, COMPARED // max(1, len(left)))])
        near = np.bitwise_count(prints[part][:, None] ^ prints[left][None, :]) <= distance
        hit = near.any(axis=0)
        if hit.any():
            yield np.stack([prints[part[near.argmax(axis=0)[hit]]], prints[left[hit]]], axis=1)
            front, left = np.concatenate([front, left[hit]]), left[~hit]


def _links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by entry, which may span batches."""
        rest = None
        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cols = cols if rest is None else [np.concatenate(x) for x in zip(rest, cols, strict=True)]
            new = np.flatnonzero(np.diff(cols[0])) + 1
            last = new[-1] if len(new) else 0
            yield pairs([c[:last] for c in cols], new)
            rest = [c[last:] for c in cols]
        if rest is not None:
            yield pairs(rest, np.array([len(rest[0])]))

    def pairs(cols: list[np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
        """Links within each entry that holds more than probes."""
        found = [np.zeros((0, 2), np.uint64)]
        if len(cols[0]):
            starts = np.concatenate([[0], ends[:-1]])
            entries = np.add.reduceat((~cols[2].astype(bool)).astype(np.int64), starts)
            for k in np.flatnonzero((entries > 0) & (ends - starts > 1)):
                found += _forest(cols[1][starts[k] : ends[k]].view(np.uint64), distance)
        both = np.concatenate(found).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return run


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) between distinct fingerprints at most ``max_distance`` (0 to
    3) bits apart, enough to join every group."""
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves cover distances up to 3")
    prints = prints.select("fingerprint").distinct()
    rows = _dealt(_lookups(prints), stored(_large_entries(prints), "large-entries"))
    rows = rows.repartition("entry").sortWithinPartitions("entry")
    return rows.mapInArrow(_links(max_distance), "a bigint, b bigint").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest member that each node of ``edges`` (a, b) reaches.

    Each round ties every node's larger neighbours to its smallest one, then
    its smaller neighbours, until all nodes point at their root.  The edges
    never grow in number, and the rounds grow with the logarithm of the length
    of the longest chain.
    """

    def state_of(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())

    pairs = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "edges")
    before = state_of(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = stored(tied.distinct(), "edges")
        least = tied.groupBy("u").agg(F.min("v").alias("m"))
        lower = tied.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(lower.union(least).distinct(), "edges")
        after = state_of(pairs)
        if after == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``near_duplicates`` with the ``root`` that tells groups apart,
    also where repeated ids give two groups the same smallest id."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = components(near_links(prints, max_distance))
    groups = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = stored(groups, "groups")
    names = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(groups.join(names, "root").select("fingerprint", "root", "component_id"), "named-groups")
    return prints.join(named, "fingerprint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` and ``component_id``,
    the smallest id of its group."""
    return _grouped(docs, id_col, text_col, shingle_words, max_distance).select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each group of near copies, with the smallest id of the group.

    Rows that share an id are told apart by their texts, so each group keeps its
    own.  Rows without an id all stay, as they cannot be told apart."""
    found = _grouped(docs, id_col, text_col, **options).where(F.col(id_col).isNotNull())
    ids = found.groupBy(id_col).agg(F.count("*").alias("n"), F.max(F.col(id_col) == F.col("component_id")).alias("first"))
    ids = stored(ids.where("n > 1 OR NOT first"), "ids-apart")
    shared = stored(ids.where("first").select(id_col), "shared-ids")
    # Only rows with shared ids are looked at again with their texts.
    rows = docs.join(shared, id_col, "left_semi")
    text_key = F.xxhash64(F.col(text_col).cast("string"))
    keyed = rows.select(F.struct(F.col(id_col).alias("id"), text_key.alias("text_key")).alias("row"), text_col)
    prints = fingerprints(keyed, "row", text_col, options.get("shingle_words", SHINGLE_WORDS)).select("row.id", "row.text_key", "fingerprint")
    leading = found.join(shared, id_col, "left_semi").where(F.col(id_col) == F.col("component_id"))
    leading = leading.select(F.col(id_col).alias("id"), "fingerprint", "root").distinct()
    chosen = prints.join(leading, ["id", "fingerprint"]).groupBy("id", "root").agg(F.min("text_key").alias("chosen_key"))
    chosen = stored(chosen.select(F.col("id").alias("chosen_id"), "chosen_key"), "chosen-texts")
    text_key = F.xxhash64(rows[text_col].cast("string"))
    one_each = rows.join(chosen, (rows[id_col] == chosen["chosen_id"]) & (text_key == chosen["chosen_key"]), "left_semi")
    return docs.join(ids.select(id_col), id_col, "left_anti").unionByName(one_each.dropDuplicates([id_col, text_col]))
