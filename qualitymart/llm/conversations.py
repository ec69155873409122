"""A tree of conversation prefixes: what conversations share from their start.

Conversations with the same first turns share a node for each of them, so the tree
tells how much of the text is said only once, as a cache of prefixes would hold it.

The tree is built from its deepest level up.  Nodes of one level are the
conversations that end there, merged with the parents of the level below: their last
turn is taken off, and what is then equal becomes one node.  Counts are summed on the
way.

Equal conversations are merged first.  The others are sorted by their turns and dealt
to tasks in ranges, so a first turn that a third of all conversations share is spread
over many tasks.  A task peels all levels of its range and finishes every node but
those on the paths to its first and last conversation, which its neighbours may have
too.  These few are dealt again, to fewer tasks, until one task finishes the rest.

A null role or text is empty.  Turns are ordered by number, those without one first;
equal numbers in an order that depends only on role and text.  Repeated rows are
turns of their own.  Rows without a conversation id take no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Ids that are listed together: 2 to this power.
LISTED = 12

#: Turns that a task peels at a time, about.
HELD = 1 << 15

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PATH = "array<struct<node: string, words: bigint>>"


def _paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's id with its nodes from the root to the last turn.

    A node is named by a hash of its parent and its turn, and has the number of
    words of that turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.md5(F.concat(F.md5(role), F.md5(text))).alias("said"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
        ).alias("turn"),
    )

    def longer(path: Column, turn: Column) -> Column:
        parent = F.element_at(path, -1)["node"]
        return F.concat(path, F.array(F.struct(F.md5(F.concat(parent, turn["said"])).alias("node"), turn["words"].alias("words"))))

    root = F.array(F.struct(F.lit("").alias("node"), F.lit(0).alias("words"))).cast(_PATH)
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = whole.select("conv_id", F.aggregate("turns", root, longer).alias("path"))
    if conversations is None:
        return paths
    ids = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv_id")).distinct()
    return ids.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", root).alias("path"))


def _peeled(rows: pa.Table, whole: bool) -> pa.RecordBatch:
    """The nodes of a sorted range of conversations.  Unless it is the ``whole`` tree,
    nodes that may go on outside are left unfinished, with their path."""
    paths = rows.column("path").combine_chunks()
    lengths = np.asarray(paths.value_lengths())
    ends, turns = np.cumsum(lengths), paths.flatten()
    starts = ends - lengths
    names = turns.field("node").dictionary_encode()
    node, names = np.asarray(names.indices), names.dictionary
    start = np.repeat(starts, lengths)
    depth, place, first, above, words = np.zeros((5, len(names)), np.int64)
    at = np.arange(len(node))
    depth[node], place[node], first[node] = at - start, at, start
    above[node] = node[np.maximum(at - 1, start)]
    words[node] = np.asarray(turns.field("words"))
    unfinished = np.zeros(len(names), bool)
    if not whole:
        unfinished[node[: ends[0]]] = unfinished[node[starts[-1] :]] = True

    # conversation ids by their order, so that ids of any type have a least one
    order = np.asarray(pc.rank(rows.column("conv_id"), tiebreaker="dense")).astype(np.int64)
    holder = np.zeros(len(order) + 2, np.int64)
    holder[order] = np.arange(len(order))
    least = np.full(len(names), len(order) + 1)
    np.minimum.at(least, node[ends - 1], order)
    sums = np.zeros((len(names), len(_SUMS)), np.int64)
    np.add.at(sums, node[ends - 1], np.stack([np.asarray(rows.column(c)) for c in _SUMS], axis=1))

    by_depth = np.flatnonzero(~unfinished)
    by_depth = by_depth[np.argsort(-depth[by_depth], kind="stable")]
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        n, children, leaves, saved = sums[level].T
        sums[level, 2] = np.where(children == 0, 1, leaves)
        sums[level, 3] = saved + (n - 1) * words[level]
        level = level[depth[level] > 0]
        np.minimum.at(least, above[level], least[level])
        given = sums[level]
        given[:, 1] = 1
        np.add.at(sums, above[level], given)

    kept = np.flatnonzero(~unfinished | (sums[:, 0] > 0))
    later = unfinished[kept]
    sizes = np.where(later, depth[kept] + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes) + np.repeat(first[kept], sizes)
    path = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), turns.take(pa.array(inside)), mask=pa.array(~later))
    ids = rows.column("conv_id").combine_chunks()
    top = depth[kept] == 0
    known = ~later & ~top & ~unfinished[above[kept]]
    columns = {
        "path": path,
        "node": names.take(pa.array(kept)),
        "parent": names.take(pa.array(above[kept], mask=top)),
        "depth": pa.array(depth[kept]),
        "conv_id": ids.take(pa.array(holder[least[kept]])),
        "parent_conv_id": ids.take(pa.array(holder[least[above[kept]]], mask=~known)),
        **{c: pa.array(sums[kept, i]) for i, c in enumerate(_SUMS)},
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _peel(whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield _peeled(pa.Table.from_batches(rows), whole)

    return run


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``conversations`` may name conversations without turns, which end at the root.
    Nodes have ``node`` and ``depth``; ``conv_id``, the smallest of the conversations
    that start with it, and ``parent_conv_id``; the numbers of these conversations
    (``n_convs``), of children and of leaves below; and ``saved_tokens``, the words
    not repeated there and below if each node is stored once.
    """
    paths = stored(_paths(turns, conversations, id_col, turn_col, role_col, text_col), "conversation-paths")
    kind = paths.schema["conv_id"].dataType.simpleString()
    returns = f"path {_PATH}, node string, parent string, depth bigint, conv_id {kind}, parent_conv_id {kind}, " + ", ".join(f"{c} bigint" for c in _SUMS)
    none = [F.lit(0).cast("bigint").alias(c) for c in _SUMS[1:]]
    rows = stored(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select("*", *none), "prefixes")
    rounds, held = [], None
    while not rounds or parts > 1:
        before, held = held, rows.agg(F.sum(F.size("path"))).first()[0] or 0
        # Were there hardly fewer than before, more rounds would not help.
        parts = 1 if before is not None and 2 * held > before else max(1, -(-held // HELD))
        ranges = rows.repartitionByRange(parts, "path").sortWithinPartitions("path")
        rounds.append(stored(ranges.mapInArrow(_peel(parts == 1), returns), "nodes"))
        rows = rounds[-1].where("path IS NOT NULL").select("path", "conv_id", *_SUMS)

    found = [r.where("path IS NULL").drop("path") for r in rounds]
    nodes, late = reduce(DataFrame.union, found), reduce(DataFrame.union, found[1:], found[0].limit(0))
    late = late.select(F.col("node").alias("parent"), F.col("conv_id").alias("late_id"))
    nodes = nodes.join(late, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "late_id"))
    ends = paths.select(F.element_at("path", -1)["node"].alias("node"), "conv_id")
    return nodes.select("node", "depth", "conv_id", "parent_conv_id", *_SUMS), ends


def id_digests(members: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """SHA-256 of each group's ids in decimal, ascending and joined by commas.

    Ids are joined in short ranges first.  A task then takes the ranges of a group
    one after another, so a group of any size needs no more memory than a range."""
    near = F.shiftright(F.col(id_col).cast("bigint"), LISTED).alias("range")
    joined = F.array_join(F.sort_array(F.collect_list(F.col(id_col).cast("bigint"))).cast("array<string>"), ",")
    ranges = members.groupBy(F.col(group_col).alias("group"), near).agg(joined.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, digest, groups, digests = None, None, [], []
        for batch in batches:
            for group, ids in zip(batch.column("group").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if digest is not None and group == here:
                    digest.update(b",")
                else:
                    if digest is not None:
                        groups.append(here)
                        digests.append(digest.hexdigest())
                    here, digest = group, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.string()), pa.array(digests, pa.string())], ["group", "digest"])
            groups, digests = [], []
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([here], pa.string()), pa.array([digest.hexdigest()])], ["group", "digest"])

    rows = ranges.repartition("group").sortWithinPartitions("group", "range")
    return rows.mapInArrow(run, "group string, digest string").select(F.col("group").alias(group_col), "digest")
