"""The tree of conversation prefixes against a plain version.  All turns are made up."""

from __future__ import annotations

import pytest

from qualitymart.llm import conversations, queries
from tests.llm import plain

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def table(spark, talks: dict[int, list[tuple]]):
    rows = [(c, n, role, text, "x", 7) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def tree(spark, talks, turns=None):
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    return sorted((tuple(r) for r in queries.conversation_tree(table(spark, talks) if turns is None else turns, ids).collect()), key=repr)


@pytest.mark.parametrize("held", [conversations.HELD, 40])
def test_tree_matches_plain_version(spark, monkeypatch, held):
    """In one task, and in several rounds of small ranges."""
    monkeypatch.setattr(conversations, "HELD", held)
    hello, reply = ("user", "hello  there\tfriend"), ("assistant", "good day")
    talks = {
        5: [hello, reply, ("user", "more")],
        3: [hello, reply],
        9: [hello, reply],
        4: [hello, ("user", "good day")],
        7: [("assistant", "hello  there\tfriend")],
        8: [],
        2: [hello, reply, ("user", "more"), ("", ""), ("", "")],
        12: [("user", "word " * 200_000)] * 2,
        13: [hello] + [("user", str(i)) for i in range(60)],
        14: [hello] + [("user", str(i)) for i in range(59)] + [reply, reply],
        **{100 + i: [hello, reply, ("user", "copied")] for i in range(50)},
        **{10_000 * i: [("user", "far apart")] for i in range(1, 9)},
    }
    assert tree(spark, talks) == plain.prefix_nodes(talks)


def test_order_nulls_and_repeated_rows(spark):
    rows = [
        (1, 2, "user", "last", None, None),
        (1, None, "user", "first", None, None),
        (1, 0, None, None, None, None),
        (2, 0, "user", "twice", None, None),
        (2, 0, "user", "twice", None, None),
        (None, 0, "user", "no id", None, None),
    ]
    talks = {1: [("user", "first"), ("", ""), ("user", "last")], 2: [("user", "twice")] * 2}
    assert tree(spark, talks, spark.createDataFrame(rows, TURNS)) == plain.prefix_nodes(talks)


def test_no_conversations(spark):
    nodes, ends = conversations.prefix_tree(table(spark, {}))
    assert nodes.count() == 0 and ends.count() == 0
    assert tree(spark, {}) == []
    assert tree(spark, {6: []}) == plain.prefix_nodes({6: []})


def test_digest_of_ids_in_many_ranges(spark):
    ids = [0, 5, 4095, 4096, 8191, 70_000, 1_000_000]
    members = spark.createDataFrame([("g", i) for i in reversed(ids)] + [("h", 3)], "g string, i bigint")
    found = {r["g"]: r["digest"] for r in conversations.id_digests(members, "g", "i").collect()}
    assert found == {"g": plain.digest_of([str(i) for i in ids]), "h": plain.digest_of(["3"])}
