"""Removal of common lines against a plain version."""

from __future__ import annotations

import pytest

from qualitymart.llm import lines
from tests.llm import plain

TEXTS = [
    None,
    "",
    "\n",
    " \t\n\x0b \n",
    "Menu\nown line é\n\tMENU ",
    "menu\x0c\nÉ upper\nMenu",
    "é upper\nmenu\r\nmenu",
    " menu\nnot ASCII space",
    "menu\n" * 3000 + "end",
    "x" * 1_000_000 + "\nmenu\n" + "y" * 10,
    "own line é",
    "own line é",
]


@pytest.mark.parametrize(("min_docs", "min_chars"), [(3, 1), (2, 1), (1, 0), (2, 5), (99, 1)])
def test_lines_match_plain_version(spark, min_docs, min_chars):
    """Two rows share id and text, and columns have the names that the operator gives."""
    rows = [(i if i < 11 else 10, t, "a", 1, "b") for i, t in enumerate(TEXTS)] + [(None, "menu\nx", "a", 1, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, row int, dropped string")
    found = lines.without_common_lines(docs, min_docs, min_chars).collect()
    want = plain.common_lines_dropped([r[1] for r in rows], min_docs, min_chars)
    got = [(r["doc_id"], r["kept"], r["n_lines"], r["dropped"]) for r in found]
    assert sorted(got, key=repr) == sorted(((r[0], *w) for r, w in zip(rows, want, strict=True)), key=repr)


def test_no_documents(spark):
    assert lines.without_common_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
