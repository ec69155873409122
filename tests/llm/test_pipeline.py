"""The corpus pipeline from end to end."""

from __future__ import annotations

import re

import corpus_pipeline
from qualitymart.llm import queries
from tests.llm import plain


def test_pipeline_keeps_whole_clean_documents(spark, sf001):
    """Each stage's decision holds for what is left: no benchmark passages, no personal
    data, one row for each id, and texts that still belong to their documents."""
    docs = {r["doc_id"]: r for r in queries.table(spark, sf001, "documents").collect()}
    items = {r["item_id"]: r["text"] for r in queries.table(spark, sf001, "benchmark").collect()}
    found = corpus_pipeline.run(spark, sf001)
    rows = found.collect()
    assert found.columns == queries.table(spark, sf001, "documents").columns
    assert 0 < len(rows) < len(docs) and len({r["doc_id"] for r in rows}) == len(rows)
    for r in rows:
        before = docs[r["doc_id"]]
        assert (r["lang"], r["source"], r["n_chars"]) == (before["lang"], before["source"], len(r["text"]))
        assert not plain.overlap(before["text"], items)[1]
        assert not plain.spans(r["text"], plain.PERSONAL)
        own = set(re.findall(r"\w+", before["text"]))
        assert len(own & set(re.findall(r"\w+", r["text"]))) > 0.5 * len(own)
    prints = {r["doc_id"]: plain.simhash(docs[r["doc_id"]]["text"]) for r in rows}
    assert plain.groups(prints) == {i: i for i in prints}
