"""Every column of the corpus queries against plain versions, over whole tables."""

from __future__ import annotations

import base64
import hashlib
import math

import pyarrow.parquet as pq
import pytest

from qualitymart.llm import queries
from tests.llm import plain


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture()
def texts(folder) -> list[tuple]:
    return [(r["doc_id"], r["text"]) for r in rows(folder, "documents")]


def test_archived_pages(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in rows(folder, "pages")}
    newest = {html: max(i for i, other in pages.items() if other == html) for html in set(pages.values())}
    want = []
    for i, html in pages.items():
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        first = newest[html] == i
        want.append((i, len(html), digest, "response" if first else "revisit", None if first else newest[html]))
    got = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found(got) == sorted(want, key=repr)


@pytest.mark.parametrize(("query", "patterns"), [(queries.personal_data, plain.PERSONAL), (queries.secrets, plain.SECRET)])
def test_spans(spark, folder, texts, query, patterns):
    """The spans of the base patterns; the methods may add others."""
    want = []
    for i, text in texts:
        spans = plain.spans(text, patterns)
        listed = [f"{k}:{start}:{end}" for k, start, end in spans]
        want.append((i, *[sum(s[0] == k for s in spans) for k in patterns], plain.digest_of(listed)))
    got = query(spark, folder)
    assert found(got.drop("spans")) == sorted(want, key=repr)


def test_near_duplicate_groups(spark, folder, texts):
    prints = {i: plain.simhash(text) for i, text in texts}
    groups = plain.groups(prints)
    assert found(queries.near_duplicate_groups(spark, folder)) == sorted(((i, f"{p:016x}", groups[i]) for i, p in prints.items()), key=repr)


def test_without_repeats(spark, folder, texts):
    left = plain.without_repeats(dict(texts), 400)
    want = [(i, len((t or "").encode()), left[i][1], left[i][2], hashlib.sha256(left[i][0]).hexdigest()) for i, t in texts]
    assert found(queries.without_repeats(spark, folder)) == sorted(want, key=repr)


def test_benchmark_overlap(spark, folder, texts):
    items = {r["item_id"]: r["text"] for r in rows(folder, "benchmark")}
    want = []
    for i, text in texts:
        n, hits, held = plain.overlap(text, items)
        want.append((i, n, len(hits), len(held), plain.digest_of(sorted(map(str, held))), bool(hits)))
    assert found(queries.benchmark_overlap(spark, folder)) == sorted(want, key=repr)


def test_without_common_lines(spark, folder, texts):
    left = plain.common_lines_dropped([t for _, t in texts], 10)
    want = [(i, n, len(dropped), plain.digest_of([kept])) for (i, _), (kept, n, dropped) in zip(texts, left, strict=True)]
    assert found(queries.without_common_lines(spark, folder)) == sorted(want, key=repr)


def test_nearest_vectors(spark, folder):
    vectors = {
        r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
        for r in rows(folder, "embeddings")
        if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    want = []
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert found(queries.nearest_vectors(spark, folder)) == sorted(want, key=repr)
