"""Secrets in texts, found through a trigram index.

Each rule is a regular expression.  Its parse tree gives a Boolean query over
trigrams that every match must contain.  A block of texts gets an inverted
index from those trigrams to its texts; the postings are intersected, and only
the texts that remain are searched with the expression itself.  A rule without
a mandatory trigram (a run of hex digits, say) reads every text.

Null and empty texts have no secrets.  Rows are handled one by one, so repeated
rows and ids give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from re import _constants as ops
from re import _parser as regex_parser

#: Most literal strings that are kept apart while an expression is read.
MAX_VARIANTS = 64
#: Bytes indexed at a time.
INDEX_BYTES = 1 << 22

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"

#: A clause holds if all trigrams of any of its alternatives occur; a query
#: holds if all its clauses do.
Clause = frozenset[frozenset[str]]


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; of these, the ones
    count whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]+", min_length=24),
)
#: Well-known credential formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams, in lower case, that any text matching ``pattern`` contains."""
    strings, clauses = _read(regex_parser.parse(pattern))
    return clauses + _clause(strings)


def _clause(strings: set[str]) -> list[Clause]:
    """What a text must contain that contains one of ``strings``."""
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in sets:
        return []
    return [frozenset(s for s in sets if not any(t < s for t in sets))]


def _read(tree) -> tuple[set[str], list[Clause]]:
    """The strings with which a match of ``tree`` can end, as far as they are
    known, and the clauses for what comes before them."""
    ends, clauses = {""}, []
    for op, arg in tree:
        exact = _exact(op, arg)
        if exact is not None and len(ends) * len(exact) <= MAX_VARIANTS:
            ends = {a + b for a, b in product(ends, exact)}
            continue
        clauses += _clause(ends)
        ends = {""}
        if op is ops.SUBPATTERN:
            ends, inner = _read(arg[-1])
            clauses += inner
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] > 0:
            last, inner = _read(arg[2])
            clauses += inner + _clause(last)
        elif op is ops.BRANCH:
            parts = [c + _clause(e) for e, c in map(_read, arg[1])]
            if all(parts):
                clauses.append(frozenset().union(*(p[0] for p in parts)))
    return ends, clauses


def _exact(op, arg) -> set[str] | None:
    """All strings that a node matches, in lower case, if they are few ASCII ones."""
    if op is ops.LITERAL:
        return {chr(arg).lower()} if arg < 128 else None
    if op is ops.IN and len(arg) <= 8 and all(o is ops.LITERAL and c < 128 for o, c in arg):
        return {chr(c).lower() for _, c in arg}
    if op is ops.SUBPATTERN:
        return _all_exact(arg[-1])
    if op is ops.BRANCH:
        parts = [_all_exact(x) for x in arg[1]]
        return None if None in parts else set().union(*parts)
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[:2] == (0, 1):
        inner = _all_exact(arg[2])
        return None if inner is None else inner | {""}
    return None


def _all_exact(tree) -> set[str] | None:
    found = {""}
    for op, arg in tree:
        part = _exact(op, arg)
        if part is None or len(found) * len(part) > MAX_VARIANTS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


class TrigramIndex:
    """Postings of a fixed set of trigrams over the texts of one block."""

    _fold = np.arange(256, dtype=np.uint8)
    _fold[65:91] += 32

    def __init__(self, trigrams: set[str]):
        self.ids = {t: i + 1 for i, t in enumerate(sorted(trigrams))}
        self.table = np.zeros(1 << 24, np.uint16)
        for t, i in self.ids.items():
            a, b, c = t.encode()
            self.table[a << 16 | b << 8 | c] = i

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row for each trigram id, a column for each text: does it occur?

        A trigram across the border of two texts only adds a candidate.
        """
        found = np.zeros((len(self.ids) + 1, len(offsets) - 1), bool)
        first, last = int(offsets[0]), int(offsets[-1])
        for start in range(first, last, INDEX_BYTES):
            part = self._fold[data[start : min(last, start + INDEX_BYTES + 2)]].astype(np.uint32)
            if len(part) < 3:
                continue
            ids = self.table[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.flatnonzero(ids)
            found[ids[at], np.searchsorted(offsets, at + start, "right") - 1] = True
        return found

    def candidates(self, query: list[Clause], postings: np.ndarray) -> np.ndarray:
        rows = np.ones(postings.shape[1], bool)
        for clause in query:
            either = np.zeros_like(rows)
            for trigrams in clause:
                either |= np.logical_and.reduce([postings[self.ids[t]] for t in trigrams])
            rows &= either
        return np.flatnonzero(rows)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, the secrets found.

    A span has its rule's kind, and start and end in code points, end
    exclusive.  Spans are ordered by start, then by the order of the rules.
    """
    queries = [trigram_query(r.pattern) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex({t for q in queries for c in q for s in c for t in s})
        patterns = [re.compile(r.pattern, re.ASCII) for r in rules]
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            if not len(texts):
                continue
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
            postings = index.postings(data, offsets)
            spans: list[list] = [[] for _ in range(len(texts))]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                for row in index.candidates(query, postings):
                    for m in pattern.finditer(texts[int(row)].as_py()):
                        if len(m[rule.group]) >= rule.min_length:
                            spans[row].append((m.start(), order, rule.kind, m.end()))
            found = [[{"kind": k, "start": a, "end": b} for a, _, k, b in sorted(s)] for s in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], [id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(scan, f"`{id_col}` {id_type}, spans {SPANS_TYPE}")
