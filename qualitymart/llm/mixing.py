"""Sampling documents so that sources, languages and topics get set shares.

Documents fall into cells by source, language and topic.  Iterative
proportional fitting rakes the cells' tokens to the target share of each
source, then of each topic within its language, and again until they settle.
Most topics belong to one language, so their shares are set within it: they add
up to the language's share and cannot contradict it.
A cell never gets more than the tokens it has, so the ratio of its fitted to
its own tokens is the probability with which each of its documents is kept.

Target shares are the natural ones raised to ``temper`` and scaled to one: 1
keeps the mix, 0 makes all values equal.  What a value has too few tokens for
goes to the others.  ``shares`` sets them by value instead.  Targets that cannot
be met together give a warning with the widest gap.

Topics are groups of words that documents use together.  They are made of the
``TOPIC_WORDS`` most widespread words that at most ``WORD_SHARE`` of all documents
hold, joined by how often they meet, and named by their most widespread word.  A
document's topic is the one whose words it uses most against how common they are.
Documents without any have the topic ``other``.  Null
sources and languages are values like any other; a document without text has no
tokens and shares the fate of its cell.  Each row is drawn by a hash of its id
and text, so a repeated row is kept or dropped with its copies, and runs agree.
"""

from __future__ import annotations

import itertools
import math
import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymart.llm.columns import let
from qualitymart.llm.storage import stored

#: Share of all tokens to keep, and the power that evens out natural shares.
KEEP, TEMPER = 0.5, 0.7
TOPICS, TOPIC_WORDS, WORD_LETTERS, WORD_SHARE = 12, 120, 4, 0.1
#: Passes over the margins between two checks, and the distance from the targets,
#: against all kept tokens, at which fitting ends.  It also ends when a check
#: finds more than ``STALLED`` of the last distance left.
SWEEPS, TOLERANCE, STALLED = 4, 0.01, 0.9
MARGINS = ("source", "lang", "topic")
#: The columns that tell apart the values of each margin.
KEYS = {"source": ["source"], "lang": ["lang"], "topic": ["lang", "topic"]}
BETWEEN = r"[^\p{L}\p{N}]+"


def _words(text_col: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), BETWEEN)


def widespread_words(docs: DataFrame, text_col: str) -> dict[str, int]:
    """The words that topics are made of, with the number of documents that hold each."""
    words = _words(text_col)
    long_words = F.array_distinct(F.filter(words, lambda w: F.length(w) >= WORD_LETTERS))
    # A plain explode() would first test for empty arrays, and split every text twice for it.
    counts = docs.select(F.explode_outer(long_words).alias("word")).where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") <= WORD_SHARE * docs.count())
    return {r["word"]: r["n"] for r in common.orderBy(F.desc("n"), "word").limit(TOPIC_WORDS).collect()}


def _join_words(counts: dict[str, int], meetings: dict[tuple[str, str], int], topics: int) -> list[list[str]]:
    """Join the two groups whose words meet most, against how common they are, until
    ``topics`` are left.  Large groups count as less close, so that none takes all words."""
    close = {pair: n / math.sqrt(counts[pair[0]] * counts[pair[1]]) for pair, n in meetings.items()}
    groups = [[word] for word in counts]

    def closeness(pair: tuple[list[str], list[str]]) -> float:
        a, b = pair
        return sum(close.get((min(x, y), max(x, y)), 0.0) for x in a for y in b) / (len(a) * len(b) * math.sqrt(len(a) + len(b)))

    while len(groups) > topics:
        a, b = max(itertools.combinations(groups, 2), key=closeness)
        groups = [g for g in groups if g is not a and g is not b] + [a + b]
    return groups


def learn_topics(found: DataFrame, counts: dict[str, int], topics: int = TOPICS) -> dict[str, dict[str, int]]:
    """Topics by name: their words, each with the number of documents that hold it.

    ``found`` has, for each document, an array ``words`` of its words among ``counts``.
    What reaches the driver are the counts of at most ``TOPIC_WORDS`` words and their pairs."""
    if not counts:
        return {}
    held = found.select(F.array_distinct("words").alias("held"))
    pairs = held.select(F.explode_outer("held").alias("a"), "held").select("a", F.explode_outer("held").alias("b")).where("a < b")
    meetings = {(r["a"], r["b"]): r["n"] for r in pairs.groupBy("a", "b").agg(F.count("*").alias("n")).collect()}
    groups = _join_words(counts, meetings, topics)
    return {max(g, key=lambda w: (counts[w], w)): {w: counts[w] for w in g} for g in groups}


def topic(words: Column, topics: dict[str, dict[str, int]]) -> Column:
    """The topic whose words ``words`` has most of against their frequency."""
    if not topics:
        return F.lit("other")

    def score(found: Column, own: dict[str, int]) -> Column:
        return F.size(F.filter(found, lambda w: w.isin(list(own)))) / sum(own.values())

    def best(found: Column) -> Column:
        scores = [F.struct(score(found, own).alias("score"), F.lit(name).alias("name")) for name, own in topics.items()]
        return F.when(F.size(found) > 0, F.array_max(F.array(*scores))["name"]).otherwise("other")

    return let(F.filter(words, lambda w: w.isin([w for own in topics.values() for w in own])), best)


def _split(own: DataFrame, within: list[Column], amount: Column, temper: float) -> DataFrame:
    """Adds ``target``: ``amount`` split by the power of each value's tokens ``n``, where no value
    gets more than it has and the others share the rest.

    With the values that run out first in front, the rate for the rest is the
    largest that any number of exhausted values gives.
    """
    weight = F.pow("n", F.lit(temper))
    group = Window.partitionBy(*within)
    order = group.orderBy(F.col("n") / F.nullif(weight, F.lit(0.0)), *[c for c in own.columns if c in MARGINS])
    exhausted = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    own = own.withColumn("weight", weight).withColumn("rate", (amount - exhausted) / F.nullif(rest, F.lit(0.0)))
    return own.withColumn("target", F.least("n", F.max("rate").over(group) * F.col("weight"))).drop("weight", "rate")


def _with_targets(cells: DataFrame, margin: str, kept: float, temper: float, shares: dict[str, float] | None) -> DataFrame:
    """Adds the tokens that each value of ``margin`` should get."""
    keys = KEYS[margin]
    amount, within = (F.col("lang_target"), [F.col("lang")]) if margin == "topic" else (F.lit(kept), [F.lit(0)])
    own = cells.groupBy(*keys, *(["lang_target"] if margin == "topic" else [])).agg(F.sum("tokens").cast("double").alias("n"))
    if shares is None:
        own = _split(own, within, amount, temper)
    else:
        share = F.coalesce(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv])[F.col(margin)], F.lit(0.0))
        own = own.withColumn("target", amount * share / F.nullif(F.sum(share).over(Window.partitionBy(*within)), F.lit(0.0)))
    own = own.select(*[F.col(k).alias(f"own_{k}") for k in keys], F.coalesce("target", F.lit(0.0)).alias(f"{margin}_target"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"own_{k}"))
    return cells.join(own, same).drop(*[f"own_{k}" for k in keys])


def _widest_gap(cells: DataFrame) -> tuple[float, str]:
    """The most tokens by which a value misses its target, and which it is."""
    gaps = None
    for margin, keys in KEYS.items():
        name = F.concat_ws(" ", F.lit(margin), *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
        own = cells.groupBy(*keys).agg(F.abs(F.sum("fitted") - F.first(f"{margin}_target")).alias("gap")).select("gap", name.alias("name"))
        gaps = own if gaps is None else gaps.union(own)
    worst = gaps.agg(F.max(F.struct("gap", "name")).alias("worst")).first()["worst"]
    return (worst["gap"] or 0.0, worst["name"]) if worst else (0.0, "")


def fit(cells: DataFrame, keep: float = KEEP, temper: float = TEMPER, shares: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Rake ``tokens`` of ``cells`` to their targets; adds ``fitted`` tokens."""
    kept = keep * (cells.agg(F.sum("tokens").cast("double")).first()[0] or 0.0)
    for margin in MARGINS:
        cells = _with_targets(cells, margin, kept, temper, (shares or {}).get(margin))
    cells = stored(cells.withColumn("fitted", keep * F.col("tokens").cast("double")), "cells")
    gap = float("inf")
    while True:
        for _ in range(SWEEPS):
            for margin in ("source", "topic"):  # topics add up to their language
                now = F.sum("fitted").over(Window.partitionBy(*KEYS[margin]))
                raked = F.col("fitted") * F.col(f"{margin}_target") / F.nullif(now, F.lit(0.0))
                cells = cells.withColumn("fitted", F.least(F.coalesce(raked, F.lit(0.0)), F.col("tokens").cast("double")))
        cells = stored(cells, "cells")
        before, (gap, name) = gap, _widest_gap(cells)
        if gap <= TOLERANCE * kept:
            return cells
        if gap > STALLED * before:
            warnings.warn(f"the targets cannot be met together: {name} misses its own by {gap / kept:.1%} of the kept tokens", stacklevel=2)
            return cells


def sampling(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    keep: float = KEEP,
    temper: float = TEMPER,
    shares: dict[str, dict[str, float]] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: the row itself as ``row``, its source, lang,
    topic and tokens, the probability of keeping it, and ``kept``."""
    counts = widespread_words(docs, text_col)
    draw = F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), F.lit(1 << 30)) / float(1 << 30)
    described = let(
        F.filter(_words(f"`{text_col}`"), lambda w: w != ""),
        lambda words: F.struct(F.filter(words, lambda w: w.isin(list(counts))).alias("words"), F.size(words).cast("long").alias("tokens")),
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{source_col}`").alias("source"), F.col(f"`{lang_col}`").alias("lang"), described.alias("d"), draw.alias("draw"),
    )
    # Splitting texts costs more than all that follows, so what it gives is stored beside them.
    rows = stored(rows.select("row", "source", "lang", "d.words", "d.tokens", "draw"), "described")
    topics = learn_topics(rows, counts)
    rows = rows.select("row", "source", "lang", topic(F.col("words"), topics).alias("topic"), "tokens", "draw")
    cells = fit(stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells"), keep, temper, shares)
    chances = stored(
        cells.select(
            *[F.col(m).alias(f"cell_{m}") for m in MARGINS],
            F.coalesce(F.col("fitted") / F.nullif("tokens", F.lit(0)), F.lit(keep)).alias("probability"),
        ),
        "chances",
    )
    same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    return rows.join(chances, same[0] & same[1] & same[2]).select(
        "row", *MARGINS, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("kept")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the sampling keeps."""
    return sampling(docs, **options).where("kept").select("row.*")
