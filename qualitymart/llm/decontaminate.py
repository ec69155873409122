"""Passages of benchmark items inside documents.

Words are runs of ASCII letters and digits and of any other non-ASCII
characters; A-Z compare in lower case.  Each run of ``WINDOW`` consecutive item
words is a window, and a shorter item is one window as a whole.  A document
contains a window if all its words follow each other there.

This is a set join with a prefix filter.  A document that contains a window
contains its rarest word, so each window is filed under that word alone, and
windows with a word that no document has are dropped.  Matches of the word give
candidate places; those that would begin before the document or end after it
are dropped, and at the others the words are compared with the whole window.
Only texts with such places are looked at again.

Null and empty texts have no words.  Rows are told apart by id and text, so
repeated ids are fine; repeated items count once for each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.columns import ascii_lower, let
from qualitymart.llm.storage import stored

WINDOW = 10
#: Everything that no word contains.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN, -1), lambda w: w != "")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each distinct window with its words in lower case and the items it is in."""

    def cut(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - window + 1, F.lit(1)))
        return F.transform(starts, lambda s: F.slice(found, s, window))

    return (
        items.select(F.col(id_col).alias("item"), F.explode(let(words(ascii_lower(F.col(text_col).cast("string"))), cut)).alias("window"))
        .where(F.size("window") > 0)
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _rarest(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """File each window under the word that documents hold least often.

    Words are matched in full lower case, which equal words share.
    """
    places = windows.select("window", F.posexplode("window").alias("at", "word")).withColumn("word", F.lower("word"))
    rare = (
        places.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "word")).alias("first"))
        .where("first.n > 0")
    )
    return windows.join(rare, "window").select("window", "items", "first.word", "first.at")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per row of ``docs``: id, ``text_key`` (a hash of the text), the
    number of words, ``hits`` (positions of words inside an occurrence of a
    window) and ``items`` (ids of the items concerned)."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    windows = stored(item_windows(items, item_id_col, item_text_col, window), "windows")

    # Lower case can depend on what follows a word, so words are folded one by one.
    own = words(F.col("text"))
    counts = docs.select(F.explode(own).alias("word")).groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    vocabulary = windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("word")).distinct()
    filed = stored(_rarest(windows, stored(counts.join(vocabulary, "word", "left_semi"), "word-counts")), "filed-windows")

    places = docs.select("id", "text_key", own.alias("words")).select(
        "id", "text_key", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word")
    )
    places = places.withColumn("word", F.lower("word"))
    start = F.col("place") - F.col("at")
    found = (
        places.join(filed, "word")
        .where((start >= 0) & (start + F.size("window") <= F.col("n_words")))
        .groupBy("id", "text_key")
        .agg(F.collect_set(F.struct(start.alias("start"), "window", F.col("items"))).alias("candidates"))
        .withColumnsRenamed({"id": "found_id", "text_key": "found_key"})
    )
    found = stored(found, "candidates")

    def verified(own: Column) -> Column:
        def holds(c: Column) -> Column:
            there = F.slice(own, c["start"] + 1, F.size(c["window"]))
            return F.transform(there, ascii_lower) == c["window"]

        return F.struct(F.size(own).cast("long").alias("n_words"), F.filter("candidates", holds).alias("held"))

    # The places of few texts are few enough to go to the texts; if they are many, all
    # steps share one shuffle.  Hashes of ids are never null, and equal texts have
    # equal results whatever their ids.
    key, id_key = ["id_key", "text_key"], F.xxhash64("id").alias("id_key")
    found = found.select(F.xxhash64("found_id").alias("id_key"), F.col("found_key").alias("text_key"), "candidates")
    few = docs.select(id_key, "text_key", "text").join(found.select(key), key, "left_semi").dropDuplicates(key)
    held = few.join(found, key).select(*key, let(words(F.col("text")), verified)["held"].alias("held"))
    held = stored(held.where(F.size("held") > 0), "held-windows")
    sizes = docs.select("id", id_key, "text_key", F.size(own).cast("long").alias("n_words"))
    held = sizes.join(held, key, "left").select("id", "text_key", F.struct("n_words", "held").alias("v"))
    covered = F.transform("v.held", lambda c: F.sequence(c["start"], c["start"] + F.size(c["window"]) - 1))
    empty = F.array()
    item_type = f"array<{items.schema[item_id_col].dataType.simpleString()}>"
    return held.select(
        F.col("id").alias(id_col),
        "text_key",
        "v.n_words",
        F.coalesce(F.array_distinct(F.flatten(covered)), empty.cast("array<int>")).alias("hits"),
        F.coalesce(F.array_distinct(F.flatten(F.transform("v.held", lambda c: c["items"]))), empty.cast(item_type)).alias("items"),
    )


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns) -> DataFrame:
    """The rows of ``docs`` without any window of a benchmark item."""
    found = contamination(docs, items, id_col, text_col, **columns)
    hit = stored(found.where(F.size("hits") > 0).select(F.col(id_col).alias("hit_id"), F.col("text_key").alias("hit_key")).distinct(), "contaminated")
    return docs.join(hit, docs[id_col].eqNullSafe(hit.hit_id) & (F.xxhash64(docs[text_col].cast("string")) == hit.hit_key), "left_anti")
