"""Removal of lines that many documents share, such as menus and licence notes.

Lines are compared without white space at their ends and with A-Z in lower case.
Only hashes of lines meet when documents are counted, and only the positions of
common lines go back to the texts.  A line that a third of all documents hold is
counted in part before each shuffle, and no task needs all documents of a line.

A null or empty text has one empty line.  Each row counts as one document, however
often it holds a line, also if its id is null or shared.  Copies of a row are
copies in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.columns import ascii_lower
from qualitymart.llm.storage import stored

MIN_DOCS, MIN_CHARS = 10, 1
#: ASCII white space: tab, newline, vertical tab, form feed, carriage return, space.
_SPACE = "\t\n\x0b\x0c\r "


def _hash(*values: Column) -> Column:
    """128 bits, so that different lines do not count as one in any corpus."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _line_keys(text: Column, min_chars: int) -> Column:
    """The hash of every line's key; null for keys of fewer than ``min_chars``."""
    keys = F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.trim(line, F.lit(_SPACE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, _hash(key)))


def without_common_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``kept`` (the text without the lines whose
    key has ``min_chars`` code points and is in ``min_docs`` documents or more),
    ``n_lines`` it had, and ``dropped``, the positions of removed lines from 0."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # Rows with equal id and text have equal results, so this tells rows apart.
    rows = rows.withColumn("row", _hash("id", "text"))
    keys = _line_keys(F.col("text"), min_chars)

    held = rows.select(F.explode(F.array_distinct(keys)).alias("key")).where("key IS NOT NULL")
    common = stored(held.groupBy("key").count().where(F.col("count") >= min_docs).select("key"), "common-lines")

    lines = rows.select("row", F.posexplode(keys).alias("at", "key")).where("key IS NOT NULL")
    dropped = lines.join(common, "key", "left_semi").groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    dropped = stored(dropped, "dropped-lines")

    split = F.split("text", "\n", -1)
    found = rows.join(dropped, "row", "left").select(
        "id", split.alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n")
    return found.select(F.col("id").alias(id_col), kept.alias("kept"), F.size("lines").alias("n_lines"), "dropped")
