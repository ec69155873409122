"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values summed at a time by ``running_sum``.
CHUNK = 128


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running_sum(values: Column) -> Column:
    """The sum of all values before each one, for an array of longs.

    Arrays are extended by copying, so sums are taken within chunks and over
    the chunks' totals; a text with a million matches stays cheap.
    """

    def before(array: Column) -> Column:
        return F.transform(array, lambda _, i: total(F.slice(array, 1, i)))

    def chunked(chunks: Column) -> Column:
        ahead = let(F.transform(chunks, total), before)
        return F.flatten(F.zip_with(chunks, ahead, lambda c, a: F.transform(before(c), lambda x: x + a)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(CHUNK))
    return let(F.transform(starts, lambda s: F.slice(values, s, CHUNK)), chunked)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a regular expression from left to right, as structs of
    ``start``, ``end`` (code points, end exclusive) and ``value``."""

    def measured(gap: Column, own: Column) -> Column:
        return F.struct(F.length(gap).cast("long").alias("gap"), F.length(own).cast("long").alias("own"), own.alias("value"))

    def located(parts: Column) -> Column:
        ahead = let(F.transform(parts, lambda x: x["gap"] + x["own"]), running_sum)
        return F.zip_with(
            parts,
            ahead,
            lambda x, a: F.struct(
                (a + x["gap"]).alias("start"), (a + x["gap"] + x["own"]).alias("end"), x["value"].alias("value")
            ),
        )

    def paired(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        return let(F.zip_with(gaps, found, measured), located)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), paired)


def ascii_lower(text: Column) -> Column:
    """Only A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
