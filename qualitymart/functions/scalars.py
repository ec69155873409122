"""Column expressions for cleaning, parsing and hashing.

Every helper maps ``Column -> Column`` and uses only Spark built-ins, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a key part loses at either end when it is stripped: every
# code point Python's str.isspace() accepts (Unicode whitespace plus the
# separators U+001C..U+001F).  Built from that rule rather than listed.
STRIP_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
# Runs of ASCII whitespace: space, tab, newline, carriage return, form feed,
# vertical tab.
_ASCII_WS_RUN_RE = r"[ \t\n\r\f\x0B]+"
# year-month-day with a 4-digit year and 1- or 2-digit month and day.
_YMD_RE = r"^[0-9]{4}-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9])$"
_DIGITS_RE = r"^[0-9]+$"


def strip_text(c: Column) -> Column:
    """Remove Unicode whitespace and U+001C..U+001F at both ends.

    ``trim`` with a character set only looks at the ends of the text, so
    long narratives cost no more than short ones.
    """
    return F.trim(c, F.lit(STRIP_CHARS))


def key_part(c: Column, upper: bool = False) -> Column:
    """A hash-key part: stripped, optionally upper-cased, ``''`` when missing."""
    s = strip_text(F.coalesce(c, F.lit("")))
    return F.upper(s) if upper else s


def content_hash(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``|`` (UTF-8)."""
    return F.sha2(F.concat_ws("|", *parts), 256)


def parse_date(text: Column) -> Column:
    """Narrow year-month-day parse of a date text.

    The text is stripped and cut to 10 characters, then must be exactly a
    4-digit year (not 0000), a 1- or 2-digit month and day, separated by
    hyphens, and a real calendar date.  Anything else is NULL.
    """
    s = F.substring(strip_text(text), 1, 10)
    ok = s.rlike(_YMD_RE) & ~s.startswith("0000")
    return F.when(ok, F.try_to_date(s, "yyyy-M-d"))


def parse_year(text: Column) -> Column:
    """Integer of the stripped text when it is all ASCII digits and fits an
    int, else NULL."""
    s = strip_text(text)
    return F.when(s.rlike(_DIGITS_RE), s.try_cast("int"))


def utc_ntz(ts: str) -> Column:
    """A stored instant as a zone-less UTC timestamp, whatever the session zone."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + interval '0.000001' second * unix_micros({ts})")


def blank_to_null(c: Column) -> Column:
    """Trim U+0020 spaces at both ends; an empty result becomes NULL."""
    t = F.trim(c)
    return F.when(t != F.lit(""), t)


def normalize_component(c: Column) -> Column:
    """Collapse every run of ASCII whitespace to one space, then lower-case."""
    return F.lower(F.regexp_replace(c, _ASCII_WS_RUN_RE, " "))


def vehicle_id(make: Column, model: Column, model_year: Column) -> Column:
    """MD5 hex of ``make|model|year`` with NULL parts written as empty; never
    NULL.  Pipes inside names are not escaped, so ids can collide."""
    return F.md5(
        F.concat_ws(
            "|",
            F.coalesce(make, F.lit("")),
            F.coalesce(model, F.lit("")),
            F.coalesce(model_year.cast("string"), F.lit("")),
        )
    )


def component_id(component_norm: Column) -> Column:
    """MD5 hex of the normalised component name; NULL stays NULL."""
    return F.md5(component_norm)


def starts_with_ci(c: Column, prefix: str) -> Column:
    """Case-insensitive literal prefix test; NULL never passes."""
    return F.coalesce(F.startswith(F.upper(c), F.upper(F.lit(prefix))), F.lit(False))
