"""Reading fields out of schemaless JSON records.

Landed records are JSON objects whose field names drift between spellings
(``Make`` or ``make``, ``ODINumber`` or ``odi_number`` ...).  A record is
parsed once into ``map<string,string>``: the map is case-sensitive, gives
NULL for a missing key or a JSON null, and keeps the text of numbers exactly
as written (``2019.0`` stays ``2019.0``).  Nested values come back as compact
JSON text and booleans as ``true``/``false``.

Alias lists follow "first truthy value" semantics: a value is falsy when it
is missing, null, ``""``, a numeric zero, ``false``, ``[]`` or ``{}``.  The
map alone cannot tell the number ``0`` from the string ``"0"``, so for the
few texts that could be a falsy non-string that one field is read again with a
typed schema.  The second parse sits inside a ``CASE WHEN`` branch, so it only
runs for those rare values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_MAP_TYPE = "map<string,string>"

# Texts a falsy JSON number can take: 0, -0, 0.0, 0e5, ...
_ZERO_NUMBER_RE = r"^-?0*\.?0*([eE][+-]?[0-9]+)?$"
# Texts of the other falsy non-strings.
_FALSY_NON_STRING_TEXTS = ["false", "[]", "{}"]


def parse_record(payload: Column | str, fail_on_malformed: bool = True) -> Column:
    """Parse a JSON object text into ``map<string,string>``.

    With ``fail_on_malformed`` a text that is not valid JSON fails the job
    instead of silently becoming NULL; otherwise it becomes NULL, as does a
    JSON value that is not an object.  Text after the object makes the whole
    malformed: Spark's parser would ignore it, so the object is parsed as the
    first of two elements and both must be there.
    """
    options = {"mode": "FAILFAST"} if fail_on_malformed else {"mode": "PERMISSIVE"}
    text = _col(payload)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{RECORD_MAP_TYPE}>", options)
    record = F.when(F.size(both) == 2, F.get(both, 0))
    if fail_on_malformed:
        record = record.when(text.isNotNull(), F.raise_error(F.lit("malformed record: text around the JSON object")))
    return record


_EXPRESSIONS: dict[tuple, Column] = {}


def _memo(kind: str, record: Column | str, payload: Column | str, key, build) -> Column:
    """Build an expression once per (record column, payload column, key)
    when both columns are given by name.  The expressions are pure, and a
    mapper asks for the same field test many times."""
    if isinstance(record, str) and isinstance(payload, str):
        k = (kind, record, payload, key)
        expr = _EXPRESSIONS.get(k)
        if expr is None:
            expr = _EXPRESSIONS[k] = build()
        return expr
    return build()


def field_text(record: Column | str, key: str) -> Column:
    """Text of a top-level field: the string itself, or the JSON text of a
    non-string; NULL when the key is missing or holds null."""
    return _col(record).getItem(key)


def holds_typed(payload: Column, key: str, spark_type: str) -> Column:
    """Whether top-level ``key`` converts to ``spark_type``: a JSON string
    never converts to a number, boolean, array or map, so NULL here means
    the value was a string."""
    parsed = F.from_json(payload, f"struct<`{key}`: {spark_type}>", {"mode": "PERMISSIVE"})
    return parsed.getField(key).isNotNull()


def _is_falsy_non_string(payload: Column, key: str, text: Column) -> Column:
    """For a text that a falsy non-string could have, whether the JSON value
    really is that non-string (and not a string with the same text)."""
    return (
        F.when(text == "false", holds_typed(payload, key, "boolean"))
        .when(text == "[]", holds_typed(payload, key, "array<string>"))
        .when(text == "{}", holds_typed(payload, key, "map<string,string>"))
        .otherwise(holds_typed(payload, key, "double"))
    )


def is_truthy(record: Column | str, payload: Column | str, key: str) -> Column:
    """Whether ``key`` holds a truthy value (Python ``or`` semantics)."""

    def build() -> Column:
        text = field_text(record, key)
        maybe_falsy_non_string = text.isin(*_FALSY_NON_STRING_TEXTS) | text.rlike(_ZERO_NUMBER_RE)
        truthy_text = F.when(maybe_falsy_non_string, ~_is_falsy_non_string(_col(payload), key, text)).otherwise(
            F.lit(True)
        )
        return F.when(text.isNull() | (text == ""), F.lit(False)).otherwise(truthy_text)

    return _memo("truthy", record, payload, key, build)


def first_truthy(record: Column | str, payload: Column | str, aliases: Sequence[str]) -> Column:
    """Text of the first alias holding a truthy value, else NULL."""

    def build() -> Column:
        return F.coalesce(
            *[F.when(is_truthy(record, payload, a), field_text(record, a)) for a in aliases]
        )

    return _memo("first", record, payload, tuple(aliases), build)


def first_truthy_alias(record: Column | str, payload: Column | str, aliases: Sequence[str]) -> Column:
    """Name of the first alias holding a truthy value, else NULL."""

    def build() -> Column:
        return F.coalesce(*[F.when(is_truthy(record, payload, a), F.lit(a)) for a in aliases])

    return _memo("first_alias", record, payload, tuple(aliases), build)


def alias_value(record: Column | str, payload: Column | str, aliases: Sequence[str]) -> Column:
    """Value a column mapper takes from an alias list: the first truthy
    value, or else whatever the last alias holds (NULL when it is absent)."""

    def build() -> Column:
        return F.coalesce(first_truthy(record, payload, aliases), field_text(record, aliases[-1]))

    return _memo("value", record, payload, tuple(aliases), build)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
