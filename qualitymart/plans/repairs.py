"""Repairs of the stored complaint table.

Some gaps can be filled from the payload a row came from, which holds spellings that
the loader does not read.  And a complaint without an id is keyed by its content, so a
correction gives it a second row, which is then counted twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymart.functions.fields import alias_value, first_truthy, parse_record
from qualitymart.functions.scalars import key_part, parse_year, strip_text
from qualitymart.operators.records import (
    COMPLAINT_INCIDENT,
    COMPLAINT_MAKE,
    COMPLAINT_MODEL,
    COMPLAINT_RECEIVED,
    COMPLAINT_SUMMARY,
    COMPLAINT_YEAR,
    REC,
    with_record,
)

PAYLOAD = "raw_payload"
#: Id fields that the complaint mapper uses for keys but not for the id columns.
OTHER_IDS = ("odiNumber", "complaint_number")


def _is_blank(value: Column) -> Column:
    return F.coalesce(strip_text(value.cast("string")), F.lit("")) == ""


def _month_first_date(text: Column) -> Column:
    """A real date that is written month/day/year and nothing else, else NULL."""
    s = strip_text(text)
    written = s.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & ~s.endswith("/0000")
    return F.when(written, F.try_to_date(s, "M/d/yyyy"))


def _first_product(payload: Column) -> Column:
    """The first element of the payload's ``products`` list, as a text map."""
    products = F.from_json(payload, "struct<products: array<string>>", {"mode": "PERMISSIVE"})["products"]
    return parse_record(F.get(products, 0), fail_on_malformed=False)


def backfill_complaints(raw_complaints: DataFrame) -> DataFrame:
    """Every stored complaint, with blank ids, vehicles, years and dates taken from its own
    payload where that has them, and ``filled``, the names of the columns that were.

    Only payloads of rows with a gap are parsed.  One that is not a JSON object fills nothing."""
    targets = ["source_id", "odi_number", "make", "model", "model_year", "incident_date", "received_date"]
    with_gap = reduce(or_, [_is_blank(F.col(c)) for c in targets])
    rows = raw_complaints.withColumn(REC, F.when(with_gap, parse_record(F.col(PAYLOAD), fail_on_malformed=False)))
    rows = rows.withColumn("_product", F.when(with_gap, _first_product(F.col(PAYLOAD))))
    other_id = first_truthy(REC, PAYLOAD, OTHER_IDS)
    year = F.regexp_replace(strip_text(alias_value(REC, PAYLOAD, COMPLAINT_YEAR)), r"\.0$", "")
    offers = {
        "source_id": other_id,
        "odi_number": other_id,
        "make": F.col("_product")["productMake"],
        "model": F.col("_product")["productModel"],
        "model_year": F.coalesce(parse_year(year), parse_year(F.col("_product")["productYear"])),
        "incident_date": _month_first_date(first_truthy(REC, PAYLOAD, COMPLAINT_INCIDENT)),
        "received_date": _month_first_date(first_truthy(REC, PAYLOAD, COMPLAINT_RECEIVED)),
    }
    rows = rows.withColumn("_offer", F.struct(*[offer.alias(c) for c, offer in offers.items()]))
    taken = {c: _is_blank(F.col(c)) & ~_is_blank(F.col("_offer")[c]) for c in targets}
    filled = F.array_compact(F.array(*[F.when(taken[c], F.lit(c)) for c in sorted(targets)]))
    kept = lambda c: F.when(taken[c], F.col("_offer")[c]).otherwise(F.col(c)).alias(c) if c in taken else F.col(c)
    return rows.select(*[kept(c) for c in raw_complaints.columns], filled.alias("filled"))


# --------------------------------------------------------------------------
# Complaints stored under several keys
# --------------------------------------------------------------------------

_VEHICLE = ["_make", "_model", "_year"]
#: Characters of a narrative by which a vehicle's complaints are split between tasks.
_HEAD = 100


def _stem(within: list[str], text: str, counts: Column) -> Column:
    """The shortest text ``within`` the same group that ``text`` begins with, of those
    that count; NULL if there is none.

    In byte order, all texts that begin with a stem follow it directly and come before
    the stem with a byte FF behind it.  So the greatest such bound so far belongs to the
    stem of the present text, if it has one."""
    value = F.col(text).cast("binary")
    so_far = Window.partitionBy(*within).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bound = F.max(F.when(counts, F.concat(value, F.unhex(F.lit("FF"))))).over(so_far)
    stem = F.substring(bound, F.lit(1), F.octet_length(bound) - 1)
    return F.when(F.startswith(value, stem), stem)


def merge_split_complaints(complaints: DataFrame) -> DataFrame:
    """One row for each complaint without an id, the latest, and ``replaced``, the keys of
    the rows that it stands for.  Complaints with an id pass as they are.

    ``complaints`` are stored rows with their arrival position in ``_page`` and ``_pos``
    (NULL, and older than all others, if they did not land).  Two rows are the same
    complaint if they name the same vehicle and one's narrative begins with the other's,
    which is not empty.  Linked rows all begin with the shortest of their narratives, so
    that one names the group and no links need to be followed.  It is looked for among
    short narratives first and then among those with the same first characters, so that a
    vehicle with very many complaints is split."""
    columns = [c for c in complaints.columns if c not in ("_page", "_pos")]
    has_id = ~F.col("complaint_pk").startswith("hash:")
    without_id = complaints.where(~has_id)
    told = with_record(without_id, PAYLOAD, fail_on_malformed=False).select(
        F.struct("_page", "_pos", "ingested_at", "complaint_pk").alias("row"),
        key_part(first_truthy(REC, PAYLOAD, COMPLAINT_MAKE), upper=True).alias("_make"),
        key_part(first_truthy(REC, PAYLOAD, COMPLAINT_MODEL), upper=True).alias("_model"),
        key_part(first_truthy(REC, PAYLOAD, COMPLAINT_YEAR)).alias("_year"),
        key_part(first_truthy(REC, PAYLOAD, COMPLAINT_SUMMARY)).alias("_told"),
    )
    told = told.withColumn("_head", F.substring("_told", 1, _HEAD))
    whole = F.length("_head").between(1, _HEAD - 1)
    heads = told.select(*_VEHICLE, "_head").distinct().withColumn("_short", _stem(_VEHICLE, "_head", whole))
    grouped = told.join(heads, [*_VEHICLE, "_head"]).withColumn("_long", _stem([*_VEHICLE, "_head"], "_told", F.lit(True)))
    alone = F.when(F.col("_told") == "", F.col("row.complaint_pk"))
    group = F.coalesce(alone, F.sha2(F.coalesce("_short", "_long"), 256)).alias("_group")
    latest = grouped.groupBy(*_VEHICLE, group).agg(F.max("row").alias("row"), F.collect_set("row.complaint_pk").alias("keys"))
    latest = latest.select(
        "row.complaint_pk", F.array_sort(F.array_except("keys", F.array("row.complaint_pk"))).alias("replaced")
    )
    unchanged = complaints.where(has_id).select(*columns, F.array().cast("array<string>").alias("replaced"))
    return unchanged.unionByName(without_id.join(latest, "complaint_pk").select(*columns, "replaced"))
