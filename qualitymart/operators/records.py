"""Keys and column mappers for landed recall and complaint records.

Input frames carry the record's JSON text in ``payload`` plus its arrival
position (``page``, ``pos``).  Every function adds columns with one
projection; the JSON is parsed once per record into ``_rec``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.functions.fields import alias_value, field_text, first_truthy, parse_record
from qualitymart.functions.scalars import content_hash, key_part, parse_date, parse_year

REC = "_rec"

# Field aliases, tried left to right.
RECALL_ID = ("nhtsa_id", "NHTSA_ID")
RECALL_MAKE = ("manufacturer", "make")
RECALL_COMPONENT = ("component",)
RECALL_REPORT_DATE = ("report_received_date", "report_date")
RECALL_SUBJECT = ("subject",)

COMPLAINT_ID = ("ODINumber", "odi_number", "odiNumber", "complaint_number")
COMPLAINT_ODI_COLUMN = ("ODINumber", "odi_number")
COMPLAINT_MAKE = ("Make", "make")
COMPLAINT_MODEL = ("Model", "model")
COMPLAINT_YEAR = ("ModelYear", "model_year", "Year")
COMPLAINT_COMPONENT = ("Component", "component")
COMPLAINT_INCIDENT = ("IncidentDate", "incident_date")
COMPLAINT_RECEIVED = ("DateReceived", "date_received")
COMPLAINT_STATE = ("State", "state")
COMPLAINT_SUMMARY = ("Summary", "summary", "Description")


def with_record(df: DataFrame, payload: str = "payload", fail_on_malformed: bool = True) -> DataFrame:
    """Add ``_rec``, the payload parsed into a case-sensitive text map.  A
    frame that already carries ``_rec`` is returned as it is, so a record
    selected by its fields is not parsed again when it is mapped."""
    if REC in df.columns:
        return df
    return df.withColumn(REC, parse_record(F.col(payload), fail_on_malformed))


def recall_pk(payload: str = "payload") -> Column:
    """``nhtsa:<id>`` when the stripped id is non-empty, else ``hash:`` and
    the SHA-256 of make|component|report date|subject.  NULL when the
    payload is not a JSON object."""
    rec, p = REC, payload
    rid = key_part(first_truthy(rec, p, RECALL_ID))
    digest = content_hash(
        key_part(first_truthy(rec, p, RECALL_MAKE), upper=True),
        key_part(first_truthy(rec, p, RECALL_COMPONENT), upper=True),
        key_part(first_truthy(rec, p, RECALL_REPORT_DATE)),
        key_part(first_truthy(rec, p, RECALL_SUBJECT)),
    )
    key = F.when(rid != "", F.concat(F.lit("nhtsa:"), rid)).otherwise(
        F.concat(F.lit("hash:"), digest)
    )
    return F.when(F.col(REC).isNotNull(), key)


def complaint_pk(payload: str = "payload") -> Column:
    """``odi:<id>`` when the stripped id is non-empty, else ``hash:`` and the
    SHA-256 of make|model|year|component|received|summary, the year and date
    unparsed.  NULL when the payload is not a JSON object."""
    rec, p = REC, payload
    cid = key_part(first_truthy(rec, p, COMPLAINT_ID))
    digest = content_hash(
        key_part(first_truthy(rec, p, COMPLAINT_MAKE), upper=True),
        key_part(first_truthy(rec, p, COMPLAINT_MODEL), upper=True),
        key_part(first_truthy(rec, p, COMPLAINT_YEAR)),
        key_part(first_truthy(rec, p, COMPLAINT_COMPONENT), upper=True),
        key_part(first_truthy(rec, p, COMPLAINT_RECEIVED)),
        key_part(first_truthy(rec, p, COMPLAINT_SUMMARY)),
    )
    key = F.when(cid != "", F.concat(F.lit("odi:"), cid)).otherwise(
        F.concat(F.lit("hash:"), digest)
    )
    return F.when(F.col(REC).isNotNull(), key)


def recall_keys(records: DataFrame, fail_on_malformed: bool = True) -> DataFrame:
    """(page, pos, recall_pk) for every landed recall record."""
    df = with_record(records, fail_on_malformed=fail_on_malformed)
    return df.select("page", "pos", recall_pk().alias("recall_pk"))


def complaint_keys(records: DataFrame, fail_on_malformed: bool = True) -> DataFrame:
    """(page, pos, complaint_pk) for every landed complaint record."""
    df = with_record(records, fail_on_malformed=fail_on_malformed)
    return df.select("page", "pos", complaint_pk().alias("complaint_pk"))


def _ingest_lit(ingest_time: dt.datetime | Column | None) -> Column:
    if ingest_time is None:
        return F.current_timestamp()
    if isinstance(ingest_time, Column):
        return ingest_time.cast("timestamp")
    return F.lit(ingest_time).cast("timestamp")


def recall_columns(ingest_time: dt.datetime | Column | None, payload: str = "payload") -> list[Column]:
    """The stored recall table's columns, computed from ``_rec``."""
    rec, p = REC, payload
    return [
        recall_pk(payload).alias("recall_pk"),
        F.lit("socrata").alias("source"),
        field_text(rec, "nhtsa_id").alias("source_id"),
        alias_value(rec, p, RECALL_MAKE).alias("make"),
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("int").alias("model_year"),
        field_text(rec, "component").alias("component"),
        parse_date(first_truthy(rec, p, RECALL_REPORT_DATE)).alias("report_date"),
        F.lit(None).cast("timestamp").alias("source_updated_at"),
        _ingest_lit(ingest_time).alias("ingested_at"),
        F.col(p).alias("raw_payload"),
    ]


def complaint_columns(
    ingest_time: dt.datetime | Column | None, payload: str = "payload"
) -> list[Column]:
    """The stored complaint table's columns, computed from ``_rec``."""
    rec, p = REC, payload
    odi = alias_value(rec, p, COMPLAINT_ODI_COLUMN)
    return [
        complaint_pk(payload).alias("complaint_pk"),
        F.lit("nhtsa").alias("source"),
        odi.alias("source_id"),
        odi.alias("odi_number"),
        alias_value(rec, p, COMPLAINT_MAKE).alias("make"),
        alias_value(rec, p, COMPLAINT_MODEL).alias("model"),
        parse_year(alias_value(rec, p, COMPLAINT_YEAR)).alias("model_year"),
        alias_value(rec, p, COMPLAINT_COMPONENT).alias("component"),
        parse_date(first_truthy(rec, p, COMPLAINT_INCIDENT)).alias("incident_date"),
        parse_date(first_truthy(rec, p, COMPLAINT_RECEIVED)).alias("received_date"),
        alias_value(rec, p, COMPLAINT_STATE).alias("state"),
        F.lit(None).cast("timestamp").alias("source_updated_at"),
        _ingest_lit(ingest_time).alias("ingested_at"),
        F.col(p).alias("raw_payload"),
    ]


def map_recalls(
    records: DataFrame,
    ingest_time: dt.datetime | Column | None = None,
    keep: tuple[str, ...] = ("page", "pos"),
) -> DataFrame:
    """Map landed recall records to the stored recall table's columns.

    ``keep`` names input columns carried in front (arrival order)."""
    df = with_record(records)
    return df.select(*keep, *recall_columns(ingest_time))


def map_complaints(
    records: DataFrame,
    ingest_time: dt.datetime | Column | None = None,
    keep: tuple[str, ...] = ("page", "pos"),
) -> DataFrame:
    """Map landed complaint records to the stored complaint table's columns."""
    df = with_record(records)
    return df.select(*keep, *complaint_columns(ingest_time))


def complaint_vehicle(payload: str = "payload") -> tuple[Column, Column, Column]:
    """(make, model, parsed model_year) of a complaint, as the mapper takes them."""
    rec, p = REC, payload
    return (
        alias_value(rec, p, COMPLAINT_MAKE),
        alias_value(rec, p, COMPLAINT_MODEL),
        parse_year(alias_value(rec, p, COMPLAINT_YEAR)),
    )
