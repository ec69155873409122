"""Selecting, keying, mapping and merging landed records.

Everything here is lazy ``DataFrame -> DataFrame``; ``qualitymart.jobs``
stages batches, writes snapshots and reports counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.functions.fields import field_text
from qualitymart.functions.scalars import parse_date, starts_with_ci, strip_text
from qualitymart.operators.merge import upsert
from qualitymart.operators.records import (
    REC,
    complaint_columns,
    complaint_vehicle,
    recall_columns,
    with_record,
)
from qualitymart.tables import RAW_COMPLAINTS_COLUMNS, RAW_RECALLS_COLUMNS

COMPLAINT_COLUMNS = [n for n, _ in RAW_COMPLAINTS_COLUMNS]
RECALL_COLUMNS = [n for n, _ in RAW_RECALLS_COLUMNS]

DEFAULT_MAKE = "TESLA"
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-12-31"


def blank_to_none(v: str | int | None) -> str | None:
    """Parameters given as blank text mean "unset"."""
    if v is None:
        return None
    v = str(v).strip()
    return v or None


def with_default(v, default):
    """A run parameter as used: blank or missing means not given, so the
    default applies."""
    if v is None or (isinstance(v, str) and not v.strip()):
        return default
    return v


def as_date(v: str | dt.date | None) -> dt.date | None:
    v = blank_to_none(v) if isinstance(v, str) else v
    if v is None:
        return None
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


# --------------------------------------------------------------------------
# Recalls
# --------------------------------------------------------------------------


def recall_filter(
    make_field: str,
    date_field: str | None,
    make: str,
    start_date: dt.date | None,
    end_date: dt.date | None,
) -> Column:
    """Make prefix (case-insensitive, literal) on the make field's text, and
    the inclusive date window on the detected date field when there is one."""
    cond = starts_with_ci(field_text(F.col(REC), make_field), make)
    if date_field is not None and (start_date is not None or end_date is not None):
        d = parse_date(field_text(F.col(REC), date_field))
        in_window = d.isNotNull()
        if start_date is not None:
            in_window = in_window & (d >= F.lit(start_date))
        if end_date is not None:
            in_window = in_window & (d <= F.lit(end_date))
        cond = cond & F.coalesce(in_window, F.lit(False))
    return cond


def extract_recalls(
    records: DataFrame,
    fields: tuple[str, str | None],
    make: str = DEFAULT_MAKE,
    start_date: str | dt.date | None = DEFAULT_START,
    end_date: str | dt.date | None = DEFAULT_END,
) -> DataFrame:
    """Landed recall records (page, pos, payload) passing the make prefix and
    date window; ``fields`` names the feed's make and date fields."""
    make_field, date_field = fields
    cond = recall_filter(make_field, date_field, make, as_date(start_date), as_date(end_date))
    return with_record(records).where(cond).select("page", "pos", "payload", REC)


def map_recall_batch(
    records: DataFrame, ingest_time: dt.datetime | None, order: tuple[str, ...] = ("page", "pos")
) -> DataFrame:
    """Arrival-order columns plus the stored recall columns for every record."""
    return with_record(records).select(*order, *recall_columns(ingest_time))


def merge_recalls(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a mapped recall batch; the greatest (page, pos) wins per key."""
    return upsert(stored, batch, "recall_pk", [F.col("page").desc(), F.col("pos").desc()], RECALL_COLUMNS)


# --------------------------------------------------------------------------
# Complaints
# --------------------------------------------------------------------------


def _norm_name(c: Column) -> Column:
    return F.upper(strip_text(c))


def watched_vehicles(watchlist: DataFrame) -> DataFrame:
    """Distinct (make, model, model_year) keys of active watch-list entries
    with model and year, make and model stripped and upper-cased."""
    return (
        watchlist.where(
            F.col("active") & F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("model_year").isNotNull()
        )
        .select(
            _norm_name(F.col("make")).alias("_v_make"),
            _norm_name(F.col("model")).alias("_v_model"),
            F.col("model_year").cast("int").alias("_v_year"),
        )
        .distinct()
    )


def with_vehicle_key(records: DataFrame) -> DataFrame:
    """Add the parsed record and its normalised (make, model, parsed year),
    taken as the complaint mapper takes them."""
    make, model, year = complaint_vehicle()
    return with_record(records).select(
        *[c for c in records.columns if c != REC],
        REC,
        _norm_name(make).alias("_v_make"),
        _norm_name(model).alias("_v_model"),
        year.alias("_v_year"),
    )


def select_watched_complaints(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Records about any active watch-list vehicle; date fields never filter
    and a vehicle listed twice selects nothing twice (semi join).  The
    parsed record stays attached for the mapper."""
    keyed = with_vehicle_key(records)
    return keyed.join(watched_vehicles(watchlist), on=["_v_make", "_v_model", "_v_year"], how="left_semi").select(
        *[c for c in records.columns if c != REC], REC
    )


def extract_complaints(records: DataFrame, make: str | None, model: str | None, model_year: int | None) -> DataFrame:
    """Landed complaint records of one vehicle, ignoring dates.  All three
    parameters are required; a missing or blank one is an error."""
    if any(blank_to_none(v) is None for v in (make, model, model_year)):
        raise ValueError("make, model and model_year are required")
    keyed = with_vehicle_key(records)
    cond = (
        (F.col("_v_make") == F.upper(strip_text(F.lit(make))))
        & (F.col("_v_model") == F.upper(strip_text(F.lit(model))))
        & (F.col("_v_year") == F.lit(int(model_year)))
    )
    return keyed.where(F.coalesce(cond, F.lit(False))).select("page", "pos", "payload", REC)


def map_complaint_batch(
    records: DataFrame, ingest_time: dt.datetime | None, order: tuple[str, ...] = ("page", "pos")
) -> DataFrame:
    """Arrival-order columns plus the stored complaint columns per record."""
    return with_record(records).select(*order, *complaint_columns(ingest_time))


def merge_complaints(
    stored: DataFrame, batch: DataFrame, order: tuple[str, ...] = ("page", "pos")
) -> DataFrame:
    """Upsert a mapped complaint batch; the greatest arrival order wins."""
    return upsert(stored, batch, "complaint_pk", [F.col(c).desc() for c in order], COMPLAINT_COLUMNS)
