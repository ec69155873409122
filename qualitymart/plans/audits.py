"""Profiles and audits of the landed feeds and the stored tables.

These watch the feed for schema drift, unparsable values, duplicate and
drifting keys, and show what a merge would change before it is run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.functions.fields import field_text, first_truthy, first_truthy_alias
from qualitymart.functions.scalars import blank_to_null, normalize_component, parse_date, parse_year, strip_text
from qualitymart.operators.merge import latest_per_key
from qualitymart.operators.records import (
    COMPLAINT_COMPONENT,
    COMPLAINT_ID,
    COMPLAINT_INCIDENT,
    COMPLAINT_MAKE,
    COMPLAINT_MODEL,
    COMPLAINT_RECEIVED,
    COMPLAINT_STATE,
    COMPLAINT_SUMMARY,
    COMPLAINT_YEAR,
    REC,
    complaint_pk,
    recall_pk,
    with_record,
)
from qualitymart.plans.ingest import COMPLAINT_COLUMNS
from qualitymart.sources.landed import read_pages


# --------------------------------------------------------------------------
# Landed complaint records
# --------------------------------------------------------------------------


def parse_dates(records: DataFrame) -> DataFrame:
    """Received and incident date texts of every complaint record and their
    narrow year-month-day parse."""
    df = with_record(records)
    received = first_truthy(REC, "payload", COMPLAINT_RECEIVED)
    incident = first_truthy(REC, "payload", COMPLAINT_INCIDENT)
    return df.select(
        "page",
        "pos",
        received.alias("received_text"),
        parse_date(received).alias("received_date"),
        incident.alias("incident_text"),
        parse_date(incident).alias("incident_date"),
    )


def unparsed_fields(records: DataFrame) -> DataFrame:
    """(page, pos, field, alias, text) for every model year, incident date or
    received date whose value is truthy but loads as NULL."""
    df = with_record(records)
    specs = [
        ("model_year", COMPLAINT_YEAR, parse_year),
        ("incident_date", COMPLAINT_INCIDENT, parse_date),
        ("received_date", COMPLAINT_RECEIVED, parse_date),
    ]
    entries = []
    for name, aliases, parser in specs:
        text = first_truthy(REC, "payload", aliases)
        entries.append(
            F.struct(
                F.lit(name).alias("field"),
                first_truthy_alias(REC, "payload", aliases).alias("alias"),
                text.alias("text"),
                (text.isNotNull() & parser(text).isNull()).alias("bad"),
            )
        )
    exploded = df.select("page", "pos", F.explode(F.array(*entries)).alias("e"))
    return exploded.where("e.bad").select("page", "pos", "e.field", "e.alias", "e.text")


# Complaint fields and their aliases, in the order the loader tries them.
COMPLAINT_FIELD_ALIASES = [
    ("id", COMPLAINT_ID),
    ("make", COMPLAINT_MAKE),
    ("model", COMPLAINT_MODEL),
    ("model_year", COMPLAINT_YEAR),
    ("component", COMPLAINT_COMPONENT),
    ("incident_date", COMPLAINT_INCIDENT),
    ("received_date", COMPLAINT_RECEIVED),
    ("state", COMPLAINT_STATE),
    ("summary", COMPLAINT_SUMMARY),
]


def alias_usage(records: DataFrame) -> DataFrame:
    """How often each spelling supplies each complaint field (NULL alias:
    no spelling had a truthy value).  Partial aggregation keeps the shuffle
    to one row per (task, field, alias)."""
    df = with_record(records)
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("field"), first_truthy_alias(REC, "payload", aliases).alias("alias"))
            for f, aliases in COMPLAINT_FIELD_ALIASES
        ]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("field", "alias")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Latest landed version of every complaint: per complaint_pk the row
    with the greatest (page, pos)."""
    keyed = with_record(records).select("page", "pos", "landed_at", "payload", complaint_pk().alias("complaint_pk"))
    latest = latest_per_key(keyed, "complaint_pk", [F.col("page").desc(), F.col("pos").desc()])
    return latest.select("complaint_pk", "page", "pos", "landed_at", "payload")


def batch_duplicate_keys(records: DataFrame) -> DataFrame:
    """Keys carried by two or more landed rows, with how many rows, how many
    different payload texts and where the first and last copies are.

    Payloads are counted through their SHA-256 digests, so the distinct
    count shuffles 32 bytes per row instead of whole narratives.
    """
    keyed = with_record(records).select(
        "page", "pos", F.sha2(F.col("payload"), 256).alias("_digest"), complaint_pk().alias("complaint_pk")
    )
    pos_key = F.struct("page", "pos")
    grouped = keyed.groupBy("complaint_pk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("_digest").alias("distinct_payloads"),
        F.min(pos_key).alias("_first"),
        F.max(pos_key).alias("_last"),
    )
    return grouped.where(F.col("n") > 1).select(
        "complaint_pk",
        "n",
        "distinct_payloads",
        F.col("_first.page").alias("first_page"),
        F.col("_first.pos").alias("first_pos"),
        F.col("_last.page").alias("last_page"),
        F.col("_last.pos").alias("last_pos"),
    )


def _estimate(column: str) -> Column:
    """Distinct values of a column by a sketch of 2**15 registers, which is
    near exact for small groups and within about 1% for large ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(15))).cast("double")


def approx_distinct_complaints_by_make(records: DataFrame) -> DataFrame:
    """Estimated distinct complaint keys per make (first truthy Make/make,
    stripped and upper-cased; NULL when none), by HyperLogLog sketches
    merged across tasks instead of a full de-duplication."""
    df = with_record(records).select(
        F.upper(strip_text(first_truthy(REC, "payload", COMPLAINT_MAKE))).alias("make"),
        complaint_pk().alias("complaint_pk"),
    )
    return df.groupBy("make").agg(_estimate("complaint_pk").alias("est_complaints"))


def approx_distinct_vehicles_by_component(fact_c: DataFrame) -> DataFrame:
    """Estimated distinct vehicles complained about per normalised component."""
    return fact_c.groupBy("component_norm").agg(
        _estimate("vehicle_id").alias("est_vehicles")
    )


# --------------------------------------------------------------------------
# Merge previews
# --------------------------------------------------------------------------


def _json_canonical(c: Column) -> Column:
    """JSON text in a canonical form (parsed and re-rendered), so texts
    equal as JSON compare equal; NULL when the text is not valid JSON."""
    return F.to_json(F.try_parse_json(c))


def _same_json(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | _json_canonical(a).eqNullSafe(_json_canonical(b))


def payload_digest(payload: Column) -> Column:
    """128 bits of the SHA-256 of a payload's canonical form: payloads that are equal as
    JSON have equal digests.  NULL when the text is not valid JSON."""
    return F.unhex(F.substring(F.sha2(_json_canonical(payload), 256), 1, 32))


def merge_effect(stored: DataFrame, winners: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """What putting ``winners`` (one row per key) into ``stored`` changes, as one row:
    ``held``, the keys that are stored already; ``updated``, those of them whose rows
    differ in any column but ingested_at; and ``changed_columns``, the names of the
    columns that differ, in alphabetical order.  Both frames have ``columns`` and the
    ``payload_digest`` by which payloads are compared, so no payload is shuffled."""
    columns = sorted(c for c in columns if c not in (key, "ingested_at"))
    values = F.struct(*[F.col("payload_digest" if c == "raw_payload" else c).alias(c) for c in columns])
    both = stored.select(key, values.alias("_old")).join(winners.select(key, values.alias("_new")), key)

    def differs(name: str) -> Column:
        return ~F.col("_old")[name].eqNullSafe(F.col("_new")[name])

    changed = both.select(F.filter(F.array(*[F.when(differs(c), c) for c in columns]), lambda c: c.isNotNull()).alias("changed"))
    names = changed.select("changed").agg(
        F.count("*").alias("held"),
        F.count_if(F.size("changed") > 0).alias("updated"),
        *[F.max(F.when(F.array_contains("changed", c), F.lit(c))).alias(c) for c in columns],
    )
    return names.select("held", "updated", F.array_compact(F.array(*columns)).alias("changed_columns"))


def upsert_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """For every key of a mapped complaint batch: 'inserted' when the stored
    table lacks it, 'unchanged' when the stored row equals the winning batch
    row in every column but ingested_at (NULL equal to NULL, payloads
    compared as JSON), else 'updated'; with the batch row count and the
    winning (page, pos).

    One aggregation per key gives both the count and the winning row, with
    partial aggregation before the shuffle, so a hot key is never gathered
    into one task.  Payloads are canonicalised only when their bytes differ
    and every other column is equal.
    """
    others = [c for c in COMPLAINT_COLUMNS if c != "complaint_pk"]
    winners = batch.groupBy("complaint_pk").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.max_by(F.struct("page", "pos", *others), F.struct("page", "pos")).alias("_w"),
    )
    b = winners.select("complaint_pk", "batch_rows", "_w.*")
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in COMPLAINT_COLUMNS])
    joined = b.join(s, b["complaint_pk"] == s["_s_complaint_pk"], "left")
    same = F.lit(True)
    for c in others:
        if c in ("ingested_at", "raw_payload"):
            continue
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    payload_same = _same_json(F.col("raw_payload"), F.col("_s_raw_payload"))
    change = (
        F.when(F.col("_s_complaint_pk").isNull(), F.lit("inserted"))
        .when(same & payload_same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select("complaint_pk", change.alias("change"), "batch_rows", "page", "pos")


# --------------------------------------------------------------------------
# Stored tables
# --------------------------------------------------------------------------


def rekey_audit(raw_complaints: DataFrame, raw_recalls: DataFrame) -> DataFrame:
    """Stored rows whose key differs from the key their own payload gives
    (recomputed_pk NULL when the payload is not a JSON object)."""
    c = with_record(raw_complaints.select("complaint_pk", F.col("raw_payload").alias("payload")), fail_on_malformed=False)
    c = c.select(
        F.lit("complaints").alias("feed"), F.col("complaint_pk").alias("stored_pk"), complaint_pk().alias("recomputed_pk")
    )
    r = with_record(raw_recalls.select("recall_pk", F.col("raw_payload").alias("payload")), fail_on_malformed=False)
    r = r.select(F.lit("recalls").alias("feed"), F.col("recall_pk").alias("stored_pk"), recall_pk().alias("recomputed_pk"))
    both = c.unionByName(r)
    return both.where(~F.col("stored_pk").eqNullSafe(F.col("recomputed_pk")))


def normalize_components(raw_complaints: DataFrame, raw_recalls: DataFrame) -> DataFrame:
    """Every stored component spelling with its cleaned and normalised
    names and its row count in each stored table."""
    c = raw_complaints.where(F.col("component").isNotNull()).groupBy("component").agg(
        F.count(F.lit(1)).alias("n_complaints")
    )
    r = raw_recalls.where(F.col("component").isNotNull()).groupBy("component").agg(F.count(F.lit(1)).alias("n_recalls"))
    joined = c.join(r, "component", "full")
    cleaned = blank_to_null(F.col("component"))
    return joined.select(
        "component",
        cleaned.alias("component_raw"),
        normalize_component(cleaned).alias("component_norm"),
        F.coalesce("n_complaints", F.lit(0)).cast("bigint").alias("n_complaints"),
        F.coalesce("n_recalls", F.lit(0)).cast("bigint").alias("n_recalls"),
    )


def campaign_components(recall_pages: DataFrame) -> DataFrame:
    """Recall campaigns (nhtsa: keys) whose records name two or more distinct
    component texts: record count, the sorted distinct texts, and the text
    of the last-arriving record, which is the one a merge keeps.

    The distinct set is built by partial aggregation, so a campaign with
    many records contributes only its distinct texts to the shuffle.
    """
    records = with_record(read_pages(recall_pages)).select(
        "page", "pos", recall_pk().alias("recall_pk"), field_text(F.col(REC), "component").alias("component")
    )
    campaigns = records.where(F.col("recall_pk").startswith("nhtsa:"))
    grouped = campaigns.groupBy("recall_pk").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_set("component")).alias("components"),
        F.max_by("component", F.struct("page", "pos")).alias("kept_component"),
    )
    return grouped.where(F.size("components") >= 2)


def conform_complaints(raw: DataFrame, job_start: Column) -> tuple[DataFrame, DataFrame]:
    """(conforming rows, quarantined rows with a reason) for a stored
    complaint table read from files.

    Defaults are applied to conforming rows (source 'socrata', ingested_at
    the job start).  Rows with a NULL key or payload, and every row of a key
    that occurs more than once, are quarantined.  Duplicate keys are found
    by an aggregation (partial counts before the shuffle), not a window, so
    a hot key is never gathered into one task.
    """
    dup_keys = (
        raw.where(F.col("complaint_pk").isNotNull())
        .groupBy("complaint_pk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("complaint_pk", F.lit(True).alias("_dup"))
    )
    flagged = raw.join(dup_keys, "complaint_pk", "left")
    reason = (
        F.when(F.col("complaint_pk").isNull(), F.lit("complaint_pk is NULL"))
        .when(F.col("raw_payload").isNull(), F.lit("raw_payload is NULL"))
        .when(F.col("_dup"), F.lit("complaint_pk is not unique"))
    )
    tagged = flagged.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).select(
        *[
            F.coalesce(F.col("source"), F.lit("socrata")).alias("source")
            if c == "source"
            else F.coalesce(F.col("ingested_at"), job_start).alias("ingested_at")
            if c == "ingested_at"
            else F.col(c)
            for c in COMPLAINT_COLUMNS
        ]
    )
    bad = tagged.where(F.col("_reason").isNotNull()).select(*COMPLAINT_COLUMNS, F.col("_reason").alias("reason"))
    return good, bad
