"""Landed feed files turned into record sets.

* Recall pages: one row per fetched page, ``body`` a JSON array of records.
  Pages are read in page order and the feed ends at its first empty page.
* Complaint records: one row per record, ``page`` naming the landed file.
* Complaint responses: per-vehicle API envelopes carrying records under
  ``results`` or ``Results``.

A record set has columns ``page``/``pos`` (or ``response_id``/``pos``) and
``payload``, the record's JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymart.functions.fields import field_text, holds_typed, is_truthy, parse_record
_MAX_PAGE = 2**63 - 1


# A page body that is an empty JSON array: the end of the feed.
_EMPTY_ARRAY_RE = r"^\s*\[\s*\]\s*$"


def page_elements(body: Column, what: str = "recall page") -> Column:
    """The elements of a JSON array text, each as JSON text.  A text that is
    not valid JSON or not an array fails the job, as does an empty or NULL
    body, so no page is lost silently.

    Spark's parser ignores what follows the first value.  The body is
    therefore parsed as the first of two elements, and both must be there.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), "array<array<string>>", {"mode": "FAILFAST"})
    whole = (F.size(both) == 2) & F.get(both, 0).isNotNull()
    return F.when(whole, F.get(both, 0)).otherwise(F.raise_error(F.lit(f"malformed {what}: not a JSON array")))


def is_empty_page(body: Column) -> Column:
    """Whether a page body is an empty array; decided from the first few
    characters, without parsing the page."""
    return F.coalesce(body.rlike(_EMPTY_ARRAY_RE), F.lit(False))


def first_empty_page(pages: DataFrame) -> Column:
    """Scalar: the smallest page number whose body is an empty array, or the
    largest page number possible when no page is empty."""
    empty = pages.where(is_empty_page(F.col("body"))).agg(F.min("page").alias("p"))
    return F.coalesce(empty.scalar(), F.lit(_MAX_PAGE))


def explode_pages(pages: DataFrame) -> DataFrame:
    """(page, pos, payload) for every element of every page, no cut-off.
    Each body is parsed once."""
    return pages.select("page", F.posexplode(page_elements(F.col("body"))).alias("pos", "payload")).select(
        "page", F.col("pos").cast("int").alias("pos"), "payload"
    )


def read_pages(pages: DataFrame) -> DataFrame:
    """The recall feed as one ordered record set: every page before the
    first empty page contributes its records; that page and later ones
    contribute nothing.  A malformed page fails the job."""
    return explode_pages(pages.where(F.col("page") < first_empty_page(pages)))


def limit_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Records of at most ``max(1, max_pages)`` leading pages before the
    first empty page, as a paged fetch with a page cap delivers them.

    The cap is a top-k on page numbers: each task keeps its k smallest and
    only those meet on one task.
    """
    k = max(1, int(max_pages))
    kth = pages.select("page").orderBy("page").limit(k).agg(F.max("page").alias("p"))
    kept = pages.where((F.col("page") < first_empty_page(pages)) & (F.col("page") <= kth.scalar()))
    return explode_pages(kept)


def first_page_records(pages: DataFrame) -> DataFrame:
    """The records of the first page only, for schema detection; none if that
    page is empty, which ends the feed before it begins."""
    first = pages.agg(F.min("page").alias("p"))
    return explode_pages(pages.where(F.col("page") == first.scalar()))


def read_envelopes(responses: DataFrame) -> DataFrame:
    """Complaint records inside API response envelopes.

    The list under ``results`` is used unless that value is falsy, in which
    case ``Results`` is used.  A chosen value that is not a list gives no
    records.  Output: (response_id, pos, payload).
    """
    env = responses.select("response_id", "body", parse_record(F.col("body")).alias("_env"))
    chosen = F.when(
        is_truthy(F.col("_env"), F.col("body"), "results"), field_text(F.col("_env"), "results")
    ).otherwise(field_text(F.col("_env"), "Results"))
    is_list = F.when(
        is_truthy(F.col("_env"), F.col("body"), "results"), holds_typed(F.col("body"), "results", "array<string>")
    ).otherwise(holds_typed(F.col("body"), "Results", "array<string>"))
    as_list = F.from_json(chosen, "array<string>", {"mode": "PERMISSIVE"})
    listed = env.where(chosen.startswith("[") & is_list).select("response_id", as_list.alias("_records"))
    return listed.select("response_id", F.posexplode("_records").alias("pos", "payload")).select(
        "response_id", F.col("pos").cast("int").alias("pos"), "payload"
    )


# Keys whose presence in a batch's first record marks it as recall data.
RECALL_ROUTING_KEYS = ("nhtsa_id", "manufacturer")


def _route(first_keys: Column, n_records: Column) -> Column:
    is_recall = F.lit(False)
    for k in RECALL_ROUTING_KEYS:
        is_recall = is_recall | F.coalesce(F.array_contains(first_keys, F.lit(k)), F.lit(False))
    return (
        F.when(n_records == 0, F.lit("invalid"))
        .when(is_recall, F.lit("recalls"))
        .otherwise(F.lit("complaints"))
    )


def landed_files(recall_pages: DataFrame, complaint_records: DataFrame) -> DataFrame:
    """One row per landed file: (source, page, n_records, first_keys).

    A file is a recall_pages row or one page of complaint_records; its first
    record is array element 0, or the complaint row with the smallest pos.
    ``first_keys`` is the sorted list of top-level keys of that record, NULL
    for a file with no records.
    """
    parsed = recall_pages.select("page", page_elements(F.col("body")).alias("_elements"))
    recall_files = parsed.select(
        F.lit("recall_pages").alias("source"),
        "page",
        F.size("_elements").cast("bigint").alias("n_records"),
        F.array_sort(F.array_distinct(F.json_object_keys(F.get(F.col("_elements"), 0)))).alias("first_keys"),
    )
    complaint_files = (
        complaint_records.groupBy("page")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min_by("payload", "pos").alias("_first"))
        .select(
            F.lit("complaint_records").alias("source"),
            "page",
            "n_records",
            F.array_sort(F.array_distinct(F.json_object_keys("_first"))).alias("first_keys"),
        )
    )
    return recall_files.unionByName(complaint_files)


def route_records(recall_pages: DataFrame, complaint_records: DataFrame) -> DataFrame:
    """Classify every landed file by its first record: 'recalls' when it has
    a key named nhtsa_id or manufacturer, 'complaints' when it has neither,
    'invalid' when the file has no records."""
    files = landed_files(recall_pages, complaint_records)
    return files.select(
        "source", "page", "n_records", _route(F.col("first_keys"), F.col("n_records")).alias("feed")
    )


def payload_keys(recall_pages: DataFrame, complaint_records: DataFrame) -> DataFrame:
    """Profile of every non-empty landed file: record count and the sorted,
    de-duplicated key list of its first record (code-point order)."""
    files = landed_files(recall_pages, complaint_records)
    return files.where(F.col("n_records") > 0).select(
        "source", "page", "n_records", F.coalesce("first_keys", F.array().cast("array<string>")).alias("first_keys")
    )


# Candidate names of the recall feed's date field, in order of preference.
RECALL_DATE_FIELDS = ("report_received_date", "report_receive_date", "recall_date", "date")


def detect_fields(records: DataFrame) -> DataFrame:
    """One row: page and pos of the first record, the make field
    ('manufacturer' when the record has that key and no 'make' key, else
    'make') and the first date field present as a key (any value), or NULL.

    The first record comes from a global ``min_by`` (each task keeps its
    own first, then one row meets), which yields one row even when there
    are no records: page and pos are then NULL and the make field 'make'.
    """
    position = F.struct("page", "pos")
    first = records.agg(F.min_by(F.struct("page", "pos", "payload"), position).alias("_first"))

    def has(k: str) -> Column:
        return F.coalesce(F.array_contains(F.col("_keys"), F.lit(k)), F.lit(False))

    keyed = first.select(
        F.col("_first.page").alias("page"),
        F.col("_first.pos").alias("pos"),
        F.json_object_keys(F.col("_first.payload")).alias("_keys"),
    )
    date_field = F.coalesce(*[F.when(has(k), F.lit(k)) for k in RECALL_DATE_FIELDS])
    return keyed.select(
        "page",
        "pos",
        F.when(has("manufacturer") & ~has("make"), F.lit("manufacturer")).otherwise(F.lit("make")).alias("make_field"),
        date_field.alias("date_field"),
    )
