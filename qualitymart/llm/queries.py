"""Runnable corpus jobs: each reads its tables below a folder and returns rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymart.llm import conversations, decontaminate, language, lines, mixing, nearest, negatives, pii, repeats, secret_scan, simhash
from qualitymart.llm import toxicity, warc


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back through the index, and
    describe each page's record and payload."""
    index = warc.write_archives(table(spark, tables_dir, "pages"))
    records = warc.read_records(index, with_payload=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that disclose it."""
    found = pii.disclosures(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("entities"), k).alias(f"n_{k}") for k in pii.PATTERNS],
        F.sha2(listed(F.col("entities")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("entities", "terms"))).alias("spans"),
    )


def token_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability with which each document enters the training mix."""
    found = mixing.sampling(table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its group."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    return found.select(
        "doc_id",
        *[count_of(F.col("spans"), k).alias(f"n_{k}") for k in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def _in_steps(vectors: DataFrame) -> DataFrame:
    """Embeddings with components in steps of 1/256, so that products are whole."""

    def stepped(x: Column) -> Column:
        # floor() gives a long: NaN would become 0, and infinity the largest one.
        # From 2**52 on, doubles are whole anyway.
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    return vectors.withColumn("embedding", F.transform("embedding", lambda x: stepped(256 * x.cast("double"))))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by the
    inner product of components in steps of 1/256."""
    rows = _in_steps(table(spark, tables_dir, "embeddings"))
    found = nearest.largest_products(rows, F.col("vec_id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every fiftieth of the labelled ``vectors`` and each of its five best
    positives, three rows of other labels with half to 95 per cent of the
    positive's inner product."""
    found = negatives.hard_negatives(_in_steps(vectors), F.col("vec_id") % 50 == 0)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})


def conversation_tree(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The tree of shared beginnings of the conversations ``ids``, one row per node,
    with a digest of the conversations that end there."""
    nodes, ends = conversations.prefix_tree(turns, ids)
    digests = conversations.id_digests(ends, "node", "conv_id")
    found = nodes.join(digests, "node", "left")
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without lines that many documents share."""
    found = lines.without_common_lines(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(F.col("kept"), 256).alias("kept_sha256"),
    )


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without long strings that occur elsewhere."""
    found = repeats.without_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        (F.length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = language.fit(docs, ~held_out)
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Fitted on the labels of two thirds of the documents."""
    labels = table(spark, tables_dir, "labels").where(_fold("doc_id", 3) != 1)
    return toxicity.fit(table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is."""
    found = toxicity.predict(table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return found.select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted")
    )
