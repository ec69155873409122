"""The corpus pipeline: from raw documents to a training mix.

    python corpus_pipeline.py TABLES_DIR OUT

Each stage takes the documents that the one before kept, and returns documents
with the same columns.  Between stages they are written to the shared folder, so
a lost executor costs at most part of one stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymart.llm import decontaminate, mixing, pii, queries, simhash, toxicity
from qualitymart.llm.storage import stored
from qualitymart.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not count as toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.clean_documents(docs, queries.table(spark, tables_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced in their texts."""
    return pii.sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", sanitise),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
