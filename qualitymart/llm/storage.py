"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from qualitymart.session import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared checkpoint folder that nothing else uses."""
    return f"{shared_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, survives the loss of executors, and gives later
    plans the true size of the table, so that joins are planned on it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
