"""Spark session settings for the quality mart jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (timestamps are UTC
# instants), adaptive execution to coalesce small shuffle partitions, split
# skewed join partitions and broadcast dimensions whose runtime size is small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    # Column functions otherwise record the Python call site of every call
    # (several JVM round trips each); the record mappers build large trees.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "qualitymart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128 MB at the target scale; adaptive execution coalesces it
    down for small inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables that cut lineage, and snapshots of the stored tables,
    go below it.  Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("the session names no spark.checkpoint.dir")
    return path.rstrip("/")
