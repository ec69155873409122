"""Stored-table schemas, readers and versioned snapshots.

The stored raw tables are plain Parquet.  Plain Parquet has no MERGE, and
overwriting a path while reading it destroys the data, so every change to a
stored table is written as a new version directory and becomes current only
once a commit marker has been written after the data.  A failed write
leaves an uncommitted directory that readers ignore, and the previous
version stays current.  Versions of several tables can be committed together:
one marker then makes all of them current at once.  One writer per table is assumed.

A version need not repeat the whole table.  Its meta can name ``parts``, the numbers
of the versions that make it up, and the ``key`` by which later parts replace the rows
of earlier ones.  Rows of such versions carry the number of their own in ``stored_in``.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qualitymart.operators.merge import newest_rows

RAW_COMPLAINTS_COLUMNS = [
    ("complaint_pk", "string"),
    ("source", "string"),
    ("source_id", "string"),
    ("odi_number", "string"),
    ("make", "string"),
    ("model", "string"),
    ("model_year", "int"),
    ("component", "string"),
    ("incident_date", "date"),
    ("received_date", "date"),
    ("state", "string"),
    ("source_updated_at", "timestamp"),
    ("ingested_at", "timestamp"),
    ("raw_payload", "string"),
]

RAW_RECALLS_COLUMNS = [
    ("recall_pk", "string"),
    ("source", "string"),
    ("source_id", "string"),
    ("make", "string"),
    ("model", "string"),
    ("model_year", "int"),
    ("component", "string"),
    ("report_date", "date"),
    ("source_updated_at", "timestamp"),
    ("ingested_at", "timestamp"),
    ("raw_payload", "string"),
]

RAW_TABLES = {
    "complaints": ("complaint_pk", RAW_COMPLAINTS_COLUMNS),
    "recalls": ("recall_pk", RAW_RECALLS_COLUMNS),
}

COMPLAINT_RECORDS_COLUMNS = [
    ("page", "bigint"),
    ("pos", "int"),
    ("landed_at", "timestamp"),
    ("payload", "string"),
]
RECALL_PAGES_COLUMNS = [("page", "bigint"), ("fetched_at", "timestamp"), ("body", "string")]
COMPLAINT_RESPONSES_COLUMNS = [
    ("response_id", "bigint"),
    ("make", "string"),
    ("model", "string"),
    ("model_year", "int"),
    ("fetched_at", "timestamp"),
    ("body", "string"),
]
CAMPAIGN_VEHICLES_COLUMNS = [
    ("entry_id", "bigint"),
    ("campaign_id", "string"),
    ("make", "string"),
    ("model", "string"),
    ("model_year", "int"),
]
WATCHLIST_COLUMNS = [
    ("watch_id", "bigint"),
    ("make", "string"),
    ("model", "string"),
    ("model_year", "int"),
    ("active", "boolean"),
    ("added_at", "timestamp"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{n} {t}" for n, t in columns)


def schema_of(columns: list[tuple[str, str]]) -> StructType:
    return StructType.fromDDL(ddl(columns))


def select_columns(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project to the declared columns in order, casting to declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


def read_table(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read a Parquet table and project it to a fixed column list."""
    return select_columns(spark.read.parquet(path), columns)


def read_raw(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Scan a stored raw table (``feed`` is 'complaints' or 'recalls')."""
    return read_table(spark, path, RAW_TABLES[feed][1])


def conform_schema(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Validate a frame against a declared schema and cast it.

    Every declared column must be present; a type that cannot be cast to
    the declared one fails at analysis time.
    """
    missing = [n for n, _ in columns if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the declared schema: {missing}")
    return select_columns(df, columns)


# --------------------------------------------------------------------------
# Versioned snapshots
# --------------------------------------------------------------------------

_COMMIT_MARKER = "_COMMITTED"
#: Names the marker that a version shares with versions of other tables.
_SHARED_COMMIT = "_COMMITTED_WITH"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a directory (any Hadoop file system)."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Size and latest change of the files at ``path``, to tell whether a table that
    is no version of a stored one has been replaced."""
    fs, p = _jvm_path(spark, path)
    files = [s for s in fs.listStatus(p) if not s.isDirectory()]
    return f"{sum(s.getLen() for s in files)}-{max((s.getModificationTime() for s in files), default=0)}"


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


@dataclass
class Snapshot:
    path: str
    version: int
    meta: dict


def version_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("/v", 1)[1])


class SnapshotTable:
    """A table kept as numbered, committed Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:010d}"

    def _versions(self) -> list[int]:
        out = []
        for name in _list_dirs(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def _committed(self, version: int) -> Snapshot | None:
        path = self._version_path(version)
        if _exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
            return Snapshot(path, version, json.loads(_read_text(self.spark, f"{path}/{_COMMIT_MARKER}") or "{}"))
        if _exists(self.spark, f"{path}/{_SHARED_COMMIT}"):
            shared = json.loads(_read_text(self.spark, f"{path}/{_SHARED_COMMIT}"))
            if _exists(self.spark, shared["marker"]):
                return Snapshot(path, version, shared["meta"])
        return None

    def current(self) -> Snapshot | None:
        """The newest committed version, or None."""
        found = (self._committed(v) for v in reversed(self._versions()))
        return next((s for s in found if s is not None), None)

    def at(self, path: str) -> Snapshot | None:
        """The committed version that lies at ``path``, or None."""
        return self._committed(version_number(path))

    def history(self) -> list[Snapshot]:
        """All committed versions, oldest first."""
        return [s for s in map(self._committed, self._versions()) if s is not None]

    def read(self) -> DataFrame | None:
        snap = self.current()
        return None if snap is None else self.rows_of(snap)

    def rows_of(self, snap: Snapshot) -> DataFrame:
        """The table as it was at ``snap``."""
        rows = self.parts_of(snap)
        return newest_rows(rows, snap.meta["key"], "stored_in") if len(snap.meta.get("parts", [])) > 1 else rows

    def parts_of(self, snap: Snapshot) -> DataFrame:
        """Every row of the versions that make up ``snap``, replaced ones included."""
        return self.spark.read.parquet(*map(self._version_path, snap.meta.get("parts", [snap.version])))

    def begin(self) -> str:
        """Path of the next version, to be filled and then committed."""
        versions = self._versions()
        return self._version_path((versions[-1] + 1) if versions else 1)

    def commit(self, path: str, meta: dict | None = None) -> Snapshot:
        """Mark a fully written version as current."""
        meta = dict(meta or {})
        _write_text(self.spark, f"{path}/{_COMMIT_MARKER}", json.dumps(meta, sort_keys=True))
        return Snapshot(path, version_number(path), meta)

    def write(self, df: DataFrame, meta: dict | None = None) -> Snapshot:
        """Write ``df`` as a new version and commit it.

        The new version never overwrites the directory being read; it is
        committed only after Spark's write job has succeeded.
        """
        path = self.begin()
        df.write.mode("errorifexists").parquet(path)
        return self.commit(path, meta)


def commit_together(spark: SparkSession, root: str, versions: list[tuple[str, dict]]) -> None:
    """Make fully written versions of several tables current at once.

    ``versions`` are (path from ``begin``, meta).  The versions first name a marker
    below ``root``; writing it is the one step that commits them all."""
    marker = f"{root.rstrip('/')}/commits/{uuid.uuid4().hex}"
    for path, meta in versions:
        _write_text(spark, f"{path}/{_SHARED_COMMIT}", json.dumps({"marker": marker, "meta": meta}, sort_keys=True))
    _write_text(spark, marker, "")
