"""WARC archives written and read by many tasks, through an index.

Writing gives one index row per record with its archive, byte offset, length,
URL and payload digest.  Readers select records in that index; the selected
records are sorted by position, and neighbours are fetched with one read.

Pages whose payloads are equal share one ``response`` record, that of the
largest id; the others become ``revisit`` records that refer to it and hold no
payload.  A null payload counts as empty.  Rows without an id are written too;
they revisit any page with the same payload that has an id.  A repeated row is
written again as it is.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitymart.llm.storage import new_folder, stored

#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records at most this far apart are fetched together, up to so many bytes.
READ_GAP, READ_BYTES = 1 << 16, 1 << 23
#: Archived bytes that one task reads.
TASK_BYTES = 1 << 24
#: Schemes that Spark has its own names for.
SCHEMES = {"s3a": "s3", "s3n": "s3"}
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_TYPE = "archive string, offset bigint, length bigint, record_id string, url string, digest string"
RECORD_TYPE = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def store_uri(uri: str) -> str:
    """``uri`` with the scheme that Arrow's file systems know its store by."""
    scheme, mark, path = uri.partition("://")
    return f"{SCHEMES.get(scheme, scheme)}{mark}{path}"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path there."""
    try:
        return fs.FileSystem.from_uri(store_uri(uri))
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives cannot be kept at {uri}: Arrow has no file system for it") from error


def _to_arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _urn(key: str | None) -> str:
    return f"<urn:page:{key or ''}>"


def _record(key: str | None, url: str | None, payload: bytes, digest: str, original: str | None, written_at: str) -> bytes:
    """One gzip member; ``original`` names the response that a revisit repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _urn(key),
        "WARC-Date": written_at,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:  # a line break would end the field
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if original is not None:
        fields |= {"WARC-Refers-To": _urn(original), "WARC-Profile": IDENTICAL_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", folder: str | None = None) -> DataFrame:
    """Write every page to archives in ``folder`` and return their index.

    ``folder`` is a path or URI that all executors reach; by default it is a
    new one under the shared checkpoint folder.  Arrow writes there, so object
    stores take their credentials from the executors' environment, not from Spark's
    settings.  A folder that Arrow cannot reach raises an error before any work.
    Every task attempt writes archives of its own, and the index lists only those
    of finished tasks.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    _store(folder)
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("key"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    repeated = stored(rows.groupBy("sha1").agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(repeated, "sha1", "left").select(
        F.col("key").cast("string"),
        "url",
        "payload",
        "sha1",
        F.when(~F.col("key").eqNullSafe(F.col("original")), F.col("original")).cast("string").alias("original"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, archive, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    key, url, payload, sha1, original = row
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{archive}", compression=None)
                    digest = base64.b32encode(sha1).decode()
                    record = _record(key, url, payload, digest, original, written_at)
                    out.write(record)
                    index.append((f"{folder}/{archive}", offset, len(record), key, url, digest))
                    offset += len(record)
                yield _batch(index, INDEX_TYPE)
        finally:
            if out is not None:
                out.close()

    return stored(rows.mapInArrow(write, INDEX_TYPE), "archive-index")


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = _to_arrow(ddl)
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload has digest {found}, not {digest}")
    else:
        payload = None
    key, original = (fields[x][10:-1] if x in fields else None for x in ("WARC-Record-ID", "WARC-Refers-To"))
    return key or None, fields["WARC-Type"], fields.get("WARC-Target-URI"), original, digest, size, payload if with_payload else None


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Reads to make for index rows in order: archive, start, end, and the
    offset and length of each record in it."""
    archive, start, end, records = None, 0, 0, []
    for batch in batches:
        for at, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if records and (at != archive or offset - end > READ_GAP or offset + length - start > READ_BYTES):
                yield archive, start, end, records
                records = []
            if not records:
                archive, start = at, offset
            end = offset + length
            records.append((offset, length))
    if records:
        yield archive, start, end, records


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point to.

    The payload's digest is checked on reading.  ``payload_bytes`` and
    ``payload_digest`` describe the full payload for revisits as well, whose
    own ``payload`` is null; ``refers_to`` is the id of the response to look up.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for archive, start, end, records in _ranges(batches):
            if archive != name:
                if source is not None:
                    source.close()
                store, path = _store(archive)
                name, source = archive, store.open_input_file(path)
            data = source.read_at(end - start, start)
            yield _batch([_parse(data[o - start : o - start + n], with_payload) for o, n in records], RECORD_TYPE)
        if source is not None:
            source.close()

    rows = index.select("archive", "offset", "length")
    # Index rows are tiny next to what they point to, so tasks are sized by the latter.
    tasks = 1 + (rows.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return rows.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_TYPE)
