"""Writing pages to WARC archives, and a reader that splits them.

Each record is a gzip member of its own, so a task can start anywhere: it looks
for the bytes that open a member, takes a candidate only if it decodes to a WARC
header, and reads the records that start inside its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import checkpoint_root, job_folder

MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
RECORD = "record_id string, type string, refers_to string, url string, digest string, " \
         "payload_bytes long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response, or a revisit of ``refers_to`` without the payload, as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{key}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``key``, ``url``, ``payload``, ``refers_to``), one archive per partition.

    Returns (path, bytes).  A repeated task writes a file of its own, and only
    the files of the tasks that counted are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        size, out = 0, None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("key", "url", "payload", "refers_to"))):
                if out is None:
                    system.create_dir(path.rpartition("/")[0])
                    out = system.open_output_stream(path, compression=None)
                member = record(*(x.as_py() for x in row))
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            name = f"{folder}/{path.rpartition('/')[2]}"
            yield pa.RecordBatch.from_pylist([{"path": name, "bytes": size}])

    return pages.select("key", "url", F.col("payload").cast("binary").alias("payload"), "refers_to") \
        .mapInArrow(write, "path string, bytes long").checkpoint()


def _is_record(file: pa.NativeFile, at: int) -> bool:
    try:
        return zlib.decompressobj(31).decompress(file.read_at(4096, at), 7) == b"WARC/1."
    except zlib.error:
        return False


def find_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record that starts in [start, end) starts."""
    while start < end:
        data = file.read_at(min(_READ, end - start) + len(MAGIC) - 1, start)
        at = data.find(MAGIC)
        while at >= 0:
            if _is_record(file, start + at):
                return start + at
            at = data.find(MAGIC, at + 1)
        start += _READ
    return None


def read_record(file: pa.NativeFile, at: int) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        data = file.read_at(_READ, at)
        if not data:
            raise EOFError("the archive ends inside a record")
        parts.append(member.decompress(data))
        at += len(data)
    head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    return {"record_id": fields["WARC-Record-ID"][1:-1], "type": fields["WARC-Type"],
            "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
            "url": fields.get("WARC-Target-URI"), "payload_bytes": length,
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": None if revisit else payload}, at - len(member.unused_data)


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """The records that start in a byte range of an archive."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        at = find_record(file, start, end)
        while at is not None and at < end:
            found, after = read_record(file, at)
            yield found
            at = after if after >= end or _is_record(file, after) else find_record(file, after, end)


def read_archives(files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """The records of archives (``path``, ``bytes``), read in ranges of ``range_bytes``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string()))
                            for n, t in (x.split() for x in RECORD.split(", "))])
        for batch in batches:
            for row in batch.to_pylist():
                held, size = [], 0
                for found in read_range(row["path"], row["start"], row["start"] + range_bytes):
                    held.append(found)
                    size += found["payload_bytes"]
                    if size > _READ * 8 or len(held) >= 5000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    ranges = files.filter("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    return ranges.repartition("path", "start").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archives ``pages`` (``page_id``, ``url``, ``html``) so that equal payloads are stored once.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a response and the others revisit it.  A null html is empty, a
    null id comes before all others, and repeated rows of the largest id are all
    responses.  Returns the written files.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")) \
        .withColumn("sha1", F.sha1("payload"))
    same = pages.filter(F.octet_length("payload") >= least_bytes).groupBy("sha1") \
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    return write_archives(pages.join(same, "sha1", "left").select(
        urn("page_id").alias("key"), "url", "payload", F.when(revisit, urn("kept")).alias("refers_to")), folder)


def archive_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages say of each page after they are read back."""
    checkpoint_root(spark)
    files = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), job_folder(spark, "warc"))
    page = lambda c: F.expr(f"cast(nullif(substring({c}, 10), '') AS long)")
    return read_archives(files).select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "url")
