"""Web archives (WARC 1.1) written in parallel and read back.

Pages are dealt out by ranges of their id and sorted, so the same input always
gives the same files. Each task writes its range into gzipped files and begins a
new one when a file has reached ``roll_bytes``. A file is written under a
temporary name and renamed when complete, and the manifest that readers follow
is written last: a lost executor or a repeated task leaves nothing half-written
that a reader would see.

Of pages with equal payloads of at least ``least_bytes``, the one with the
smallest id is stored whole and the others as revisits of it. Which those are is
found on ids and digests alone. The result reaches the writer as small marker
rows that sort directly before their page, so page bodies are shuffled once.

Defined cases: a null body is an empty payload; of equal rows one is the response
and the others revisit it; a null url leaves the target out.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLL_BYTES = 32 << 20
READ_BYTES = 1 << 13
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # RFC 4122: names that are URLs
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def arrow_uri(path: str) -> str:
    """``path`` with the scheme that Arrow knows for the stores that Hadoop calls s3a and s3n."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'page:{page_id}:{digest}')}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzipped record with headers made anew from the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url))
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {record_id(refers_to, digest)}", f"X-Refers-To-Page: {refers_to}"]
    head += [
        f"X-Page: {page_id}",
        f"X-Payload-Length: {len(payload)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Marker rows for pages whose payload occurs more than once: the smallest id with that payload."""
    small = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    first = small.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return small.distinct().join(first, "digest").select("page_id", "digest", "refers_to", F.lit(0).alias("kind"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 0, roll_bytes: int = ROLL_BYTES, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as WARC files below the new folder ``path``; returns the manifest."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    rows = pages.withColumn("kind", F.lit(1)).unionByName(_revisits(pages, least_bytes), allowMissingColumns=True)
    rows = rows.select("page_id", "digest", "kind", "url", F.encode("html", "UTF-8").alias("html"), "refers_to")
    order = [F.col("page_id").asc_nulls_last(), F.col("digest")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_folder(path)
        store.create_dir(folder, recursive=True)
        task = TaskContext.get()
        done, out, name, size, count = [], None, "", 0, 0
        marker: tuple = ()
        stored = False  # whether the marked payload's response is written

        def close() -> None:
            out.close()
            store.move(f"{folder}/{name}.{task.taskAttemptId()}.tmp", f"{folder}/{name}")
            done.append((name, size, count))

        for batch in batches:
            for page_id, digest, kind, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    marker, stored = (page_id, digest, refers_to), False
                    continue
                marked = marker[:2] == (page_id, digest)
                revisit = marked and (stored or page_id != marker[2])
                stored = marked
                record = record_bytes(page_id, url, html, marker[2] if revisit else None, revisit, date)
                if out is None:
                    name, size, count = f"pages-{task.partitionId():05d}-{len(done):05d}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{folder}/{name}.{task.taskAttemptId()}.tmp", compression=None)
                out.write(record)
                size, count = size + len(record), count + 1
                if size >= roll_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "bytes", "records"), x, strict=True)) for x in done], schema=pa.schema([("file", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]))

    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "kind")
    sorted_rows.mapInArrow(write, "file string, bytes bigint, records bigint").write.parquet(posixpath.join(path, "manifest"))
    return pages.sparkSession.read.parquet(posixpath.join(path, "manifest"))


def records_of(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each gzipped record."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:  # in small pieces: what follows the record is copied each time
            piece = view[at : at + READ_BYTES]
            if not piece:
                raise ValueError("the last record is cut off")
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        raw = b"".join(parts)
        head, _, rest = raw.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files in the manifest; a digest that does not match its content is an error."""

    def number(text: str | None) -> int | None:
        return None if text in (None, "None") else int(text)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for head, block in records_of(content.as_py()):
                    if f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}" != head["WARC-Block-Digest"]:
                        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                    whole = head["WARC-Type"] == "response"
                    payload = block.partition(b"\r\n\r\n")[2] if whole else None
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload {head['WARC-Record-ID']}")
                    rows.append((number(head["X-Page"]), head.get("WARC-Target-URI"), head["WARC-Type"], number(head.get("X-Refers-To-Page")), int(head["X-Payload-Length"]), digest, payload))
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    manifest = spark.read.parquet(posixpath.join(path, "manifest"))  # written last: fails if the archive is not complete
    names = [r.file for r in manifest.select("file").collect()]  # as many as a listing of the folder gives
    if not names:
        return spark.createDataFrame([], RECORDS)
    files = spark.read.format("binaryFile").load([posixpath.join(path, name) for name in names])
    return files.select("content").mapInArrow(parse, RECORDS)
