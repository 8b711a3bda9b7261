"""WARC archives: a writer with revisit records and a reader that splits compressed files.

Every record is a gzip member of its own.  The reader cuts files into byte
ranges; a task looks for gzip magic in its range, takes a place for a record
only if its decoded start is a WARC header, and owns the records that start
inside its range, however far they reach beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlake.session import new_run_dir
from harborlake.llm.common import stored

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 18
# Deflate level: the fastest takes a third of the default's time for a little more space.
LEVEL = 1
MOST_TASKS = 20_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header but not the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(url.split())}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{refers_to}>"]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page below ``folder`` and return (file, n_bytes, n_records).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id
    becomes the response and the others revisit it.  Null html is an empty payload, null
    urls are empty, null ids come before all others.  Of rows with equal ids and payloads,
    all but their id's response revisit it only if another id has it.  A task writes its file
    under a passing name first, so a repeated task replaces it whole.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"),
                        F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("sha"))
    keys = rows.where(F.octet_length("html") >= least_bytes).select("rank", "id", "sha")
    kept = keys.groupBy("sha").agg(F.max("rank").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = (keys.join(kept, "sha").where("not (rank <=> last)")
             .select(F.col("rank").alias("r"), F.col("sha").alias("s"), F.col("last").cast("string").alias("refers_to"))
             .distinct())
    rows = rows.join(again.hint("shuffle_hash"), F.col("rank").eqNullSafe(F.col("r")) & (F.col("sha") == F.col("s")),
                     "left").select("id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        name = f"{base}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        passing = f"{base}/_{uuid.uuid4().hex}"
        size = count = 0
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(passing, compression=None)
                refers = f"urn:page:{row['refers_to']}" if row["refers_to"] is not None else None
                data = record(f"urn:page:{row['id'] if row['id'] is not None else ''}", row["url"],
                              row["html"].encode(), refers, date)
                out.write(data)
                size += len(data)
                count += 1
        if out is not None:
            out.close()
            store.move(passing, name)
            yield pa.record_batch([pa.array([name if "://" not in folder else f"{folder.rstrip('/')}/{os.path.basename(name)}"]),
                                   pa.array([size]), pa.array([count])], names=["file", "n_bytes", "n_records"])

    return stored(rows.mapInArrow(run, "file string, n_bytes long, n_records long"), "archives")


class _Window:
    """Bytes of a file from a moving start on, read as they are asked for."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data, self.over = file, start, b"", False
        file.seek(start)

    def more(self) -> bool:
        part = self.file.read(READ_BYTES)
        self.data += part
        return bool(part)

    def skip_to(self, at: int) -> None:
        self.data = self.data[at - self.start:]
        self.start = at


def _member(window: _Window) -> bytes | None:
    """The whole member at the window's start, or None if no WARC record begins there."""
    unpack = zlib.decompressobj(31)
    parts, at, seen = [], 0, b""
    while not unpack.eof:
        if at >= len(window.data) and not window.more():
            return None
        try:
            parts.append(unpack.decompress(window.data[at:at + READ_BYTES]))
        except zlib.error:
            return None
        at = min(at + READ_BYTES, len(window.data))
        if len(seen) < len(VERSION):
            seen += parts[-1][:len(VERSION)]
            if not seen.startswith(VERSION[:len(seen)]) or unpack.eof and len(seen) < len(VERSION):
                return None
    window.skip_to(window.start + at - len(unpack.unused_data))
    return b"".join(parts)


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded records that start at a byte from ``start`` up to, not including, ``end``."""
    window = _Window(file, start)
    while window.start < end:
        at = window.data.find(MAGIC)
        if at < 0:
            # The last two bytes may begin a magic that the next read completes.
            window.skip_to(window.start + max(0, len(window.data) - 2))
            if not window.more():
                return
            continue
        window.skip_to(window.start + at)
        if window.start >= end:
            return
        found = _member(window)
        if found is None:
            window.skip_to(window.start + 1)
        else:
            yield found


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parsed(data: bytes) -> dict:
    """Fields of a decoded record; a revisit's size and digest are those of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri", ""), "refers_to": (fields.get("warc-refers-to") or "").strip("<>") or None,
            "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
            "payload": None if revisit else payload}


def read_archives(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """The records of ``files`` (file, n_bytes): fields of :func:`parsed`, payload as bytes.

    Bytes that belong to no record are passed over.
    """
    # The table of ranges is tiny beside what it stands for, so the number of tasks is set
    # from the bytes to read; left open, it would be merged into one task.
    parts = files.agg(F.sum(F.ceil(F.col("n_bytes") / split_bytes))).first()[0] or 1
    ranges = (files.where("n_bytes > 0").select("file", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
        .withColumn("end", F.col("start") + split_bytes).repartition(max(1, min(int(parts), MOST_TASKS)), "file", "start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(x, pa.string()) for x in ("record_id", "record_type", "url", "refers_to")] + [
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                held, size = [], 0
                with store.open_input_file(path) as file:
                    for data in records_in_range(file, row["start"], row["end"]):
                        held.append(parsed(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema=kind)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=kind)

    return ranges.mapInArrow(run, "record_id string, record_type string, url string, refers_to string, "
                             "payload_bytes long, payload_digest string, payload binary")


def archived(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) written to archives in the shared folder and read back."""
    return read_archives(write_archives(pages, new_run_dir(pages.sparkSession, "warc")))
