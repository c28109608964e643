"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a reader that salvages damaged files.

Each record is a gzip member of its own.  The reader checks every record's
framing, length and payload digest.  Where a check fails it searches for the next
gzip member or version line that starts a valid record, goes on from there, and
logs the bytes between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus_lake.session import fresh_location

from .tables import corpus_table, landed

FILE_BYTES = 64 << 20
READ_BYTES = 1 << 20
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORD = (
    "file string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
    "uri string, payload_bytes long, payload_digest string, payload binary"
)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record_id(page_id: int) -> str:
    """A custom (version 8) UUID that carries the page's id."""
    page_id &= (1 << 64) - 1
    return f"urn:uuid:{uuid.UUID(int=(page_id >> 62) << 64 | 8 << 76 | 2 << 62 | page_id & ((1 << 62) - 1))}"


def record_page_id(record_id):
    """The page id in a record id column made by ``page_record_id``."""
    digits = F.regexp_replace(F.regexp_extract(record_id, "([0-9a-f-]{36})", 1), "-", "")
    part = lambda at, n: F.conv(F.substring(digits, at, n), 16, 10).cast("long")
    low = F.shiftleft(part(17, 8).bitwiseAND(0x3FFFFFFF), 32).bitwiseOR(part(25, 8))
    return F.when(F.length(digits) == 32, F.shiftleft(part(13, 4).bitwiseAND(3), 62).bitwiseOR(low))


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A compressed response record, or a revisit of another page's response with the same payload."""
    kind = "response" if refers_to is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{page_record_id(page_id)}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        lines.append(f"WARC-Refers-To: <{page_record_id(refers_to)}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    lines += [f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) in files of about ``file_bytes`` and return their list.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is stored and the others refer to it.  A NULL html is
    an empty payload; rows without a ``page_id`` are left out.  A task that is
    run again writes new files, and only those of finished tasks are listed.
    """
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.when(F.octet_length("html") >= least_bytes, F.unhex(F.sha1("html"))).alias("digest"))
    stored = digests.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("stored"))
    referring = digests.join(stored, "digest").where("stored <> page_id").select("page_id", F.col("stored").alias("refers_to")).distinct()
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        out, name, size, records = None, "", 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record = make_record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), refers_to.as_py(), date)
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})

    marked = pages.join(referring, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return landed(marked.mapInArrow(write, "file string, records long"), "archive-list")


def _inflate(data: memoryview) -> tuple[bytes | None, int]:
    """The first gzip member's content and length; no content if the data end before it does."""
    unpacker, parts, at = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        if at >= len(data):
            return None, 0
        parts.append(unpacker.decompress(data[at : at + 65536]))
        at = min(at + 65536, len(data))
    return b"".join(parts), at - len(unpacker.unused_data)


def _parse(data: memoryview) -> tuple[dict | None, int]:
    """The record that the data start with and its length there.

    Raises ValueError if there is none, and gives no record if it may lie beyond the data's end.
    """
    packed = data[:3] == b"\x1f\x8b\x08"
    try:
        content, length = _inflate(data) if packed else (data, 0)
    except zlib.error as e:
        raise ValueError("broken gzip member") from e
    if content is None:
        return None, 0
    if bytes(content[:10]) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        raise ValueError("no version line")
    reach = 1 << 16
    while (end := (head := bytes(content[:reach])).find(b"\r\n\r\n")) < 0 and reach < len(content):
        reach *= 4
    if end < 0:
        if packed:
            raise ValueError("no end of the header")
        return None, 0
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head[:end].decode("utf-8", "replace").split("\r\n")[1:])}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    size = int(fields["content-length"])
    stop = end + 4 + size
    if not packed and len(content) < stop + 4:
        return None, 0
    if bytes(content[stop : stop + 4]) != b"\r\n\r\n" or packed and len(content) != stop + 4:
        raise ValueError("wrong content length")
    block = bytes(content[end + 4 : stop])
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    kind = fields.get("warc-type")
    if kind == "response" and digest and digest != payload_digest(payload):
        raise ValueError("wrong payload digest")
    stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "uri": fields.get("warc-target-uri"), "payload_bytes": int(stated[1]) if kind == "revisit" and stated else len(payload),
        "payload_digest": digest or payload_digest(payload), "payload": None if kind == "revisit" else payload,
    }, length or stop + 4


def salvage(source, name: str = "") -> Iterator[dict]:
    """Every valid record of an archive (a binary file), and a row with ``problem`` for every gap between them."""
    held, base, at, done = b"", 0, 0, False
    gap, problem = None, None
    while True:
        if at < len(held):
            try:
                record, length = _parse(memoryview(held)[at:])
            except ValueError as e:
                record, length, failed = None, 0, str(e)
            else:
                failed = "cut off" if record is None and done else None
            if record:
                if gap is not None:
                    yield {"file": name, "start": gap, "end": base + at, "problem": problem}
                    gap = None
                yield {"file": name, "start": base + at, "end": base + at + length, **record}
                at += length
                continue
            if failed:
                if gap is None:
                    gap, problem = base + at, failed
                found = _START.search(held, at + 1)
                # A start may be split between what is held and what follows.
                at = found.start() if found else len(held) if done else max(at + 1, len(held) - 9)
                if found or done:
                    continue
        elif done:
            break
        more = source.read(max(READ_BYTES, len(held) - at))
        held, base, at, done = held[at:] + more, base + at, 0, not more
    if gap is not None:
        yield {"file": name, "start": gap, "end": base + len(held), "problem": problem}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records and gaps of the archives listed in column ``file``, one file a task at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                store, inner = open_store(path)
                rows, size = [], 0
                with store.open_input_stream(inner, compression=None) as source:
                    for row in salvage(source, path):
                        size += len(row.get("payload") or b"") if payloads else 0
                        rows.append(row if payloads else {**row, "payload": None})
                        if len(rows) >= 5000 or size > FILE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = ["file", "problem", "record_type", "record_id", "refers_to", "uri", "payload_digest"]
    kinds = {**dict.fromkeys(names, pa.string()), "payload": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.int64())) for c in RECORD.split(", ")])
    spread = files.select("file").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list each page's record."""
    files = write_archives(corpus_table(spark, tables_dir, "pages"), fresh_location(spark, "archives"))
    return read_archives(files, payloads=False).where("problem IS NULL").select(
        record_page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        record_page_id(F.col("refers_to")).alias("refers_to"),
    )
