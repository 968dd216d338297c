"""Web pages as WARC archives: writing them, and reading them back even where bytes are damaged.

Every record is a gzip member of its own, and a page whose payload another page
has too becomes a revisit record without it. The reader checks each member and
record. Where a check fails, it searches for the next valid member or version
line, goes on from there, and reports the bytes it had to leave out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fraudlake.llm.texts import map_slices, sent_if_small

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
#: A gzip member without content; between records it changes nothing.
EMPTY_MEMBER = bytes.fromhex("1f8b080000000000000303000000000000000000")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records per file; a task reads a file at a time.
FILE_RECORDS = 10_000
#: Bytes of a repeated payload's digest and holder in memory.
HOLDER_BYTES = 64
#: Record ids: this and the page's id.
PAGE = "urn:page:"
#: Bytes that are unpacked at a time.
STEP = 1 << 14
#: Bytes of payloads that the reader hands on at a time.
BATCH_BYTES = 4 << 20
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")


class Damaged(ValueError):
    """Bytes that are no valid record."""


class Record(NamedTuple):
    """A checked record: its header fields, in lower case, and its block."""

    fields: dict[str, str]
    block: bytes


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None).encode() + b"\r\n"


def page_record(page: int | None, url: str | None, html: str, refers_to: int | None, written: str) -> bytes:
    """A compressed record: the page as an HTTP response, or only its HTTP header if it refers to an equal page."""
    payload = html.encode()
    http = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload)))
    block = http if refers_to is not None else http + payload
    address = None if url is None else re.sub(r"[\x00- \x7f]", lambda found: f"%{ord(found[0]):02X}", url)
    revisit = [("WARC-Refers-To", f"<{PAGE}{refers_to}>"), ("WARC-Profile", IDENTICAL)] if refers_to is not None else []
    header = _lines(
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{PAGE}{'' if page is None else page}>"),
        ("WARC-Date", written),
        ("WARC-Target-URI", address),
        *revisit,
        ("WARC-Payload-Digest", f"sha1:{sha1(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    )
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(VERSION + b"\r\n" + header + block + b"\r\n\r\n") + packer.flush()


def write_pages(pages: DataFrame, path: str, written: datetime) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) to files in the folder ``path``.

    Null pages count as empty. Of pages with equal payloads, the one with the
    largest id keeps it; the others refer to it. Rows that repeat this page with
    its id keep it too, and without ids all do.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("id"), "url", F.coalesce("html", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha1("text")))
    holders = pages.groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")
    found = pages.join(sent_if_small(holders, F.lit(HOLDER_BYTES)), "digest", "left")
    rows = found.select("id", "url", "text", F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
    date = written.strftime("%Y-%m-%dT%H:%M:%SZ")

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        columns = (part.column(name).to_pylist() for name in ("id", "url", "text", "refers_to"))
        return pa.RecordBatch.from_arrays([pa.array([page_record(*row, date) for row in zip(*columns, strict=True)], pa.binary())], ["record"])

    # Spark's text files put a separator after each row, and keep all other bytes as they are.
    records = map_slices(rows, work, "record binary").select(F.col("record").cast("string"))
    records.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes, start: int = 0) -> tuple[Record, int]:
    """The record at ``start`` and where it ends; ``Damaged`` if any check fails."""
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise Damaged("no version line")
    header_end = data.find(b"\r\n\r\n", version.end())
    fields = _fields(data[version.end() : header_end]) if header_end >= 0 else {}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no length")
    block_start = header_end + 4
    end = block_start + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    block = data[block_start:end]
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"][5:] != sha1(block):
        raise Damaged("wrong digest")
    return Record(fields, block), end + 4


def _member(data: bytes, start: int) -> tuple[list[Record], int]:
    """The records of the gzip member at ``start`` and where it ends; all of them must be valid."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], start
    while not unpacker.eof:
        if at >= len(data):
            raise Damaged("cut off member")
        try:
            parts.append(unpacker.decompress(data[at : at + STEP]))
        except zlib.error as error:
            raise Damaged("damaged member") from error
        at += STEP
    content, records, place = b"".join(parts), [], 0
    while place < len(content):
        record, place = parse_record(content, place)
        records.append(record)
    return records, min(at, len(data)) - len(unpacker.unused_data)


_NEXT = re.compile(re.escape(MEMBER) + b"|" + _VERSION_LINE.pattern)


def salvage(data: bytes) -> Iterator[tuple[int, int, list[Record], str | None]]:
    """``(start, end, records, problem)`` for each stretch of an archive, in order and without gaps.

    A stretch with a problem has no records: it reaches to the next valid member
    or record.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                records, end = _member(data, at)
            else:
                record, end = parse_record(data, at)
                records = [record]
        except Damaged as error:
            gap, problem = (at, str(error)) if gap is None else (gap, problem)
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, [], problem
            gap = None
        yield at, end, records, None
        at = end
    if gap is not None:
        yield gap, len(data), [], problem


_READ = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(PAGE)
    return int(number) if re.fullmatch(r"-?[0-9]+", number) else None


def page_columns(record: Record) -> tuple:
    """Type, page, address, size and digest of the whole payload, the page referred to, and the payload in this record."""
    fields, payload = record.fields, record.block
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(b"\r\n\r\n")
        stated = _fields(header).get("content-length", "")
        size = int(stated) if fields.get("warc-type") == "revisit" and stated.isdecimal() else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or sha1(payload)
    return fields.get("warc-type"), _page_number(fields.get("warc-record-id")), fields.get("warc-target-uri"), size, digest, _page_number(fields.get("warc-refers-to")), payload


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _READ, strict=True)], schema=_READ)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for batch in batches:
        for name, data in zip(batch.column("path"), batch.column("content"), strict=True):
            for start, end, records, problem in salvage(data.as_py()):
                found = [page_columns(record) for record in records] if problem is None else [(None,) * 7]
                rows += [(name.as_py(), start, end, problem, *columns) for columns in found]
                held += sum(len(columns[-1] or b"") for columns in found)
                if held > BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
    if rows:
        yield _batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records in the WARC files under ``path``, compressed by record or not at all, and the bytes that hold none.

    One row per record, with ``file``, ``start`` and ``end`` (bytes in the file,
    for a compressed record those of its member), ``record_type``, ``page_id``
    and ``refers_to`` (for pages that this module wrote), ``url``,
    ``payload_bytes`` and ``payload_digest`` (for a revisit, those of the page
    it refers to) and ``payload``. Stretches that failed the checks have a
    ``problem`` and no other columns but their place. Each file must fit into a
    task's memory.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, "file string, start long, end long, problem string, record_type string, page_id long, url string, payload_bytes long, payload_digest string, refers_to long, payload binary")
