"""WARC archives: round trip of pages, and what is left of damaged files."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import os
import random
from datetime import datetime

from fraudlake.llm.warc import page_record, read_archives, salvage, write_pages

DAY = "2026-03-01T00:00:00Z"
SCHEMA = "page_id long, url string, html string, digest string, holder string"


def test_pages_come_back_with_repeated_payloads_as_revisits(spark, scratch_dir):
    # Pages made up for the tests: copies, empty ones, odd addresses, and a payload that looks like records.
    fake = gzip.decompress(page_record(1, "u", "inner", None, DAY)).decode()
    pages = [(1, "http://a.example/1", "same"), (5, "http://a.example/5", "same"), (3, None, "same"), (2, "a b\r\nc", fake), (4, "http://é.example", None), (6, "", ""), (7, "x", "é🎉\r\n\r\n" * 9000), (None, "n", "same"), (None, "n", "alone"), (8, "r", "twice"), (8, "r", "twice")]
    path = os.path.join(scratch_dir, "archives")
    write_pages(spark.createDataFrame([(*page, "x", "y") for page in pages], SCHEMA).repartition(3), path, datetime(2026, 3, 1))
    rows = read_archives(spark, path).collect()
    assert len(rows) == len(pages) and all(row.problem is None for row in rows)
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page is None else page)
    expected = []
    for page, _, html in pages:
        data, holder = (html or "").encode(), largest[html or ""]
        kept = holder in (page, -1)
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if kept else "revisit", None if kept else holder, data if kept else b""))
    found = [(row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to, bytes(row.payload)) for row in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {row.url for row in rows} >= {None, "a%20b%0D%0Ac", "http://é.example"}
    # Any gzip reader takes the files.
    whole = b"".join(gzip.decompress(open(name, "rb").read()) for name in glob.glob(f"{path}/part-*"))
    assert whole.count(b"WARC-Profile") == 4


def test_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archives")
    write_pages(spark.createDataFrame([], SCHEMA), path, datetime(2026, 3, 1))
    assert read_archives(spark, path).collect() == []


def test_reader_goes_on_after_damage():
    # Bytes are damaged here on purpose.
    draw = random.Random(3)
    for packed in (True, False):
        records = [page_record(i, f"http://a.example/{i}", "".join(draw.choices("abcdefgh \n", k=400)), None, DAY) for i in range(30)]
        records = records if packed else [gzip.decompress(record) for record in records]
        starts = [sum(map(len, records[:i])) for i in range(31)]
        for _ in range(40):
            broken = sorted(draw.sample(range(30), 3))
            data = bytearray(b"".join(records))
            for i in broken:
                # Past the version line or the member's head, within the compressed data or the block.
                at = draw.randrange(starts[i + 1] - 300, starts[i + 1] - 8)
                data[at] ^= 0xFF
            found = list(salvage(bytes(data)))
            assert [start for start, *_ in found] == [0, *(end for _, end, *_ in found[:-1])] and found[-1][1] == len(data)
            ids = [record.fields["warc-record-id"] for _, _, records_, _ in found for record in records_]
            assert ids == [f"<urn:page:{i}>" for i in range(30) if i not in broken]
            lost = [place for start, end, _, problem in found if problem for place in range(start, end)]
            assert lost == [place for i in broken for place in range(starts[i], starts[i + 1])]


def test_cut_off_files_and_foreign_bytes():
    record = page_record(1, None, "text", None, DAY)
    plain = gzip.decompress(record)
    for data, problems in ((record[:-5], 1), (b"junk" + record, 1), (record + b"junk", 1), (plain[:-2], 1), (b"", 0), (b"junk" + plain + record, 1)):
        found = list(salvage(data))
        assert sum(problem is not None for *_, problem in found) == problems
        assert sum(len(records) for *_, records, _ in found) == data.count(record) + data.count(plain)
