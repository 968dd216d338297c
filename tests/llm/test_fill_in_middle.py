"""Fill-in-the-middle examples: cuts, forms and exact restoration."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlake.llm.fill_in_middle import Marks, SkipList, fill_in_middle, line_widths, restored_text

SCHEMA = "doc_id long, text string, id string, output string"
# Odd texts, made up for the tests.
TEXTS = [None, "", "\n", "\n\n\n", "one", "one\n", "a\nb", "é\n日本\n🎉\x00\r\nend", "has <S> inside\nb\nc", "<\n<P\n<M", "x\n" * 50_000, "y" * 100_000]


def expected(key: int, text: str, seed: int, rate: int, spm: int) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_skip_list_finds_every_unit():
    draw = random.Random(1)
    for length in (0, 1, 7, 8, 9, 64, 65, 1000):
        widths = np.array([draw.randrange(1, 50) for _ in range(length)], np.int64)
        ends = [0, *np.cumsum(widths).tolist()]
        assert [SkipList(widths).start(rank) for rank in range(length + 1)] == ends


def test_lines_keep_all_code_points():
    assert line_widths("é\n\n🎉x").tolist() == [2, 1, 2]
    assert line_widths("a\n").tolist() == [2]
    assert line_widths("").tolist() == []


@pytest.mark.parametrize(("rate", "spm"), [(100, 50), (60, 0), (0, 50)])
def test_examples_equal_a_plain_version(spark, rate, spm):
    texts = TEXTS + [f"line {i}\n" * (i % 9) + "end" for i in range(60)]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)
    examples = fill_in_middle(docs, seed=3, rate=rate, spm=spm)
    rows = {row[0]: row for row in examples.withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()}
    for key, text in enumerate(texts):
        assert tuple(rows[key])[1:6] == expected(key, text or "", 3, rate, spm)
        assert rows[key].back == (text or "")
    assert len(rows) == len(texts)


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "", ""), (1, "a\nb\nc", "", ""), (None, "a\nb", "", "")], SCHEMA)
    rows = sorted(map(str, fill_in_middle(docs).collect()))
    assert len(rows) == 3 and len(set(rows)) == 2
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_marks_of_other_models(spark):
    marks = Marks("<|prefix|>", "<|suffix|>", "<|middle|>")
    docs = spark.createDataFrame([(i, "a\nb<P>\nc\n", "", "") for i in range(20)], SCHEMA)
    rows = fill_in_middle(docs, marks=marks).withColumn("back", restored_text(F.col("output"), F.col("form"), marks)).collect()
    assert {row.back for row in rows} == {"a\nb<P>\nc\n"} and {row.form for row in rows} == {"psm", "spm"}
    with pytest.raises(ValueError, match="begin within"):
        fill_in_middle(docs, marks=Marks("<<a", "b", "c"))
