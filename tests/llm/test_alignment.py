"""Tokens of two vocabularies over one another, against a loop over all pairs."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import sentencepiece
from tokenizers import Tokenizer

from fraudlake.llm.alignment import aligned_tokens, byte_level, sentence_pieces, with_pair_counts

FILES = [Path(os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, row string, a string, pairs string"
# Odd texts, made up for the tests.
TEXTS = [None, "", " ", "  two  spaces ", "tab\t \n \nline ", "one", "has ▁ inside", "<|endoftext|> <s> </s>", "é 日本 🎉\x00 \xa0x", "ab " * 3000, "x" * 20_000, "don't 1234567 stop!!", "don't 1234567 stop!!"]


def expected(texts: list[str | None]) -> list[tuple]:
    """The same by comparing each token with all tokens of the other side."""
    tokenizer, pieces = Tokenizer.from_str(FILES[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=FILES[1])
    tokenizer.encode_special_tokens = True
    values = [side.values for side in (byte_level(FILES[0]), sentence_pieces(FILES[1]))]
    rows, holders = [], Counter()
    for text in texts:
        spans = []
        for ids, value in zip((tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], []), values, strict=True):
            at, found = 0, []
            for i in ids:
                found.append((i, at, at + len(value[i])))
                at += len(value[i])
            spans.append(found if b"".join(value[i] for i in ids) == f" {text}".encode() else None)
        if None in spans or not text:
            spans = [[], []]
        ends = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, first, last in side if start <= first and last <= end) for side in spans))
            start = end
        links = Counter()
        for a, start_a, end_a in spans[0]:
            links.update((a, b) for b, start_b, end_b in spans[1] if start_a < end_b and start_b < end_a)
        holders.update(links.keys())
        rows.append((len(spans[0]), len(spans[1]), len(groups), ";".join(groups), links))
    most = defaultdict(int)
    for (a, _), count in holders.items():
        most[a] = max(most[a], count)
    return [(*row[:3], row[4].total(), row[3], sum(n for key, n in row[4].items() if holders[key] == most[key[0]]), sum(n * holders[key] for key, n in row[4].items())) for row in rows]


def test_alignment_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = "the theory of un related tokens isn't  here\n über straße 42 x1 !? ...".split(" ")
    texts = TEXTS[:9] + TEXTS[11:] + [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts)], SCHEMA).repartition(5)
    found = {row.doc_id: row for row in with_pair_counts(aligned_tokens(docs, *FILES)).collect()}
    for key, row in enumerate(expected(texts)):
        assert tuple(found[key][name] for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) == row, texts[key]
    assert len(found) == len(texts)


def test_long_texts_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(key, text, "", "", "") for text in TEXTS for key in (None, 7)], SCHEMA)
    rows = with_pair_counts(aligned_tokens(docs, *FILES)).collect()
    assert len(rows) == 2 * len(TEXTS)
    by_group = Counter(row.groups for row in rows)
    assert by_group[""] == 6 and set(by_group.values()) == {2, 4, 6}
    assert with_pair_counts(aligned_tokens(docs.limit(0), *FILES)).collect() == []
