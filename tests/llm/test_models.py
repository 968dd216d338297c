"""Main text, toxicity, top-k search, components and the pipeline."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fraudlake.llm.components import connected_components
from fraudlake.llm.main_text import main_texts, page_text
from fraudlake.llm import topk
from fraudlake.llm.topk import search_block, top_k
from fraudlake.llm.shingles import word_hashes
from fraudlake.llm.toxicity import LabelledTexts, _collected, _language_models, _pair_counts, fit_toxicity, toxicity


def test_page_text_is_the_article():
    page = """<html><head><title>no</title><script>if (a<b) "</p>";</script></head><nav>no</nav><div class="cookie-notice">no</div>
    <article><h1>A &amp; B</h1><p><b>one
      two.<br><p>three<form>no</form><div id=comments>no</div></article><footer>no"""
    assert page_text(page, None, {}) == "A & B\none two.\nthree"


@pytest.mark.parametrize("attributes", ['class="no-sidebar"', "class=with-ads", 'class="overflow-hidden"', 'id="a" data-state="not hidden"'])
def test_names_around_an_article_do_not_drop_it(attributes):
    rest = '<div class="related"><article>no</article></div><div hidden>no</div><div style="display: none">no</div>'
    assert page_text(f"<div {attributes}><article>the whole text</article></div>{rest}", None, {}) == "the whole text"
    assert page_text(f"<div {attributes}><p>the whole text</div><div class=ads>no</div><div aria-hidden=true>no</div>", None, {}) == "the whole text"


@pytest.mark.parametrize("comments", ["<div class=comments>{}</div>", "<article class=comment>{}</article>", "<section id=comment-list><article>{}</article></section>"])
def test_reader_comments_are_left_out_whatever_their_length(comments):
    comments = comments.format("a long answer " * 50)
    assert page_text(f"<article>the text{comments}</article>{comments}", None, {}) == "the text"
    assert page_text(f"<div><p>the text</div>{comments}", None, {}) == "the text"


@pytest.mark.parametrize("tag", ["div", "article"])
def test_an_article_on_many_pages_of_a_host_is_no_template(spark, tag):
    article = "the same article on every page " * 10
    pages = [(i, "http://host.example/x", f"<div><{tag}><p>{article}</p></{tag}><p>views {i}</p></div>") for i in range(9)]
    assert all(article.strip() in row.text for row in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())


def test_numbered_elements_are_aligned(spark):
    pages = [(i, "http://host.example/x", f'<div id="post-{i}"><div>Welcome here</div><p>text number {i}</p></div>') for i in range(9)]
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: f"text number {i}" for i in range(9)}


def test_no_pages_give_no_texts(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_constant_elements_of_a_host_are_template(spark):
    pages = [(i, "http://host.example/x", f"<div><div>Welcome here</div><p>text number {i}</p><p>more {i * 7}</p></div>") for i in range(9)]
    pages += [(20, None, None), (21, "", ""), (22, "http://other.example", "<p>alone"), (23, "http://host.example", "<" * 5000)]
    found = {row.page_id: row.text for row in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(9)] == [f"text number {i}\nmore {i * 7}" for i in range(9)]
    assert (found[20], found[21], found[22], len(found)) == ("", "", "alone", 13)


def test_toxicity_on_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 2
    scored = toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).join(labels.filter(held_out), "doc_id").toPandas()
    right = ((scored.predicted == 1) & (scored.toxic == 1)).sum()
    assert right / (scored.toxic == 1).sum() > 0.85
    assert right / scored.predicted.sum() > 0.85


def plain_differences(labelled: list[tuple[str, int]], corpus: list[str], text: str) -> list[float]:
    """Both Kneser-Ney models, word by word."""
    pairs = [Counter(), Counter()]
    for words, toxic in ((t.split(), toxic) for t, toxic in labelled):
        pairs[toxic].update(zip(["<start>", *words], words, strict=False))
    vocabulary = {word for counts in pairs for _, word in counts}
    texts = Counter(word for t in corpus for word in set(t.split()) & vocabulary)

    def discount(counts: list[int]) -> float:
        ones, twos = counts.count(1), counts.count(2)
        return ones / (ones + 2 * twos) if ones and twos else 0.75

    def probability(toxic: int, before: str, word: str) -> float:
        counts = pairs[toxic]
        follows = Counter(w for _, w in counts)
        less = discount(list(follows.values()))
        alone = (max(follows[word] - less, 0) + less * len(follows) * texts[word] / texts.total()) / len(counts)
        after = [n for (first, _), n in counts.items() if first == before]
        if not after:
            return alone
        less = discount(list(counts.values()))
        return (max(counts[before, word] - less, 0) + less * len(after) * alone) / sum(after)

    words = text.split()
    return [math.log(probability(1, *pair) / probability(0, *pair)) if pair[1] in vocabulary else 0.0 for pair in zip(["<start>", *words], words, strict=False)]


def test_language_models_equal_a_plain_version(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdefghij", weights=range(1, 11), k=draw.randint(1, 12))) for _ in range(40)]
    labelled = [(text, i % 3 == 0) for i, text in enumerate(texts[:25])]
    parts = spark.createDataFrame([(text, int(toxic), i % 4) for i, (text, toxic) in enumerate(labelled)], "text string, toxic int, part int")
    counts = _pair_counts(spark.createDataFrame([(text,) for text in texts], "text string"), _collected(parts))
    for without in (None, 0, 3):
        models = _language_models(counts, without)
        kept = [row for i, row in enumerate(labelled) if i % 4 != without]
        for text in [*texts, "a unknown b", "j j j"]:
            found, _ = models.score(*word_hashes(pa.array([text])))
            # A word after an unknown one is judged as if nothing stood before it.
            assert found == pytest.approx(plain_differences(kept, texts, text), abs=1e-4)


def test_counting_word_pairs_takes_little_memory(spark):
    draw, texts = np.random.default_rng(3), 1000
    words = draw.integers(2, 300, 1_000_000).astype(np.uint64)
    sample = LabelledTexts(words, np.arange(texts + 1) * 1000, np.arange(texts, dtype=np.int32) % 2, np.arange(texts, dtype=np.int32) % 4)
    docs = spark.createDataFrame([("",)], "text string")
    tracemalloc.start()
    counts = _pair_counts(docs, sample)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.of_class(0, None).sum() + counts.of_class(1, None).sum() == len(words)
    assert peak < 50 * len(words)


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {row.score for row in toxicity(docs, fit_toxicity(docs, labels)).collect()} == {0.5}


@pytest.mark.parametrize("block", [topk.BLOCK, 150])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 5)
    draw = np.random.default_rng(3)
    values = draw.normal(size=(700, 8)).round(1)
    values[600:] = values[:100]
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(values)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(vectors, vectors.filter("vec_id % 50 = 0")).collect()}
    whole = np.floor(256 * values.astype(np.float32).astype(np.float64)).astype(int)
    expected = {}
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        expected |= {(query, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert found == expected


def test_the_bound_leaves_most_uneven_vectors_unscored(monkeypatch):
    draw = np.random.default_rng(5)
    vectors = np.floor(256 * draw.pareto(1.5, size=(4000, 4)))
    scored, best = [], topk._best
    monkeypatch.setattr(topk, "_best", lambda ids, scores, k: scored.append(len(ids)) or best(ids, scores, k))
    ids = np.arange(4000)
    for query, found, scores in search_block(ids, vectors, ids[:20], vectors[:20], 5):
        expected = vectors @ vectors[query]
        order = [i for i in np.lexsort((ids, -expected)) if i != query][:5]
        assert (found.tolist(), scores.tolist()) == (order, expected[order].tolist())
    assert sum(scored) < 0.25 * 20 * 4000


def test_top_k_of_vectors_of_several_lengths_and_of_zeros(spark):
    rows = [(1, [1.0, 1.0]), (2, [2.0, 0.0]), (3, [1.0]), (4, [0.0, 0.0]), (5, [3.0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank, r.vec_id, r.score // 65536) for r in top_k(vectors, vectors).collect()}
    assert found == {(1, 1, 2, 2), (1, 2, 4, 0), (2, 1, 1, 2), (2, 2, 4, 0), (4, 1, 1, 0), (4, 2, 2, 0), (3, 1, 5, 3), (5, 1, 3, 3)}
    assert top_k(vectors.limit(0), vectors.limit(0)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    nodes = list(range(60))
    random.Random(4).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:], strict=False), *((100, i) for i in range(101, 140)), (5, 5), (7, None)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(60)} | {i: 100 for i in range(100, 140)}


def test_pipeline_keeps_clean_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{data}/documents.parquet")
    kept = {row.doc_id for row in corpus_pipeline.run(spark, data).select("doc_id").collect()}
    assert 0.6 * documents.count() < len(kept) < documents.count()
    docs = documents.filter("doc_id < 40")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, data).schema.names == docs.schema.names, name
