"""Corpus jobs over the tables in a folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from fraudlake.llm.alignment import aligned_tokens, with_pair_counts
from fraudlake.llm.chunk_dedup import repeated_passages
from fraudlake.llm.decontaminate import benchmark_passages
from fraudlake.llm.fill_in_middle import fill_in_middle, restored_text
from fraudlake.llm.jaccard_join import ngram_jaccard_classes
from fraudlake.llm.main_text import main_texts
from fraudlake.llm.packing import packed_sequences
from fraudlake.llm.personal_data import personal_data
from fraudlake.llm.pieces import encoded_pieces
from fraudlake.llm.secret_scan import secrets
from fraudlake.llm.topk import top_k
from fraudlake.llm.toxicity import fit_toxicity, toxicity
from fraudlake.llm.warc import read_archives, write_pages
from fraudlake.session import new_workspace, shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; jobs also need the session's shared folder for checkpoints."""
    shared_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> bytes:
    """A vocabulary file from the folder that ``TOKENIZER_DIR`` names; tasks get its content."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without what surrounds it."""
    return main_texts(read_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % of their 4-word shingles."""
    return ngram_jaccard_classes(read_table(spark, data_dir, "documents"), n=4, percent=85)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, packed into sequences of 2048."""
    return packed_sequences(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), end_of_text=50256)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random-looking strings in every document."""
    return secrets(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out for measuring it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encoded_pieces(read_table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that occur in documents, a few edits allowed."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages with others, with all but the first occurrence cut."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"), seed=7)
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how usual its overlaps are in all documents."""
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = with_pair_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its record stands in WARC archives, which are written to the shared folder and read back."""
    archives = new_workspace(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), archives, datetime.now(UTC))
    records = read_archives(spark, archives).filter("problem is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
