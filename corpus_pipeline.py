"""The corpus pipeline: from raw documents to token ids, in stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from fraudlake.llm.decontaminate import benchmark_passages
from fraudlake.llm.jaccard_join import ngram_jaccard_classes
from fraudlake.llm.jobs import read_table, vocabulary_file
from fraudlake.llm.pieces import encoded_pieces
from fraudlake.llm.secret_scan import redacted
from fraudlake.llm.texts import by_ids
from fraudlake.llm.toxicity import fit_toxicity, toxicity
from fraudlake.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model learnt from all labels holds for toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return by_ids(docs, toxicity(docs, model).filter("predicted = 1").select("doc_id"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its 5-word shingles."""
    shared_dir(spark)
    copies = ngram_jaccard_classes(docs, n=5, percent=80).filter("component_id <> doc_id").select("doc_id")
    return by_ids(docs, copies, "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    leaks = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return by_ids(docs, leaks, "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of passwords, keys and random-looking strings."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return encoded_pieces(docs, vocabulary_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table in a new folder under the shared one."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
