"""Scans of the input tables with declared schemas.

Each input is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
the declared schema prunes columns at the scan and keeps types stable; filters
written on bare columns are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.schemas import DOCUMENT_SCHEMA, LINES_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA

SCHEMAS = {
    "txn_documents": DOCUMENT_SCHEMA,
    "txn_raw": RAW_SCHEMA,
    "txn_requests": REQUEST_SCHEMA,
    "doc_lines": LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_raw")


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a nested document collection with the declared document schema.

    ``fmt`` is any file format Spark reads with a schema (parquet, json, orc).
    """
    return spark.read.schema(DOCUMENT_SCHEMA).format(fmt).load(path)
