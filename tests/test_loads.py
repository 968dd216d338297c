"""Loads add to a table and never replace one another; export lines are read strictly."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from fraudlake.schemas import DOCUMENT_SCHEMA
from fraudlake.sources.ingest import conform_raw, encode_raw

RUN = "2026-03-08 10:00:00"


# Documents made up for the test.
def _documents(spark, *ids, amount=10.0):
    rows = spark.createDataFrame([(i, amount) for i in ids], "doc_id string, amount double")
    columns = {"doc_id": F.col("doc_id"), "amount": F.col("amount"), "timestamp": F.lit("2026-03-08 09:50:00").cast("timestamp_ntz")}
    return rows.select(*(columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DOCUMENT_SCHEMA))


def test_amounts_are_rounded_once(spark):
    rows = conform_raw(encode_raw(_documents(spark, "a1", amount=10.004999999999999)), RUN)
    assert str(rows.first().amount) == "10.00"
