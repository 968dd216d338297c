"""Rows with a key of their own are told from rows that share it."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlake.operators.repeats import split_repeated


def test_rows_with_a_key_of_their_own_are_told_from_repeated_ones(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") >= 100, F.col("id").cast("string")).otherwise((F.col("id") % 50).cast("string")).alias("key"))
    rows = rows.unionAll(spark.createDataFrame([(1000, None), (1001, None), (1002, "x"), (1003, "stored")], rows.schema))
    single, several = split_repeated(rows, F.col("key"), spark.createDataFrame([("stored",), ("other",)], "key string"))
    alone, shared = ({r["id"] for r in part.collect()} for part in (single, several))
    assert not alone & shared and alone | shared == set(range(1004))
    assert {*range(100), 1000, 1001, 1003} <= shared
    assert len(shared) < 110
