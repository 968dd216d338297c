"""Tell rows whose key occurs once from rows that share their key.

Only the latter need be brought together to choose among them, so a table with
few repeats is deduplicated without shuffling all of its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the table that marks repeated keys; its size is the same for any input (16 MB of rows).
WORDS = 1 << 20


def split_repeated(rows: DataFrame, key: Column, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` occurs once, all other rows); NULL counts as a key.

    ``others`` holds further keys in its only column. Keys are compared by hash:
    a few rows with a key of their own may be among the others, never the
    reverse. ``rows`` is read again for each part, so it must give the same rows each time.
    """
    keys = rows.select(F.xxhash64(key).alias("hash"))
    if others is not None:
        keys = keys.unionAll(others.select(F.xxhash64(others.columns[0])))
    repeated = keys.groupBy("hash").count().filter("count > 1")
    word = lambda value: F.pmod(value, F.lit(WORDS))
    bit = lambda value: F.pmod(F.shiftrightunsigned(value, 32), F.lit(64)).cast("int")
    marks = repeated.select(word(F.col("hash")).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("hash"))).alias("_bits"))
    marks = marks.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    marked = rows.join(F.broadcast(marks), word(F.xxhash64(key)) == F.col("_word"), "left")
    shared = F.coalesce(F.getbit("_bits", bit(F.xxhash64(key))) == 1, F.lit(False))
    return marked.filter(~shared).select(*rows.columns), marked.filter(shared).select(*rows.columns)
