"""Helpers shared by the corpus operators: text columns to and from Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from fraudlake.session import new_workspace

#: Bytes of text that a task works on at once; bounds its arrays whatever the batch size.
SLICE_BYTES = 1 << 18

#: Ids that may be sent to all tasks (8 MB of them); with more, both sides are shuffled.
BROADCAST_IDS = 1_000_000
#: Bytes of other tables that may be sent to all tasks.
BROADCAST_BYTES = 32 << 20


def by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of wide rows with the ids in the only column of ``ids``; few ids spare shuffling the rows."""
    ids = ids.distinct().checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, ids.columns[0], how).select(rows.columns)


def stored(rows: DataFrame) -> DataFrame:
    """Cut the lineage of a large table with a compressed copy in the shared folder, which is read back by column."""
    path = new_workspace(rows.sparkSession, "corpus")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sent_if_small(rows: DataFrame, size: Column) -> DataFrame:
    """A table to join with, stored; broadcast only where ``size``, the bytes of a row, adds up to little."""
    rows = stored(rows)
    return F.broadcast(rows) if (rows.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else rows


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator needs, as ``id`` and ``text``; null texts become empty."""
    return docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text each (one row at least)."""
    text = batch.column(column)
    start = size = 0
    lengths = pc.binary_length(text).to_pylist()
    for row, length in enumerate(lengths):
        if row > start and size + length > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to every slice of a table with a ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield work(part)

    return rows.mapInArrow(run, schema)
