"""Tables that are replaced date by date and change together.

Each load writes the changed dates of a table into a new folder and leaves the
old files alone. A small index names the folder that holds each date of each
table. It is written last and whole, so all tables move to their new state in
one step; a load that stops before that leaves the old state, and running it
again starts from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fraudlake.sources.store import TableStore

INDEX = "parts"
INDEX_SCHEMA = "name string, date date, load string"
DATE = "transaction_date"


class DatedTables:
    """One consistent state of several tables, and the next state being prepared.

    Tables named in ``schemas`` that have no rows yet read as empty. A table
    without a ``transaction_date`` column is replaced whole; in the others that
    column is never null.
    """

    def __init__(self, store: TableStore, schemas: dict[str, T.StructType]):
        self.store = store
        self.schemas = schemas
        self.load = f"load=r{uuid.uuid4().hex}"
        rows = store.read(INDEX).collect() if store.exists(INDEX) else []
        self.places = {(r["name"], r["date"]): r["load"] for r in rows}

    def read(self, name: str) -> DataFrame:
        """The table as this state has it, with what was already put into it."""
        root, schema = f"{self.store.root}/{name}", self.schemas[name]
        paths = [f"{root}/{load}" + (f"/{DATE}={date}" if date else "")
                 for (table, date), load in self.places.items() if table == name]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        reader = self.store.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def put(self, rows: DataFrame, name: str, dates: list | None = None) -> None:
        """Write ``rows`` as the new content of ``dates`` (all dates if None); dates without rows go."""
        schema, path = self.schemas[name], f"{self.store.root}/{name}/{self.load}"
        dated = DATE in schema.fieldNames()
        rows = rows.select(*schema.fieldNames())
        # Rows of a date go to few tasks, so that not every task writes a file for every date.
        (rows.hint("rebalance", DATE).write.partitionBy(DATE) if dated else rows.write).parquet(path)
        replaced = None if dates is None else set(dates)
        self.places = {(table, date): load for (table, date), load in self.places.items()
                       if table != name or (replaced is not None and date not in replaced)}
        written = [None]
        if dated:
            stored = self.store.spark.read.schema(schema).parquet(path)
            written = [r[DATE] for r in stored.select(DATE).distinct().collect()]
        self.places |= {(name, date): self.load for date in written}

    def publish(self) -> None:
        """Make everything that was put current, in one step."""
        rows = [(name, date, load) for (name, date), load in self.places.items()]
        self.store.write(self.store.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1), INDEX)
