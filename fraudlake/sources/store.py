"""Versioned Parquet tables in a shared folder.

A table ``name`` under ``root`` is a folder of versions,
``root/name/v=<sequence>``; every whole-table write creates the next version
and readers take the newest complete one (a version is complete once Spark's
``_SUCCESS`` marker is present).  Writing a new version never touches the one
being read, so a job can read a table and replace it in the same plan, and a
job stopped part way leaves the previous version readable.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"
_SCHEMA_FILE = "_schema.json"
#: Tables are written and read whole, so their size on disk counts for more than the time to pack them.
COMPRESSION = "zstd"


class TableStore:
    """Parquet tables with whole-table versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict = {}

    # -- file-system helpers (driver-side metadata calls only) -----------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf), jpath

    def _versions(self, name: str) -> list[int]:
        fs, jpath = self._fs(f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            base = status.getPath().getName()
            if status.isDirectory() and base.startswith("v="):
                marker = self._fs(f"{status.getPath().toString()}/{_SUCCESS}")
                if marker[0].exists(marker[1]):
                    found.append(int(base[2:]))
        return sorted(found)

    def _all_versions(self, name: str) -> list[int]:
        fs, jpath = self._fs(f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        return sorted(
            int(s.getPath().getName()[2:])
            for s in fs.listStatus(jpath)
            if s.isDirectory() and s.getPath().getName().startswith("v=")
        )

    def _store_schema(self, name: str, schema: T.StructType) -> None:
        fs, jpath = self._fs(f"{self.root}/{name}/{_SCHEMA_FILE}")
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(schema.json().encode("utf-8")))
        finally:
            out.close()

    def _stored_schema(self, name: str) -> T.StructType | None:
        fs, jpath = self._fs(f"{self.root}/{name}/{_SCHEMA_FILE}")
        if not fs.exists(jpath):
            return None
        stream = fs.open(jpath)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        schema = T.StructType.fromJson(json.loads(text))
        self._schemas[name] = schema
        return schema

    # -- public API ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v={versions[-1]:08d}" if versions else None

    def read(self, name: str, schema=None) -> DataFrame:
        """The newest version; ``schema`` (or the schema last written) keeps
        column order and lets an empty table be read."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        schema = schema or self._schemas.get(name) or self._stored_schema(name)
        if schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table whole with ``df``; returns the new version, read back."""
        taken = self._all_versions(name)
        version = (taken[-1] + 1) if taken else 1
        path = f"{self.root}/{name}/v={version:08d}"
        if partition_by:
            # Shuffle rows of one partition value together; adaptive execution
            # splits large values and merges small ones into files of the
            # advisory size, instead of every task writing every date.
            df_out = df.hint("rebalance", *partition_by)
            df_out.write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
        else:
            df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._schemas[name] = df.schema
        self._store_schema(name, df.schema)
        return self.read(name)


class AppendOnlyTable:
    """An append-only Parquet table: seed datasets plus committed batch folders.

    The seed paths (for example an existing raw table) are read, never
    rewritten; each append writes one folder ``root/batch=<id>``.  A batch
    counts once Spark's ``_SUCCESS`` marker is present, so a write cut short by
    a failure is invisible and its batch can simply be written again.
    Writing a batch id that already exists replaces that batch, which makes a
    replayed streaming micro-batch idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, schema, seed_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed_paths = tuple(seed_paths)

    def _fs(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def batch_ids(self) -> list[str]:
        fs, jpath = self._fs(self.root)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                mfs, marker = self._fs(f"{status.getPath().toString()}/{_SUCCESS}")
                if mfs.exists(marker):
                    found.append(name[len("batch="):])
        return sorted(found)

    def batch_path(self, batch_id: str) -> str:
        return f"{self.root}/batch={batch_id}"

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        paths = list(self.seed_paths) + [
            self.batch_path(b) for b in self.batch_ids() if b != exclude_batch
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def read_appended(self) -> DataFrame:
        """Only the rows appended in batches, without the seed datasets."""
        paths = [self.batch_path(b) for b in self.batch_ids()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def read_batch(self, batch_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.batch_path(batch_id)).select(
            *self.schema.fieldNames())

    def append(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` (replacing it if present); returns it read back."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.batch_path(batch_id), compression=COMPRESSION)
        return self.read_batch(batch_id)
