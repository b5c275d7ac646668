"""Stored Parquet tables that are appended to, upserted into and replaced by snapshot.

Plain Parquet cannot update or delete rows in place. Inserts are therefore appends of only the
rows that are not yet stored (an anti join, which makes a rerun add nothing), and deletes or resets
write a new snapshot folder and record it in a small log table; readers follow the log to the
latest snapshot. Nothing is ever overwritten or removed, so a reader or a failed writer never sees
a half-replaced table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import AnalysisException


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty table if none exists."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now rather than at the first action
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition comparing ``keys`` with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def rows_not_stored(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct incoming rows whose identity ``keys`` are not yet stored."""
    new = incoming.distinct()
    return new.join(stored, null_safe_match(new, stored, keys), "left_anti")


class SnapshotTables:
    """A set of named tables stored together under one folder, replaced by snapshot.

    ``<root>/_log`` holds one row per committed snapshot; ``<root>/snapshot=<n>/<table>`` holds the
    tables of snapshot n. Inserts append to the current snapshot; ``replace`` commits a new one.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self._snapshot: int | None = None

    _LOG_SCHEMA = T.StructType([T.StructField("snapshot", T.IntegerType()),
                                T.StructField("committed_at", T.TimestampType())])

    def current_snapshot(self) -> int:
        """Latest committed snapshot (0 when none). Read from the log once, then tracked by this
        object's own commits: a store has a single writer."""
        if self._snapshot is None:
            log = read_or_empty(self.spark, f"{self.root}/_log", self._LOG_SCHEMA)
            latest = log.agg(F.max("snapshot")).first()[0]
            self._snapshot = int(latest) if latest is not None else 0
        return self._snapshot

    def _commit(self, snapshot: int) -> None:
        row = [(snapshot, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        (self.spark.createDataFrame(row, self._LOG_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_log"))
        self._snapshot = snapshot

    def path(self, table: str, snapshot: int | None = None) -> str:
        n = self.current_snapshot() if snapshot is None else snapshot
        return f"{self.root}/snapshot={n}/{table}"

    def read(self, table: str) -> DataFrame:
        n = self.current_snapshot()
        if n == 0:
            return self.spark.createDataFrame([], self.schemas[table])
        return read_or_empty(self.spark, self.path(table, n), self.schemas[table])

    def insert_missing(self, table: str, incoming: DataFrame, keys: list[str]) -> None:
        """Append the rows whose keys are not stored yet (insert if absent)."""
        if self.current_snapshot() == 0:
            self._commit(1)
        stored = self.read(table)
        new = rows_not_stored(incoming.select(*self.schemas[table].names), stored, keys)
        new.write.mode("append").parquet(self.path(table))

    def replace(self, tables: dict[str, DataFrame]) -> int:
        """Write every table as a new snapshot and commit it; returns the snapshot number."""
        n = self.current_snapshot() + 1
        for name, schema in self.schemas.items():
            df = tables.get(name)
            if df is None:
                df = self.spark.createDataFrame([], schema)
            df.select(*schema.names).write.mode("errorifexists").parquet(self.path(name, n))
        self._commit(n)
        return n
