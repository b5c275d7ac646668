"""An upsert store: keeps the latest version of every key from batches of versioned rows.

The store appends, per batch, only the rows that are newer than every stored version of their key
(an anti join on the key with ``stored.updated_at >= new.updated_at``), and records the batch's
greatest ``updated_at`` in a progress table. Reading takes the latest stored version per key. So a
repeated or replayed batch appends nothing, batch order and split do not change the result, and a
job that stops between batches resumes from the recorded progress.

Rows lie in buckets by a hash of their key, and a merge reads only the buckets that its batch has keys for.
``compact`` writes a new generation without superseded versions and, for a grown table, in more buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martgraph.operators.storage import read_or_empty
from martgraph.operators.versions import latest_by_key


BUCKETS = 16


class UpsertStore:
    """Latest-version table at ``root`` for rows keyed by ``key`` and ordered by ``order_col``."""

    _PROGRESS = T.StructType([T.StructField("batch", T.StringType()),
                              T.StructField("max_updated_at", T.TimestampType()),
                              T.StructField("applied_at", T.TimestampType())])
    _GENERATIONS = T.StructType([T.StructField("generation", T.IntegerType()),
                                 T.StructField("buckets", T.IntegerType())])

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str | list[str],
                 order_col: str = "updated_at", keep: str = "latest"):
        if keep not in ("latest", "earliest"):
            raise ValueError("keep must be 'latest' or 'earliest'")
        self.keep = keep
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order_col = order_col

        self._current: tuple[int, int] | None = None

    def _generation(self) -> tuple[int, int]:
        """Number and bucket count of the generation in use, read from its log once: a store has a single writer."""
        if self._current is None:
            log = read_or_empty(self.spark, f"{self.root}/_generations", self._GENERATIONS)
            latest = log.agg(F.max(F.struct("generation", "buckets"))).first()[0]
            self._current = (0, BUCKETS) if latest is None else tuple(latest)
        return self._current

    def _path(self, generation: int) -> str:
        return f"{self.root}/data/generation={generation}"

    def _write(self, rows: DataFrame, generation: int, buckets: int) -> None:
        """Append rows to their buckets; large buckets are written by several tasks, small ones share a task."""
        keys = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        (rows.select(*self.schema.names, keys.alias("_bucket")).hint("rebalance", "_bucket")
             .write.mode("append").partitionBy("_bucket").parquet(self._path(generation)))

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self._path(self._generation()[0]),
                             T.StructType([*self.schema, T.StructField("_bucket", T.IntegerType())]))

    def history(self) -> DataFrame:
        """Every version accepted by the store since it was last compacted."""
        return self._stored().select(*self.schema.names)

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the current table without superseded versions, in ``buckets`` buckets (as many as now if None).

        The new generation counts once it is recorded, so a job that dies before changes nothing. Files of the
        old one stay for readers that still use them.
        """
        generation, now = self._generation()
        target = generation + 1
        while read_or_empty(self.spark, self._path(target), self.schema).inputFiles():
            target += 1  # left by a job that died
        self._write(self.read(), target, buckets or now)
        (self.spark.createDataFrame([(target, buckets or now)], self._GENERATIONS).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_generations"))
        self._current = (target, buckets or now)

    def read(self) -> DataFrame:
        """The current table: one row per key, its latest (or earliest) accepted version."""
        return latest_by_key(self.history(), self.keys, self.order_col,
                             newest=self.keep == "latest")

    def progress(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_progress", self._PROGRESS)

    def applied_batches(self) -> set[str]:
        return {r[0] for r in self.progress().select("batch").distinct().collect()}

    def last_applied(self):
        """Greatest ``updated_at`` applied so far (None before the first batch)."""
        return self.progress().agg(F.max("max_updated_at")).first()[0]

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Apply one batch: insert new keys, replace older versions, ignore anything not newer
        (with ``keep='earliest'``: ignore anything not older)."""
        rows = batch.select(*self.schema.names)
        newest = latest_by_key(rows, self.keys, self.order_col, newest=self.keep == "latest")
        generation, buckets = self._generation()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        stored = self._stored().filter(F.col("_bucket").isin(touched)).select(*[F.col(k).alias(f"_s_{k}") for k in self.keys],
                                       F.col(self.order_col).alias("_s_ts"))
        cond = None
        for k in self.keys:
            c = newest[k] == stored[f"_s_{k}"]
            cond = c if cond is None else cond & c
        if self.keep == "latest":
            cond = cond & (stored["_s_ts"] >= newest[self.order_col])
        else:
            cond = cond & (stored["_s_ts"] <= newest[self.order_col])
        fresh = newest.join(stored, cond, "left_anti")
        self._write(fresh, generation, buckets)
        top = batch.agg(F.max(self.order_col)).first()[0]
        record = [(batch_id or (top.isoformat() if top else "empty"), top,
                   dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        (self.spark.createDataFrame(record, self._PROGRESS).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_progress"))
