"""Incremental, restartable loading of the order-line feed.

The feed is cut into increments of ascending ``updated_at``. Each increment appends only lines not
yet stored (an anti join on ``order_line_id``) and then records itself in a progress table, so a
job stopped after any increment resumes at the first unrecorded one, and an increment that is
retried -- because the job died after writing but before recording it -- adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martgraph.operators.storage import read_or_empty
from martgraph.sources.schemas import feed_schema

_PROGRESS = T.StructType([T.StructField("increment", T.IntegerType()),
                          T.StructField("upper_bound", T.TimestampType()),
                          T.StructField("completed_at", T.TimestampType())])


class IncrementalLineLoad:
    """Stored order lines at ``root`` with a progress table of completed increments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = feed_schema("order_lines")

    def table(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/order_lines", self.schema)

    def completed(self) -> set[int]:
        progress = read_or_empty(self.spark, f"{self.root}/_progress", _PROGRESS)
        return {r[0] for r in progress.select("increment").collect()}

    def apply(self, increment: int, rows: DataFrame, upper_bound) -> None:
        """Append the increment's unseen lines, then record the increment as completed."""
        stored = self.table().select(F.col("order_line_id").alias("_stored"))
        fresh = (rows.select(*self.schema.names).distinct()
                     .join(stored, F.col("order_line_id") == F.col("_stored"), "left_anti"))
        fresh.write.mode("append").parquet(f"{self.root}/order_lines")
        record = [(increment, upper_bound, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        (self.spark.createDataFrame(record, _PROGRESS).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_progress"))

    def loaded_up_to(self) -> dt.datetime | None:
        """The greatest ``updated_at`` that a completed increment covers."""
        progress = read_or_empty(self.spark, f"{self.root}/_progress", _PROGRESS)
        return progress.agg(F.max("upper_bound")).first()[0]

    def run(self, feed: DataFrame, bounds: list, stop_after: int | None = None) -> None:
        """Process the part of the feed after the last completed increment, cut at ``bounds``.

        The bounds may differ from those of earlier runs, as they do once the feed has grown. Lines can reach the
        feed long after they were written, so each run's first increment also takes older lines not yet stored.
        ``stop_after`` ends the run after that many increments.
        """
        lower = self.loaded_up_to()
        number = max(self.completed(), default=-1) + 1
        ahead = [upper for upper in bounds if lower is None or upper > lower]
        if bounds and not ahead:
            ahead = [lower]
        lower = None
        for i, upper in enumerate(ahead[:stop_after]):
            rows = feed.filter(F.col("updated_at") <= F.lit(upper))
            if lower is not None:
                rows = rows.filter(F.col("updated_at") > F.lit(lower))
            self.apply(number + i, rows, upper)
            lower = upper


def increment_bounds(feed: DataFrame, increments: int) -> list:
    """Upper bounds splitting the feed's ``updated_at`` range into equal-width increments."""
    lo, hi = feed.agg(F.min("updated_at"), F.max("updated_at")).first()
    if lo is None:
        return []
    return [lo + (hi - lo) * (i + 1) / increments for i in range(increments - 1)] + [hi]
