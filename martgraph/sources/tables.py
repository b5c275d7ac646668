"""Readers for the raw feeds: one Parquet table per feed, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martgraph.sources.schemas import FEED_COLUMNS, feed_schema


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema; unknown tables are read with their stored schema."""
    path = table_path(base_dir, name)
    if name in FEED_COLUMNS:
        return spark.read.schema(feed_schema(name)).parquet(path)
    return spark.read.parquet(path)


class Feeds:
    """All feeds under one folder, read lazily by name: ``Feeds(spark, d).customer_orders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_feed(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.base_dir, name)
