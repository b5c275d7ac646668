"""Streaming sources: a feed read as a stream of Parquet files with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martgraph.sources.schemas import feed_schema


def feed_path(folder: str, feed: str) -> str:
    """Path of one feed among the tables of ``folder``, stored as a file or as a folder of files.

    A stream source takes a single file only as a pattern, hence the bracketed last letter.
    """
    return f"{folder.rstrip('/')}/{feed}.parque[t]"


def feed_stream(spark: SparkSession, folder: str, feed: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``feed`` in ``folder``.

    ``file_glob`` restricts the stream to files of matching names; for a folder that holds other
    tables too, pass ``feed_path`` as the folder. New files are picked up as they arrive, and
    ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(feed_schema(feed))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
