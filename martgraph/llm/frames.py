"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martgraph.session import new_run_dir
from martgraph.sources.tables import table_path

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` has it (Spark ignores the case of names)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _write(df: DataFrame, job: str) -> str:
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then start from files that every executor sees, however often they run and
    whichever executors are lost. The shuffle files of the write are released at once.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, job))


@contextmanager
def stored_for_now(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a large result of which only the next step needs to read.

    The files are removed when the block ends, so results that depend on them must be written inside it.
    """
    path = _write(df, job)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
