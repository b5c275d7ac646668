"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) that returns the documents it keeps; its result is
written as Parquet and read again as the next stage's documents. The last stage returns the pieces of the
packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martgraph.llm.contamination import drop_contaminated
from martgraph.llm.frames import read_documents, stored
from martgraph.llm.packing import pack_documents
from martgraph.llm.quality_rules import keep_good_documents
from martgraph.llm.secrets import redact_secrets
from martgraph.llm.similar_texts import keep_one_of_each
from martgraph.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the current policy of the quality rules rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the folder's ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in the texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
