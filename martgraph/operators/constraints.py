"""Constraint checks over data: NOT NULL, primary key and foreign key.

Parquet tables do not enforce key constraints, so the mart's declared constraints are checked by
queries that report violations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def check_not_null(df: DataFrame, required: list[str]) -> DataFrame:
    """(column_name, null_count) for each required column, zero counts included; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stack = ", ".join(f"'{c}', `{c}`" for c in required)
    return counts.selectExpr(f"stack({len(required)}, {stack}) as (column_name, null_count)")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """(key_value, row_count) for every non-NULL key value on two or more rows."""
    return (df.filter(F.col(key).isNotNull())
              .groupBy(F.col(key).cast("string").alias("key_value"))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .filter(F.col("row_count") > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str,
                      parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (an anti join); matching is exact."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return (child.filter(F.col(child_key).isNotNull())
                 .join(parents, F.col(child_key) == F.col("_parent_key"), "left_anti"))
