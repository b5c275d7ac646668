"""Version handling for feeds that deliver several versions of a key over time.

``latest_by_key`` keeps, per key, the row with the greatest ``updated_at``. It is written as
``row_number() = 1`` over a key window so that Spark inserts a partial group limit before the
shuffle: superseded versions are dropped map-side and only one row per key and input partition
crosses the network.

``one_per_key`` shuffles first, as almost every row has a key of its own: looking for repeats in each
input file would hold nearly the whole file in memory and find few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_by_key(df: DataFrame, keys: str | list[str], order_col: str = "updated_at",
                  newest: bool = True) -> DataFrame:
    """One row per key: the version with the greatest (or, if ``newest`` is False, the smallest)
    ``order_col``. Rows that tie are promised to be identical copies, so any of them is correct."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = F.col(order_col).desc() if newest else F.col(order_col).asc()
    window = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_version_rank", F.row_number().over(window))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key for feeds whose rows with the same key are promised identical copies.

    With identical copies, ``distinct()`` over the projected columns keeps exactly one row per key;
    it runs as a hash aggregation without value buffers, where ``dropDuplicates(key)`` would need a
    sort-based ``first()`` per column. ``key`` must be among the columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the frame")
    return df.repartition(*df.columns).distinct()


def with_next_version(df: DataFrame, key: str, order_col: str = "updated_at",
                      next_name: str = "valid_to") -> DataFrame:
    """Adds the ``order_col`` of the next version of the same key (NULL for the last)."""
    window = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    return df.withColumn(next_name, F.lead(F.col(order_col)).over(window))


def as_of_version(facts: DataFrame, versions: DataFrame, key: str, fact_time: Column,
                  version_time: str = "updated_at", fallback: str = "earliest") -> DataFrame:
    """Point-in-time lookup: for each fact row, the version of ``key`` valid at ``fact_time``.

    Picks the version with the greatest ``version_time`` not after ``fact_time``; when none
    qualifies, the earliest version (``fallback='earliest'``). Written as an equi-join on the key
    followed by a per-fact window, so it distributes by key like any join. ``facts`` must carry a
    unique ``_fact_id`` column; version columns are returned prefixed with ``v_``.
    """
    v = versions.select([F.col(c).alias(f"v_{c}") for c in versions.columns])
    joined = facts.withColumn("_fact_time", fact_time).join(
        v, facts[key] == v[f"v_{key}"], "inner")
    qualifies = F.col(f"v_{version_time}") <= F.col("_fact_time")
    window = Window.partitionBy("_fact_id").orderBy(
        F.when(qualifies, 0).otherwise(1),
        F.when(qualifies, -F.unix_micros(F.col(f"v_{version_time}")))
         .otherwise(F.unix_micros(F.col(f"v_{version_time}"))))
    return (joined.withColumn("_pick", F.row_number().over(window))
                  .filter("_pick = 1").drop("_pick", "_fact_time"))
