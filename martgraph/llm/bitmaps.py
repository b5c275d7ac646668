"""Filters of fixed size over any number of keys, for picking rows before a join.

A filter never misses a key. The more keys it holds, the more other rows it lets pass, so whatever reads
its choice must not rely on it alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the long column ``key``; 4 MB, whatever the number of rows."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    words = (keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"]
    return out


def passes_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter."""
    at = keys & (FILTER_BITS - 1)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1
