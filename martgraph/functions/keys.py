"""Identifiers and reproducible random draws.

A keyed draw hashes ``'<seed>:<draw name>:<row key>'`` with MD5 and reads the first 8 hex digits as
an integer divided by 2**32, giving a uniform value in [0, 1). Unlike ``rand(seed)`` it depends only
on the row, never on partitioning, so a generated table is the same on every run and cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TWO_POW_32 = 4294967296.0


def padded_id(prefix: str, number: Column | str) -> Column:
    """``prefix`` followed by the number zero-padded to at least three digits (P001, P1000)."""
    n = F.col(number) if isinstance(number, str) else number
    return F.format_string(f"{prefix}%03d", n.cast("long"))


def keyed_uniform(seed: int | str, draw: str, key: Column | str) -> Column:
    """Uniform draw in [0, 1) determined by (seed, draw name, row key)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(draw), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def keyed_int(seed: int | str, draw: str, key: Column | str, low: int, high: int) -> Column:
    """Uniform whole number in [low, high] determined by (seed, draw name, row key)."""
    span = high - low + 1
    return (F.lit(low) + F.floor(keyed_uniform(seed, draw, key) * span)).cast("int")


def keyed_position(seed: int | str, draw: str, key: Column | str, count: int) -> Column:
    """Uniform position in [0, count) determined by (seed, draw name, row key), for counts up to 2**50.

    Reads 13 hex digits of the hash, so that every position of a table of 10**11 rows can come up.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(draw), k.cast("string")))
    share = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))
    return F.floor(share * F.lit(float(count))).cast("long")
