"""Column expressions that normalise free text delivered with case, spacing and variant noise."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F


def collapse_spaces(col: Column | str) -> Column:
    """Trim and collapse every run of inner white space to a single space."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def fold(col: Column | str) -> Column:
    """Trimmed, inner white space collapsed, lower case: the form used to compare labels."""
    return F.lower(collapse_spaces(col))


def squash(col: Column | str) -> Column:
    """White space and hyphens removed, lower case: 'Mid Market' and 'mid-market' compare equal."""
    return F.lower(F.regexp_replace(_c(col), r"[\s\-]+", ""))


def canonical_label(col: Column | str, labels: list[str], fallback: Column | None = None) -> Column:
    """Map a label compared trimmed and case-insensitively to its canonical spelling.

    Values matching none of ``labels`` become ``fallback`` (the stored value by default); NULL
    stays NULL.
    """
    source = _c(col)
    folded = fold(source)
    expr = None
    for label in labels:
        test = folded == F.lit(" ".join(label.split()).lower())
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(source if fallback is None else fallback)


def _nfkc_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def nfkc(col: Column | str) -> Column:
    """Unicode NFKC normalisation, an Arrow-batched pandas UDF (Spark has no built-in for it)."""
    return F.pandas_udf(_nfkc_series, "string")(_c(col))


def _casefold_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFKC", v).casefold()
                      if isinstance(v, str) else None)


def identity_text(col: Column | str) -> Column:
    """NFKC-normalised, trimmed, inner white space collapsed and case-folded text."""
    return fold(F.pandas_udf(_casefold_series, "string")(_c(col)))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
