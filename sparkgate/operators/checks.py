"""Row-level rules as column predicates.

Each rule is a boolean ``Column`` that is true for a violating row, so many
rules over one table evaluate in a single scan inside whole-stage codegen
(see ``tag_violations``).  Helpers that return DataFrames simply filter by
the predicate; Catalyst pushes the simple ones into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_as_null(col: Column) -> Column:
    """The source database stores '' as null; mirror that for string rules."""
    return F.nullif(col, F.lit(""))


def outside_domain(col: Column, allowed: Iterable[str]) -> Column:
    """True for a value that is neither null/empty nor exactly an allowed value."""
    value = empty_as_null(col)
    return value.isNotNull() & ~value.isin(list(allowed))


def below(col: Column, lo) -> Column:
    """True for a value strictly below ``lo``; null passes."""
    return F.coalesce(col < F.lit(lo), F.lit(False))


def missing(col: Column) -> Column:
    """True for null or the empty string (white space is a value)."""
    return col.isNull() | (col == F.lit(""))


def too_long(col: Column, max_bytes: int) -> Column:
    """True when the UTF-8 encoding of a value exceeds ``max_bytes``."""
    return F.coalesce(F.octet_length(col) > F.lit(max_bytes), F.lit(False))


def lookup(df: DataFrame, key: str, value, cols: list[str]) -> DataFrame:
    """Rows whose ``key`` equals ``value``; a filter the Parquet scan receives."""
    return df.where(F.col(key) == F.lit(value)).select(*cols)


def tag_violations(df: DataFrame, rules: dict[str, Column], out: str = "reasons") -> DataFrame:
    """Add a sorted array naming every rule a row breaks (empty when none)."""
    names = [F.when(pred, F.lit(name)) for name, pred in sorted(rules.items())]
    return df.withColumn(out, F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))))
