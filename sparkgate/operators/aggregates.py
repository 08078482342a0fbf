"""Grouped checks: repeated keys and compact violation summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_groups(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key groups holding more than one row, with their size.

    Null keys form one group of their own, as SQL ``GROUP BY`` does.  The
    count is combined map-side, so a hot key costs one row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def repeated_key_values(df: DataFrame, table: str, rules: list[tuple[str, bool]]) -> DataFrame:
    """Values that several rows hold, for several key columns in one scan.

    A primary key also reports its nulls as one row with a null value; a unique
    column ignores nulls.  Values compare exactly.

    Each row is expanded into one (column, value) pair per rule and counted
    in a single aggregate, so the table is read once whatever the number of
    key rules.  ``rules`` holds (column, is_primary_key) pairs.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("key_value"),
                    F.lit(primary).alias("_primary"),
                )
                for col, primary in rules
            ]
        )
    )
    stacked = df.select(pairs.alias("_p")).select("_p.*")
    counted = stacked.groupBy("column_name", "key_value", "_primary").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    bad = (F.col("key_value").isNotNull() & (F.col("row_count") > 1)) | (
        F.col("key_value").isNull() & F.col("_primary")
    )
    return counted.where(bad).select(
        F.lit(table).alias("table_name"), "column_name", "key_value",
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def violation_summary(
    violations: DataFrame, check_name: str, key: str, max_ids: int, distinct_rows: bool = False
) -> DataFrame:
    """One row: ``check_name``, number of violations, smallest ids, PASS/FAIL.

    The id sample is a top-k (``orderBy().limit()`` runs per partition, then
    merges at most ``max_ids`` rows per partition), so no task ever gathers
    the full list of offenders.
    """
    ids = violations.select(F.col(key).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    counted = (ids if distinct_rows else violations).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_n").alias("violations"), F.lit(None).cast("array<bigint>").alias("sample_ids")
    )
    sample = (
        ids.orderBy("_id")
        .limit(max_ids)
        .agg(F.sort_array(F.collect_list(F.col("_id").cast("bigint"))).alias("sample_ids"))
        .select(F.lit(None).cast("bigint").alias("violations"), "sample_ids")
    )
    # Two one-row results combined by an aggregate over their union: no join.
    both = counted.unionByName(sample).agg(
        F.max("violations").alias("violations"), F.max("sample_ids").alias("sample_ids")
    )
    return both.select(
        F.lit(check_name).alias("check_name"),
        F.col("violations").cast("bigint").alias("violations"),
        F.coalesce(F.col("sample_ids"), F.array().cast("array<bigint>")).alias("sample_ids"),
        F.when(F.col("violations") > 0, "FAIL").otherwise("PASS").alias("status"),
    )


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list) -> DataFrame:
    """Keep the one row per key that sorts last by ``order_cols``.

    Written as ``max_by`` over a struct of the ordering columns followed by
    the row itself, which Spark combines map-side: a key with millions of
    rows never gathers them in one place, unlike a window over the key.
    """
    row = F.struct(*[c for c in df.columns if c not in keys])
    ordering = F.struct(*order_cols)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, ordering).alias("_row"))
        .select(*keys, "_row.*")
    )
