"""Key joins that look for missing partners.

Every join here is a one-key equi-join answered by ``left_anti`` or a
key-partitioned outer join, so Spark shuffles each side once on the key (or
broadcasts a side its statistics prove small).  None of them needs a cross
join or a per-key list of partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def referenced_keys(child: DataFrame, fk: str, alias: str) -> DataFrame:
    """Distinct non-null values of ``child.fk`` renamed to ``alias``.

    The distinct is a partial-then-final aggregate, so a key referenced by
    millions of rows still leaves each map task as one row.
    """
    return child.where(F.col(fk).isNotNull()).select(F.col(fk).alias(alias)).distinct()


def key_difference(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, out: str
) -> DataFrame:
    """Distinct ``left_key`` values that equal no non-null ``right_key`` value.

    The set difference of the two key columns.  Nulls on the right never
    match, so one null invoice reference cannot hide every order (the trap of
    ``NOT IN`` over a nullable subquery).
    """
    keys = left.select(F.col(left_key).alias(out)).distinct()
    refs = right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_ref"))
    return keys.join(refs, keys[out] == refs["_ref"], "left_anti")


def missing_children(
    parent: DataFrame, parent_key: str, child: DataFrame, child_key: str
) -> DataFrame:
    """Parent rows (repeats kept) whose key no child row refers to."""
    refs = child.where(F.col(child_key).isNotNull()).select(F.col(child_key).alias("_ref"))
    return parent.join(refs, parent[parent_key] == refs["_ref"], "left_anti")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose reference matches no parent; a null reference is an orphan."""
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.join(keys, child[fk] == keys["_pk"], "left_anti")


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows with a non-null reference that matches no parent."""
    return orphans(child.where(F.col(fk).isNotNull()), fk, parent, pk)


def flag_referenced(df: DataFrame, key: str, child: DataFrame, fk: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does any non-null ``child.fk`` equal ``df.key``?"""
    refs = referenced_keys(child, fk, "_ref").withColumn(flag, F.lit(True))
    return (
        df.join(refs, df[key] == refs["_ref"], "left")
        .drop("_ref")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )
