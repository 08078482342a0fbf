"""What changed between two stored states of the orders table.

Date columns show that a row changed, not what it held before, and a deleted row has no
date at all.  Comparing two states shows both.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.plans.audit import ntz
from sparkgate.plans.loading import CURRENT_ORDER_STATE_SQL, DEFAULT_PURGE_BEFORE, current_order_state, is_purged
from sparkgate.session import new_location
from sparkgate.sources.tables import read_table

DEFAULT_EARLIER = "2026-03-29 00:00:00"


def state_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(id, change, changed_columns, old, new) of every id that differs between two states.

    Both hold one row per id and the same columns.  ``old`` and ``new`` are whole rows, null
    for an insert or a delete.  Null equals only null.
    """
    columns = sorted(c for c in earlier.columns if c != "id")
    row = F.struct("id", *columns)
    joined = earlier.select("id", row.alias("old")).join(later.select("id", row.alias("new")), "id", "full")
    differs = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns
    )))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (
        joined.withColumn("change", change)
        .withColumn("changed_columns", F.when(F.col("change") == "update", differs).otherwise(F.array().cast("array<string>")))
        .where("change != 'update' or size(changed_columns) > 0")
        .select("id", "change", "changed_columns", "old", "new")
    )


def record_changes(spark: SparkSession, earlier: DataFrame, later: DataFrame, trail: str) -> DataFrame:
    """Append the changes to the audit trail at ``trail`` and return them.

    A comparison adds a folder, numbered by its time, and touches no other.
    """
    path = f"{trail}/comparison={time.time_ns()}"
    state_changes(earlier, later).write.parquet(path)
    return spark.read.parquet(path)


def order_audit_trail_job(
    spark: SparkSession, data_dir: str, earlier: str = DEFAULT_EARLIER, purge_before: str = DEFAULT_PURGE_BEFORE
) -> DataFrame:
    """Changes of orders from the state before ``earlier`` to the one that a purge leaves."""
    orders = read_table(spark, data_dir, "shop_orders")
    old = current_order_state(orders.where(F.col("updated_date").isNull() | (F.col("updated_date") < ntz(earlier))))
    new = current_order_state(orders.where(~is_purged(purge_before)))
    changes = record_changes(spark, old, new, new_location(spark, "order_audit_trail"))
    return changes.select("id", "change", "changed_columns")


_STATE = CURRENT_ORDER_STATE_SQL.replace("FROM shop_orders", "FROM shop_orders WHERE {}")

ORDER_AUDIT_TRAIL_SQL = f"""
WITH a AS ({_STATE.format("updated_date IS NULL OR updated_date < TIMESTAMP '2026-03-29 00:00:00'")}),
b AS ({_STATE.format("NOT coalesce(order_status = 'CANCELLED' AND created_date < TIMESTAMP '2025-09-01 00:00:00', false)")}),
j AS (
  SELECT coalesce(a.id, b.id) AS id, CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS change,
    list_filter([
      CASE WHEN a.created_date IS DISTINCT FROM b.created_date THEN 'created_date' END,
      CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
      CASE WHEN a.order_status IS DISTINCT FROM b.order_status THEN 'order_status' END,
      CASE WHEN a.total IS DISTINCT FROM b.total THEN 'total' END,
      CASE WHEN a.updated_date IS DISTINCT FROM b.updated_date THEN 'updated_date' END], lambda c: c IS NOT NULL) AS changed
  FROM a FULL JOIN b ON a.id = b.id
)
SELECT id, change, CASE WHEN change = 'update' THEN changed ELSE [] END AS changed_columns
FROM j WHERE change <> 'update' OR len(changed) > 0
"""
