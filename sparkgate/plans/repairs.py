"""Repairs of the shop tables: customers stored several times, and invoices that lost their order.

Each repair writes its decisions first and builds the repaired tables from what it wrote, so
the tables and the report agree even if a task runs again.  A second run on the repaired
tables finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.functions.numbers import strip
from sparkgate.session import new_location
from sparkgate.sources.tables import CUSTOMERS, INVOICES, ORDERS, read_table


def filled(text: Column) -> Column:
    """The text, or null if it holds nothing but white space."""
    return F.when(strip(text) != "", text)


def merged_customers(customers: DataFrame) -> DataFrame:
    """(id, name, email, merged_ids) of every customer that stays.

    Emails are the same if they differ only in case or surrounding white space; null and
    blank ones match none.  The lowest id stays.  Its name, if null or blank, comes from the
    next customer merged into it that has one.
    """
    email = F.lower(strip(filled(F.col("email"))))
    groups = customers.groupBy(email.alias("_email"), F.when(email.isNull(), F.col("id")).alias("_alone")).agg(
        F.min("id").alias("id"), F.min_by(F.struct("name", "email"), "id").alias("_own"),
        F.min_by("name", F.when(filled(F.col("name")).isNotNull(), F.col("id"))).alias("_name"),
        F.sort_array(F.collect_set("id")).alias("_ids"),
    )
    return groups.select(
        "id", F.coalesce("_name", "_own.name").alias("name"), "_own.email", F.array_remove("_ids", F.col("id")).alias("merged_ids")
    )


def merge_customers(spark: SparkSession, customers: DataFrame, orders: DataFrame, location: str) -> DataFrame:
    """Write the merged customers and the orders moved to them below ``location``.

    Returns each customer that stays, with the ids merged into it and the order rows moved.
    """
    merged_customers(customers).write.parquet(f"{location}/merges")
    merges = spark.read.parquet(f"{location}/merges")
    merges.select(*CUSTOMERS.columns).write.parquet(f"{location}/{CUSTOMERS.name}")
    moves = merges.select(F.explode("merged_ids").alias("customer_id"), F.col("id").alias("_to"))
    moved = orders.join(moves, "customer_id", "left").withColumn("customer_id", F.coalesce("_to", "customer_id"))
    moved.select(*orders.columns).write.parquet(f"{location}/{ORDERS.name}")
    # Orders are counted per customer before they meet the moves: one customer may have most of them.
    counts = (
        orders.groupBy("customer_id").agg(F.count("*").alias("_orders")).join(moves, "customer_id")
        .groupBy(F.col("_to").alias("id")).agg(F.sum("_orders").alias("moved_orders"))
    )
    return merges.join(counts, "id", "left").withColumn("moved_orders", F.coalesce("moved_orders", F.lit(0)))


def lost_invoices(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """(id, old_order_id, new_order_id, outcome) of every invoice whose order doesn't exist.

    An invoice number ``INV-<order id>`` names an order.  The invoice is RELINKED to it unless
    that order is BILLED already, or several lost invoices name it (AMBIGUOUS).  An invoice
    that names no stored order is UNKNOWN.
    """
    known = orders.select(F.col("id").alias("named")).where("named is not null").distinct()
    lost = invoices.join(known, invoices["order_id"] == known["named"], "left_anti")
    digits = F.regexp_extract(strip(F.col("invoice_number")), r"(?i)^INV-(-?[0-9]+)\z", 1)
    order = digits.try_cast("bigint")
    lost = lost.select(
        "id", F.col("order_id").alias("old_order_id"), F.when(order.cast("string") == digits, order).alias("named")
    )
    billed = invoices.select(F.col("order_id").alias("named")).distinct().withColumn("billed", F.lit(True))
    names = (
        lost.groupBy("named").agg(F.count("*").alias("claims")).join(known, "named").join(billed, "named", "left")
    )
    outcome = (
        F.when(F.col("claims").isNull(), "UNKNOWN").when(F.col("billed"), "BILLED")
        .when(F.col("claims") > 1, "AMBIGUOUS").otherwise("RELINKED")
    )
    return lost.join(names, "named", "left").withColumn("outcome", outcome).select(
        "id", "old_order_id", F.when(F.col("outcome") == "RELINKED", F.col("named")).alias("new_order_id"), "outcome"
    )


def repair_invoice_links(spark: SparkSession, invoices: DataFrame, orders: DataFrame, location: str) -> DataFrame:
    """Write the invoices with their repaired links below ``location``; returns what became of the lost ones."""
    lost_invoices(invoices, orders).write.parquet(f"{location}/lost")
    lost = spark.read.parquet(f"{location}/lost")
    links = lost.where("new_order_id is not null").select("id", "new_order_id")
    repaired = invoices.join(links, "id", "left").withColumn("order_id", F.coalesce("new_order_id", "order_id"))
    repaired.select(*invoices.columns).write.parquet(f"{location}/{INVOICES.name}")
    return lost


def customer_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers once per email address, with their orders moved to the one that stays."""
    customers, orders = (read_table(spark, data_dir, t.name) for t in (CUSTOMERS, ORDERS))
    return merge_customers(spark, customers, orders, new_location(spark, "customer_merge"))


def invoice_link_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices without an order, linked back to the order that their number names."""
    invoices, orders = (read_table(spark, data_dir, t.name) for t in (INVOICES, ORDERS))
    return repair_invoice_links(spark, invoices, orders, new_location(spark, "invoice_links"))


_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CUSTOMER_MERGE_SQL = f"""
WITH c AS (
  SELECT *, nullif(lower(trim(email, {_BLANKS})), '') AS mail, nullif(trim(name, {_BLANKS}), '') IS NOT NULL AS named
  FROM shop_customers
), k AS (SELECT *, CASE WHEN mail IS NULL THEN id ELSE min(id) OVER (PARTITION BY mail) END AS keeper FROM c),
moved AS (SELECT k.keeper, count(*) AS n FROM shop_orders o JOIN k ON k.id = o.customer_id AND k.id <> k.keeper GROUP BY 1)
SELECT k.keeper AS id, coalesce(arg_min(name, id) FILTER (WHERE named), max(name) FILTER (WHERE id = k.keeper)) AS name,
  max(email) FILTER (WHERE id = k.keeper) AS email,
  coalesce(list(id ORDER BY id) FILTER (WHERE id <> k.keeper), []) AS merged_ids, coalesce(max(moved.n), 0) AS moved_orders
FROM k LEFT JOIN moved ON moved.keeper = k.keeper GROUP BY k.keeper
"""

INVOICE_LINK_REPAIR_SQL = f"""
WITH o AS (SELECT DISTINCT id FROM shop_orders),
lost AS (
  SELECT i.id, i.order_id, o.id AS named FROM shop_invoices i
  LEFT JOIN o ON upper(trim(i.invoice_number, {_BLANKS})) = 'INV-' || CAST(o.id AS VARCHAR)
  WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT id FROM o)
), judged AS (
  SELECT *, CASE WHEN named IS NULL THEN 'UNKNOWN'
    WHEN named IN (SELECT order_id FROM shop_invoices WHERE order_id IS NOT NULL) THEN 'BILLED'
    WHEN count(*) OVER (PARTITION BY named) > 1 THEN 'AMBIGUOUS' ELSE 'RELINKED' END AS outcome
  FROM lost
)
SELECT id, order_id AS old_order_id, CASE WHEN outcome = 'RELINKED' THEN named END AS new_order_id, outcome FROM judged
"""
