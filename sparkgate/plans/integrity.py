"""Integrity rules of the shop tables: row rules, keys, references and a dashboard.

Row rules over one table are evaluated as ``count_if`` expressions of a
single aggregate, so the dashboard reads each table once; reference rules
are anti joins on the key.  Offending rows are returned whole (repeats kept)
because each stored row is its own defect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.functions.numbers import money_text
from sparkgate.operators.aggregates import duplicate_groups, repeated_key_values
from sparkgate.operators.checks import below, missing, outside_domain, too_long
from sparkgate.operators.joins import flag_referenced, foreign_key_violations, orphans
from sparkgate.sources.tables import CUSTOMERS, INVOICES, ORDER_STATUSES, ORDERS, read_table


def invalid_status(col: str = "order_status"):
    return outside_domain(F.col(col), ORDER_STATUSES)


def invalid_status_rows(orders: DataFrame) -> DataFrame:
    return orders.where(invalid_status()).select("id", "order_status")


def negative_total_rows(orders: DataFrame) -> DataFrame:
    return orders.where(below(F.col("total"), 0)).select("id", "total")


def missing_required_values(customers: DataFrame) -> DataFrame:
    return customers.where(missing(F.col("name"))).select("id", "name")


def orphaned_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orphans(orders.select("id", "customer_id"), "customer_id", customers, "id")


def invoice_foreign_key_violations(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    parents = orders.select("id").distinct()
    return foreign_key_violations(invoices.select("id", "order_id"), "order_id", parents, "id")


def duplicate_invoice_groups(invoices: DataFrame) -> DataFrame:
    return duplicate_groups(invoices.select("order_id"), ["order_id"], "invoice_count")


def integrity_dashboard(orders: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Four fixed rows of issue counts, zeros included.

    The three order rules share one scan: orders are left-joined to the
    distinct customer ids (AQE broadcasts them when measured small) and
    counted with ``count_if``.
    """
    known = customers.select(F.col("id").alias("_cid")).distinct().withColumn("_known", F.lit(True))
    flagged = orders.select("customer_id", "order_status", "total").join(
        known, F.col("customer_id") == F.col("_cid"), "left"
    )
    order_counts = flagged.agg(
        F.count_if(F.col("_known").isNull()).alias("Orphaned Orders"),
        F.count_if(invalid_status()).alias("Invalid Status"),
        F.count_if(below(F.col("total"), 0)).alias("Negative Totals"),
    )
    rows = order_counts.unpivot(
        [], ["Orphaned Orders", "Invalid Status", "Negative Totals"], "issue_type", "issue_count"
    )
    dup = duplicate_invoice_groups(invoices).agg(F.count(F.lit(1)).alias("issue_count")).select(
        F.lit("Duplicate Invoices").alias("issue_type"), "issue_count"
    )
    return rows.unionByName(dup).select(
        "issue_type", F.col("issue_count").cast("bigint").alias("issue_count")
    )


def key_uniqueness_violations(
    customers: DataFrame, orders: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Repeated primary-key and unique values of the three shop tables (one scan each)."""
    parts = []
    for contract, df in ((CUSTOMERS, customers), (ORDERS, orders), (INVOICES, invoices)):
        rules = [(col, True) for col in contract.primary_key]
        rules += [(col, False) for cols in contract.unique for col in cols]
        parts.append(repeated_key_values(df, contract.name, rules))
    return reduce(DataFrame.unionByName, parts)


def type_violation_rows(
    customers: DataFrame, orders: DataFrame, invoices: DataFrame, batches: DataFrame
) -> DataFrame:
    """Stored strings longer than their column allows, and batch totals that do not fit."""
    parts = []
    for contract, df in ((CUSTOMERS, customers), (ORDERS, orders), (INVOICES, invoices)):
        for col, limit in contract.max_bytes.items():
            parts.append(
                df.where(too_long(F.col(col), limit)).select(
                    F.lit(contract.name).alias("table_name"),
                    F.col("id").cast("string").alias("row_ref"),
                    F.lit(col).alias("column_name"),
                    F.col(col).alias("value"),
                )
            )
    _, _, fits = money_text(F.col("total"))
    parts.append(
        batches.where(~fits).select(
            F.lit("order_batches").alias("table_name"),
            F.concat_ws(":", F.col("batch_id").cast("string"), F.col("line_no").cast("string")).alias(
                "row_ref"
            ),
            F.lit("total").alias("column_name"),
            F.col("total").alias("value"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Each raw status value with its rows, distinct ids and whether it is allowed."""
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("id").cast("bigint").alias("id_count"),
    ).withColumn("is_valid", ~invalid_status())


def violation_summaries(
    orders: DataFrame, invoices: DataFrame, customers: DataFrame, max_ids: int = 10
) -> DataFrame:
    """Counts, smallest offending ids and PASS/FAIL for four order checks.

    Each order row is tagged once with the checks it fails.  Completed orders count
    once per id, the others per row.
    """
    known = flag_referenced(orders, "id", invoices, "order_id", "_invoiced")
    known = flag_referenced(known, "customer_id", customers, "id", "_has_customer")
    checks = {
        "completed_without_invoice": (F.col("order_status") == "COMPLETED") & ~F.col("_invoiced") & F.col("id").isNotNull(),
        "orphaned_orders": ~F.col("_has_customer"),
        "invalid_status": invalid_status(),
        "negative_totals": below(F.col("total"), 0),
    }
    failed = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in checks.items())))
    per_id = known.select(F.explode(failed).alias("check_name"), "id").groupBy("check_name", "id").agg(
        F.count("*").alias("n")
    )
    once = F.col("check_name") == "completed_without_invoice"
    counts = per_id.groupBy("check_name").agg(F.sum(F.when(once, 1).otherwise(F.col("n"))).alias("violations"))
    # The condition on n keeps both uses of per_id equal, so it is computed once.
    by_id = Window.partitionBy("check_name").orderBy("id")
    smallest = (
        per_id.where(F.col("id").isNotNull() & (F.col("n") > 0))
        .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= max_ids)
        .groupBy("check_name").agg(F.sort_array(F.collect_list("id")).alias("sample_ids"))
    )
    names = orders.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, checks))).alias("check_name"))
    found = (
        names.unionByName(counts, allowMissingColumns=True).unionByName(smallest, allowMissingColumns=True)
        .groupBy("check_name").agg(
            F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"),
            F.coalesce(F.max("sample_ids"), F.array().cast("array<bigint>")).alias("sample_ids"),
        )
    )
    return found.withColumn("status", F.when(F.col("violations") > 0, "FAIL").otherwise("PASS"))


def normalized_key_collisions(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Values of unique columns that differ only by case or surrounding spaces.

    The unique rule compares exactly, so 'INV-7' and 'inv-7 ' both pass it
    while naming the same thing.  Per table and column: each normalised
    value (trimmed, lower case) written in more than one way, with how many
    spellings and rows it has.  One aggregate per table over all its columns.
    """
    parts = []
    for table, (df, columns) in tables.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns
        ]))
        stacked = df.select(pairs.alias("_p")).select("_p.*").where(F.col("raw").isNotNull())
        parts.append(
            stacked.groupBy("column_name", F.lower(F.trim("raw")).alias("normalized_value"))
            .agg(
                F.count_distinct("raw").cast("bigint").alias("spellings"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
            )
            .where(F.col("spellings") > 1)
            .select(F.lit(table).alias("table_name"), "column_name", "normalized_value", "spellings",
                    "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def invalid_status_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_status_rows(_t(spark, data_dir, "shop_orders"))


def negative_total_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_total_rows(_t(spark, data_dir, "shop_orders"))


def missing_required_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_required_values(_t(spark, data_dir, "shop_customers"))


def orphaned_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphaned_orders(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"))


def invoice_foreign_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_foreign_key_violations(
        _t(spark, data_dir, "shop_invoices"), _t(spark, data_dir, "shop_orders")
    )


def duplicate_invoice_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_invoice_groups(_t(spark, data_dir, "shop_invoices"))


def integrity_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity_dashboard(
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "shop_invoices"),
        _t(spark, data_dir, "shop_customers"),
    )


def key_uniqueness_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_uniqueness_violations(
        _t(spark, data_dir, "shop_customers"),
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "shop_invoices"),
    )


def type_violation_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_violation_rows(
        _t(spark, data_dir, "shop_customers"),
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "shop_invoices"),
        _t(spark, data_dir, "order_batches"),
    )


def order_status_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_distribution(_t(spark, data_dir, "shop_orders"))


def normalized_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_key_collisions({
        "shop_customers": (_t(spark, data_dir, "shop_customers"), ["email"]),
        "shop_invoices": (_t(spark, data_dir, "shop_invoices"), ["invoice_number"]),
    })


def violation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return violation_summaries(
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "shop_invoices"),
        _t(spark, data_dir, "shop_customers"),
    )


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

_INVALID = (
    "order_status IS NOT NULL AND order_status <> '' AND order_status NOT IN "
    "('PENDING', 'PROCESSING', 'COMPLETED', 'CANCELLED')"
)

INVALID_STATUS_ROWS_SQL = f"SELECT id, order_status FROM shop_orders WHERE {_INVALID}"

NEGATIVE_TOTAL_ROWS_SQL = "SELECT id, total FROM shop_orders WHERE total < 0"

MISSING_REQUIRED_VALUES_SQL = (
    "SELECT id, name FROM shop_customers WHERE name IS NULL OR name = ''"
)

ORPHANED_ORDERS_SQL = """
SELECT o.id, o.customer_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
"""

INVOICE_FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT i.id, i.order_id FROM shop_invoices i
WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id)
"""

DUPLICATE_INVOICE_GROUPS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS invoice_count
FROM shop_invoices GROUP BY order_id HAVING count(*) > 1
"""

INTEGRITY_DASHBOARD_SQL = f"""
SELECT 'Orphaned Orders' AS issue_type, CAST(count(*) AS BIGINT) AS issue_count
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
UNION ALL
SELECT 'Invalid Status', CAST(count(*) AS BIGINT) FROM shop_orders WHERE {_INVALID}
UNION ALL
SELECT 'Negative Totals', CAST(count(*) AS BIGINT) FROM shop_orders WHERE total < 0
UNION ALL
SELECT 'Duplicate Invoices', CAST(count(*) AS BIGINT) FROM (
  SELECT order_id FROM shop_invoices GROUP BY order_id HAVING count(*) > 1)
"""

KEY_UNIQUENESS_VIOLATIONS_SQL = """
SELECT 'shop_customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM shop_customers GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'shop_customers', 'email', email, count(*) FROM shop_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', 'id', CAST(id AS VARCHAR), count(*) FROM shop_orders
GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'shop_invoices', 'id', CAST(id AS VARCHAR), count(*) FROM shop_invoices
GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'shop_invoices', 'invoice_number', invoice_number, count(*) FROM shop_invoices
WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING count(*) > 1
"""

TYPE_VIOLATION_ROWS_SQL = r"""
SELECT 'shop_customers' AS table_name, CAST(id AS VARCHAR) AS row_ref, 'name' AS column_name,
       name AS value FROM shop_customers WHERE octet_length(encode(name)) > 100
UNION ALL
SELECT 'shop_customers', CAST(id AS VARCHAR), 'email', email FROM shop_customers
WHERE octet_length(encode(email)) > 100
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'order_status', order_status FROM shop_orders
WHERE octet_length(encode(order_status)) > 20
UNION ALL
SELECT 'shop_invoices', CAST(id AS VARCHAR), 'invoice_number', invoice_number FROM shop_invoices
WHERE octet_length(encode(invoice_number)) > 50
UNION ALL
SELECT 'order_batches', CAST(batch_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR), 'total', total
FROM order_batches
WHERE NOT (total IS NULL OR trim(total) = '' OR (
  regexp_matches(trim(total), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  AND abs(round(TRY_CAST(trim(total) AS DECIMAL(38,18)), 2)) < 100000000))
"""

ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT id) AS BIGINT) AS id_count,
       NOT coalesce({_INVALID}, false) AS is_valid
FROM shop_orders GROUP BY order_status
"""

NORMALIZED_KEY_COLLISIONS_SQL = """
SELECT 'shop_customers' AS table_name, 'email' AS column_name, lower(trim(email)) AS normalized_value,
  CAST(count(DISTINCT email) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS row_count
FROM shop_customers WHERE email IS NOT NULL GROUP BY lower(trim(email)) HAVING count(DISTINCT email) > 1
UNION ALL
SELECT 'shop_invoices', 'invoice_number', lower(trim(invoice_number)), count(DISTINCT invoice_number), count(*)
FROM shop_invoices WHERE invoice_number IS NOT NULL
GROUP BY lower(trim(invoice_number)) HAVING count(DISTINCT invoice_number) > 1
"""

VIOLATION_SUMMARY_SQL = f"""
WITH c AS (
  SELECT id FROM shop_orders WHERE order_status = 'COMPLETED'
  EXCEPT SELECT order_id FROM shop_invoices WHERE order_id IS NOT NULL
), o AS (
  SELECT o.id FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
), i AS (SELECT id FROM shop_orders WHERE {_INVALID}),
n AS (SELECT id FROM shop_orders WHERE total < 0),
all_checks AS (
  SELECT 'completed_without_invoice' AS check_name, id FROM c
  UNION ALL SELECT 'orphaned_orders', id FROM o
  UNION ALL SELECT 'invalid_status', id FROM i
  UNION ALL SELECT 'negative_totals', id FROM n
), names AS (
  SELECT unnest(['completed_without_invoice', 'orphaned_orders', 'invalid_status', 'negative_totals'])
    AS check_name
), agg AS (
  SELECT check_name, count(*) AS violations,
    list_slice(list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)), 1, 10) AS sample_ids
  FROM all_checks GROUP BY check_name
)
SELECT names.check_name, CAST(coalesce(agg.violations, 0) AS BIGINT) AS violations,
  coalesce(agg.sample_ids, CAST([] AS BIGINT[])) AS sample_ids,
  CASE WHEN coalesce(agg.violations, 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM names LEFT JOIN agg USING (check_name)
"""
