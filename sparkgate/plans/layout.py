"""Physical layout of the shop tables for lookups, and audits of that layout.

Parquet has no indexes.  What serves a selective filter is layout: a
partition column (whole folders are skipped), bucketing (a key lookup or a
join on the key reads or shuffles one bucket), and files whose key ranges do
not overlap (Parquet footers let the reader skip the others).  These jobs
write such a layout, list every file's key range, and count the key columns
the current layout serves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkgate.session import new_location
from sparkgate.sources.tables import ORDERS, read_table

# Columns the gate looks rows up by or joins on.
KEY_COLUMNS = ("id", "order_id", "customer_id", "order_status")
SHOP_TABLES = ("shop_orders", "shop_invoices", "shop_customers")
MIN_COVERED = 4


def status_key(status: Column) -> Column:
    """Partition value for a status: 's' + hex of its bytes.

    Raw statuses include '', tabs and trailing spaces; '' and null would both
    become the default partition and a round trip would turn '' into null.
    The hex form keeps every value distinct and path-safe.
    """
    return F.concat(F.lit("s"), F.hex(status))


def id_bucket(id_col: Column, buckets: int) -> Column:
    """The bucket Spark's bucketing assigns an id: pmod(murmur3 hash, buckets)."""
    return F.pmod(F.hash(id_col.cast("bigint")), F.lit(buckets))


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for a new layout: the session's shuffle partitions, so
    bucket files grow with the cluster rather than with the table."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def table_buckets(spark: SparkSession, table: str) -> int:
    """The bucket count a laid-out table was written with, from the catalog."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Num Buckets").collect()
    return int(rows[0].data_type)


def write_lookup_layout(
    orders: DataFrame, table: str, path: str, buckets: int | None = None
) -> None:
    """Store orders as a named table laid out for the gate's three access paths.

    * partition ``status_key``: a status filter reads one folder;
    * partition ``id_bucket`` plus ``bucketBy(id)`` with the same hash: an id
      lookup reads one folder per status whatever the session's bucketed-scan
      setting, and joins on id can use the buckets without a shuffle;
    * ``sortBy(customer_id)``: a customer lookup skips row groups by their
      customer_id statistics;
    * Parquet bloom filters on id and customer_id for equality lookups.
    """
    buckets = buckets or default_buckets(orders.sparkSession)
    tasks = orders.sparkSession.sparkContext.defaultParallelism
    (
        orders.withColumn("status_key", status_key(F.col("order_status")))
        .withColumn("id_bucket", id_bucket(F.col("id"), buckets))
        # One writing task per folder: a folder's rows share one bucket, so
        # each folder gets a single file.
        .repartition(tasks, "status_key", "id_bucket")
        .write.mode("overwrite")
        .option("path", path)
        # Bloom filters let an equality lookup skip row groups whose min/max
        # range holds the value but whose rows do not.
        .option("parquet.bloom.filter.enabled#id", "true")
        .option("parquet.bloom.filter.enabled#customer_id", "true")
        .partitionBy("status_key", "id_bucket")
        .bucketBy(buckets, "id")
        .sortBy("customer_id")
        .saveAsTable(table)
    )


def lookup_by_status(spark: SparkSession, table: str, status: str) -> DataFrame:
    """Rows of the laid-out table with exactly ``status``: one status folder is read."""
    return (
        spark.table(table)
        .where((F.col("status_key") == status_key(F.lit(status))) & (F.col("order_status") == status))
        .select(*ORDERS.columns)
    )


def lookup_by_id(spark: SparkSession, table: str, order_id: int) -> DataFrame:
    """Rows of one order id: only the id's bucket folders are read."""
    buckets = table_buckets(spark, table)
    return (
        spark.table(table)
        .where((F.col("id_bucket") == id_bucket(F.lit(order_id), buckets)) & (F.col("id") == order_id))
        .select(*ORDERS.columns)
    )


def _numeric(col: Column, dtype) -> Column:
    """A numeric key as double for ordering and overlap tests; text keys give null."""
    from pyspark.sql.types import NumericType

    return col.cast("double") if isinstance(dtype, NumericType) else F.lit(None).cast("double")


def file_ranges(df: DataFrame, table: str, columns) -> DataFrame:
    """Per stored file and key column: row count and the column's min and max."""
    present = [c for c in columns if c in df.columns]
    per_file = df.select(F.col("_metadata.file_path").alias("file_path"), *present).groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        *[F.min(c).cast("string").alias(f"min_{c}") for c in present],
        *[F.max(c).cast("string").alias(f"max_{c}") for c in present],
        # Keep typed bounds so ranges compare as numbers, not text.
        *[F.min(c).alias(f"tmin_{c}") for c in present],
        *[F.max(c).alias(f"tmax_{c}") for c in present],
    )
    parts = [
        per_file.select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "file_path", "row_count",
            F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value"),
            _numeric(F.col(f"tmin_{c}"), df.schema[c].dataType).alias("_lo"),
            _numeric(F.col(f"tmax_{c}"), df.schema[c].dataType).alias("_hi"),
        )
        for c in present
    ]
    return reduce(DataFrame.unionByName, parts)


def layout_listing(tables: dict[str, DataFrame], columns=KEY_COLUMNS) -> DataFrame:
    """Every stored file of each table with its row count and key ranges,
    sorted by table, column and minimum (numerically where the key is numeric)."""
    listed = reduce(DataFrame.unionByName, [file_ranges(df, name, columns) for name, df in tables.items()])
    return listed.orderBy("table_name", "column_name", "_lo", "min_value").drop("_lo", "_hi")


#: Columns that the lookup layout derives from a key, and that key.
LAYOUT_KEYS = {"status_key": "order_status", "id_bucket": "id"}


def layout_audit(
    spark: SparkSession, tables: dict[str, DataFrame], columns=KEY_COLUMNS,
    catalog_tables: dict[str, str] | None = None, min_covered: int = MIN_COVERED,
) -> DataFrame:
    """Which key columns the layout serves, and a warning when fewer than ``min_covered``.

    A column is served by a table when it is a partition or bucket column of
    that table in the catalog, or when the table's files have non-overlapping
    ranges of it (each file's minimum lies above every earlier file's
    maximum, in order of minimum); a single file rules nothing out and serves no column.  One row per table and key column it
    holds, with the count of distinct served key columns and the status.
    """
    ranges = reduce(DataFrame.unionByName, [file_ranges(df, name, columns) for name, df in tables.items()])
    w = Window.partitionBy("table_name", "column_name").orderBy("_lo", "min_value").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Text keys compare as text, numeric keys as numbers.
    ordered = ranges.withColumn("_prev_hi_num", F.max("_hi").over(w)).withColumn(
        "_prev_hi_text", F.max("max_value").over(w)
    )
    overlap = F.when(
        F.col("_lo").isNotNull(), F.coalesce(F.col("_lo") <= F.col("_prev_hi_num"), F.lit(False))
    ).otherwise(F.coalesce(F.col("min_value") <= F.col("_prev_hi_text"), F.lit(False)))
    per_col = ordered.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.bool_or(overlap).alias("_overlap"),
    )
    declared = []
    for name, full_name in (catalog_tables or {}).items():
        for col in spark.catalog.listColumns(full_name):
            if col.isPartition or col.isBucket:
                declared.append((name, LAYOUT_KEYS.get(col.name, col.name), "partition" if col.isPartition else "bucket"))
    how = F.when(~F.col("_overlap") & (F.col("files") > 1), F.lit("file_ranges"))
    if declared:
        decl = spark.createDataFrame(
            sorted({(table, key): kind for table, key, kind in declared}.items()),
            "_key struct<table_name: string, column_name: string>, kind string",
        ).select("_key.*", "kind")
        per_col = per_col.join(decl, ["table_name", "column_name"], "left")
        how = F.coalesce(F.col("kind"), how)
    audited = per_col.select("table_name", "column_name", "files", how.alias("covered_by"))
    # The number of served columns is one small aggregate over a few dozen
    # (table, column) rows; it is attached to every row as a literal.
    covered = audited.where(F.col("covered_by").isNotNull()).select("column_name").distinct().count()
    return audited.withColumn("covered_columns", F.lit(covered).cast("bigint")).withColumn(
        "status", F.lit("WARNING" if covered < min_covered else "PASS")
    )


def sql_check(spark: SparkSession, sql: str, args: dict, views: dict[str, DataFrame]) -> DataFrame:
    """Run a caller's SQL with bound, typed parameters; every returned row is a violation.

    Values are bound with ``spark.sql(sql, args=...)`` (named ``:markers``),
    never pasted into the text, and table names may be passed the same way
    with ``IDENTIFIER(:name)``.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


# ---------------------------------------------------------------- jobs


def _shop(spark, data_dir):
    return {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}


def orders_lookup_layout_job(spark: SparkSession, data_dir: str, table: str = "orders_lookup") -> DataFrame:
    """Write the lookup layout as a named table and read the whole table back."""
    write_lookup_layout(read_table(spark, data_dir, "shop_orders"), table, new_location(spark, table))
    return spark.table(table).select(*ORDERS.columns)


def layout_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_listing(_shop(spark, data_dir))


def layout_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_audit(spark, _shop(spark, data_dir))


# Completed orders above a total, with the table name and both values bound.
DEFAULT_CHECK_SQL = (
    "SELECT id, customer_id, total FROM IDENTIFIER(:orders_table) "
    "WHERE order_status = :status AND total > :max_total"
)


def parameterized_sql_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from decimal import Decimal

    return sql_check(
        spark, DEFAULT_CHECK_SQL,
        {"orders_table": "shop_orders", "status": "COMPLETED", "max_total": Decimal("10000.00")},
        _shop(spark, data_dir),
    )


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

ORDERS_LOOKUP_LAYOUT_SQL = (
    "SELECT id, customer_id, order_status, total, created_date, updated_date FROM shop_orders"
)

PARAMETERIZED_SQL_CHECK_SQL = (
    "SELECT id, customer_id, total FROM shop_orders WHERE order_status = 'COMPLETED' AND total > 10000.00"
)
