"""Writes that keep the shop tables consistent: ingest, invoicing, purge, current state.

Parquet tables cannot enforce keys or delete rows, so every write here
validates first and writes new files second:

* order batches are checked against the stored orders and each other, then
  accepted rows are appended and the rest quarantined with their reasons;
* invoices are issued for completed orders that have none (safe to repeat);
* a purge writes the remaining invoices before the remaining orders, so a
  crash in between never leaves an invoice pointing at a removed order;
* the current state keeps one row per order id.

Decisions are written before anything is appended and read back, so the
appended rows never depend on a re-evaluation that already sees them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkgate.functions.numbers import money_text
from sparkgate.operators.aggregates import latest_per_key
from sparkgate.operators.checks import tag_violations
from sparkgate.plans.audit import DEFAULT_AS_OF, ntz
from sparkgate.plans.consistency import completed_without_invoice
from sparkgate.plans.integrity import invalid_status
from sparkgate.session import new_location
from sparkgate.sources.sinks import append_missing, read_complete, read_or_empty
from sparkgate.sources.tables import INVOICES, ORDERS, conform, read_table

DECISION_COLUMNS = ["batch_id", "line_no", "accepted", "reasons"]


# ------------------------------------------------------------ order ingest


def ingest_decisions(batches: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Judge every batch row: accepted, or the sorted reasons it is rejected.

    Reasons: null_id, key_exists (the id is stored, or was accepted from an
    earlier batch in (loaded_at, batch_id) order), key_repeated (the id is
    on several rows of one batch), invalid_status, bad_total, negative_total.

    Within one run an id is accepted at its first "self-valid" row in batch
    order (no other reason and not repeated), unless it is already stored;
    every later row of that id is a key clash.  That is a per-id ``min``
    aggregate, so batches need not be processed one after another.
    """
    _, amount, fits = money_text(F.col("total"))
    rows = batches.select(
        "batch_id", "line_no", "loaded_at", "id", "customer_id", "order_status", "total",
        amount.alias("_amount"),
        F.struct("loaded_at", "batch_id").alias("_order"),
    )
    own = {
        "null_id": F.col("id").isNull(),
        "invalid_status": invalid_status(),
        "bad_total": ~fits,
        "negative_total": F.coalesce(F.col("_amount") < 0, F.lit(False)),
    }
    # Rows without an id take part in no key join: they are judged apart, so
    # however many there are they never gather in one join partition.
    keyed = rows.where(F.col("id").isNotNull())
    unkeyed = rows.where(F.col("id").isNull()).select(
        "*", F.lit(False).alias("_repeated"), F.lit(False).alias("_stored"),
        F.lit(None).cast(rows.schema["_order"].dataType).alias("_first"),
    )
    repeated = keyed.groupBy("batch_id", "id").agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    # Only stored ids that occur in the batch matter: semi-join the (large)
    # stored ids to the batch's distinct ids, which AQE broadcasts when small,
    # instead of shuffling every stored id.
    batch_ids = keyed.select(F.col("id").alias("_sid")).distinct()
    stored = (
        existing_ids.join(batch_ids, existing_ids["id"] == batch_ids["_sid"], "left_semi")
        .select(F.col("id").alias("_sid"))
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    judged = (
        keyed.join(repeated, ["batch_id", "id"], "left")
        .join(stored, F.col("id") == F.col("_sid"), "left")
        .drop("_sid")
        .withColumn("_repeated", F.coalesce("_repeated", F.lit(False)))
        .withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    )
    self_valid = ~own["invalid_status"] & ~own["bad_total"] & ~own["negative_total"]
    first_valid = (
        judged.where(self_valid & ~F.col("_repeated"))
        .groupBy("id")
        .agg(F.min("_order").alias("_first"))
    )
    judged = judged.join(first_valid, "id", "left").unionByName(unkeyed)
    rules = dict(own)
    rules["key_repeated"] = F.col("_repeated")
    rules["key_exists"] = F.col("_stored") | F.coalesce(F.col("_order") > F.col("_first"), F.lit(False))
    tagged = tag_violations(judged, rules)
    return tagged.withColumn("accepted", F.size("reasons") == 0)


QUARANTINE_COLUMNS = [
    "batch_id", "line_no", "loaded_at", "id", "customer_id", "order_status", "total", "reasons",
]


def ingest_batches(
    spark: SparkSession, batches: DataFrame, base_orders: DataFrame, location: str
) -> DataFrame:
    """Validate ``batches`` against the base orders plus every order accepted at
    ``location`` before, and store the outcome.  Returns the decisions.

    A run's decisions are one write (``<location>/runs/run=<n>``), with accepted and
    quarantined lines apart.  Accepted orders are then appended to ``<location>/orders``:
    total rounded half up, both dates the load time.  Lines that a finished run has judged
    keep their decision, and orders that a lost run didn't get to append follow now, so
    running the same batches again adds nothing.
    """
    line = ["batch_id", "line_no"]
    judged = ingest_runs(spark, location)
    existing = base_orders.select("id").unionByName(judged.where("accepted").select("id"))
    decisions = ingest_decisions(batches.join(judged.select(line), line, "left_anti"), existing)
    ingest_output(decisions).write.partitionBy("table").parquet(f"{location}/runs/run={time.time_ns()}")

    judged = ingest_runs(spark, location)
    accepted = judged.where("table = 'orders'").withColumn("total", F.col("amount"))
    load_time = {"created_date": F.col("loaded_at"), "updated_date": F.col("loaded_at")}
    append_missing(spark, accepted, f"{location}/orders", ORDERS, load_time)
    return judged.select(*DECISION_COLUMNS).join(batches.select(line), line, "left_semi")


def ingest_output(decisions: DataFrame) -> DataFrame:
    """Decision rows as stored: batch columns, reasons, the rounded amount and
    the ``table`` (orders or quarantine) each row belongs to."""
    return decisions.select(
        *QUARANTINE_COLUMNS, "accepted",
        F.col("_amount").alias("amount"),
        F.when(F.col("accepted"), F.lit("orders")).otherwise(F.lit("quarantine")).alias("table"),
    )


QUARANTINE_SCHEMA = (
    "batch_id bigint, line_no int, loaded_at timestamp_ntz, id bigint, customer_id bigint, "
    "order_status string, total string, reasons array<string>"
)


def ingest_runs(spark: SparkSession, location: str) -> DataFrame:
    """Every judged line of the finished ingest runs at ``location``."""
    schema = f"{QUARANTINE_SCHEMA}, accepted boolean, amount decimal(10,2), table string, run bigint"
    return read_complete(spark, f"{location}/runs", "run", schema)


def appended_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders stored by the ingest runs at ``location``."""
    return read_or_empty(spark, f"{location}/orders", ORDERS.schema)


def quarantined_rows(spark: SparkSession, location: str) -> DataFrame:
    """Rows rejected by all ingest runs at ``location``, with their reasons."""
    return ingest_runs(spark, location).where("table = 'quarantine'").select(*QUARANTINE_COLUMNS)


# ------------------------------------------------------------ invoices


def issue_invoices(orders: DataFrame, invoices: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One new invoice per completed order that no invoice refers to.

    id and order_id are the order id, the number is 'INV-<id>', the amount
    the largest non-null total of the order's COMPLETED rows.
    """
    missing = completed_without_invoice(orders, invoices)
    totals = (
        orders.where(F.col("order_status") == "COMPLETED")
        .groupBy(F.col("id").alias("order_id"))
        .agg(F.max("total").alias("amount"))
    )
    return missing.join(totals, "order_id").select(
        F.col("order_id").alias("id"),
        "order_id",
        F.concat(F.lit("INV-"), F.col("order_id").cast("string")).alias("invoice_number"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        ntz(as_of).alias("created_date"),
    )


def issue_and_append(
    spark: SparkSession, orders: DataFrame, base_invoices: DataFrame, location: str,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Issue invoices against the base plus previously issued ones, append them
    to ``<location>/invoices`` and return what this run issued."""
    issued_before = read_or_empty(spark, f"{location}/invoices", INVOICES.schema)
    invoices = base_invoices.select(*INVOICES.columns).unionByName(issued_before)
    staged = f"{location}/runs/{uuid.uuid4().hex}"
    issue_invoices(orders, invoices, as_of).write.parquet(staged)
    issued = spark.read.parquet(staged)
    issued.write.mode("append").parquet(f"{location}/invoices")
    return issued


# ------------------------------------------------------------ purge


def is_purged(purge_before: str) -> Column:
    """Is an order row cancelled and older than ``purge_before``?"""
    old = (F.col("order_status") == "CANCELLED") & (F.col("created_date") < ntz(purge_before))
    return F.coalesce(old, F.lit(False))


def purge_plan(orders: DataFrame, invoices: DataFrame, purge_before: str) -> dict[str, DataFrame]:
    """Remaining orders, remaining invoices and a per-id removal summary."""
    removed = is_purged(purge_before)
    per_id = orders.groupBy("id").agg(
        F.count_if(removed).alias("removed_order_rows"),
        F.count_if(~removed).alias("_kept"),
    ).where(F.col("removed_order_rows") > 0)
    gone = per_id.where(F.col("_kept") == 0).select(F.col("id").alias("_gone"))
    invoice_counts = (
        invoices.join(gone, invoices["order_id"] == gone["_gone"], "inner")
        .groupBy(F.col("_gone").alias("id"))
        .agg(F.count(F.lit(1)).alias("removed_invoices"))
    )
    summary = per_id.join(invoice_counts, "id", "left").select(
        F.col("id").alias("order_id"),
        F.col("removed_order_rows").cast("bigint").alias("removed_order_rows"),
        F.coalesce(F.col("removed_invoices"), F.lit(0)).cast("bigint").alias("removed_invoices"),
    )
    return {
        "orders": orders.where(~removed),
        "invoices": invoices.join(gone, invoices["order_id"] == gone["_gone"], "left_anti"),
        "summary": summary,
    }


def purge(
    spark: SparkSession, orders: DataFrame, invoices: DataFrame, location: str, purge_before: str
) -> DataFrame:
    """Write the remaining invoices, then the remaining orders, then the summary."""
    plan = purge_plan(orders, invoices, purge_before)
    plan["invoices"].write.parquet(f"{location}/invoices")
    plan["orders"].write.parquet(f"{location}/orders")
    plan["summary"].write.parquet(f"{location}/summary")
    return spark.read.parquet(f"{location}/summary")


# ------------------------------------------------------------ current state


def current_order_state(orders: DataFrame) -> DataFrame:
    """One row per order id: the version with the greatest updated_date, ties broken
    by created_date, order_status, total, then customer_id; null sorts lowest."""
    ordering = [F.col(c) for c in ("updated_date", "created_date", "order_status", "total", "customer_id")]
    return latest_per_key(orders, ["id"], ordering).select(*ORDERS.columns)


def write_current_state(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Replace the stored current state at ``path`` and read it back.

    Each write adds a version and readers take the newest one, so the previous
    state stays in use until the new one is complete and a failed write loses
    nothing.  The files keep the merge's partitioning by id and are sorted by it.
    """
    current_order_state(orders).sortWithinPartitions("id").write.parquet(f"{path}/version={time.time_ns()}")
    return read_current_state(spark, path)


def read_current_state(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*ORDERS.schema, T.StructField("version", T.LongType())])
    versions = read_complete(spark, path, "version", schema)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).select(*ORDERS.columns)


# ---------------------------------------------------------------- jobs

DEFAULT_PURGE_BEFORE = "2025-09-01 00:00:00"


def order_ingest_with_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_batches(
        spark, read_table(spark, data_dir, "order_batches"), read_table(spark, data_dir, "shop_orders"),
        new_location(spark, "order_ingest"),
    )


def invoice_issuance_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return issue_and_append(
        spark, read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shop_invoices"),
        new_location(spark, "invoice_issuance"), as_of,
    )


def purge_cancelled_orders_job(
    spark: SparkSession, data_dir: str, purge_before: str = DEFAULT_PURGE_BEFORE
) -> DataFrame:
    return purge(
        spark, read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shop_invoices"),
        new_location(spark, "purge"), purge_before,
    )


def current_order_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = new_location(spark, "current_orders")
    return write_current_state(spark, read_table(spark, data_dir, "shop_orders"), location)


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

INVOICE_ISSUANCE_SQL = """
WITH missing AS (
  SELECT id FROM shop_orders WHERE order_status = 'COMPLETED'
  EXCEPT SELECT order_id FROM shop_invoices WHERE order_id IS NOT NULL
)
SELECT m.id, m.id AS order_id, 'INV-' || CAST(m.id AS VARCHAR) AS invoice_number,
  CAST(max(o.total) AS DECIMAL(10,2)) AS amount, TIMESTAMP '2026-03-30 00:00:00' AS created_date
FROM missing m JOIN shop_orders o ON o.id = m.id AND o.order_status = 'COMPLETED'
GROUP BY m.id
"""

PURGE_CANCELLED_ORDERS_SQL = """
WITH flagged AS (
  SELECT id, coalesce(order_status = 'CANCELLED' AND created_date < TIMESTAMP '2025-09-01 00:00:00', false) AS r
  FROM shop_orders
), per AS (
  SELECT id, count(*) FILTER (WHERE r) AS removed, count(*) FILTER (WHERE NOT r) AS kept
  FROM flagged GROUP BY id HAVING count(*) FILTER (WHERE r) > 0
)
SELECT per.id AS order_id, CAST(per.removed AS BIGINT) AS removed_order_rows,
  CAST(CASE WHEN per.kept = 0 THEN (SELECT count(*) FROM shop_invoices i WHERE i.order_id = per.id)
       ELSE 0 END AS BIGINT) AS removed_invoices
FROM per
"""

CURRENT_ORDER_STATE_SQL = """
SELECT id, customer_id, order_status, total, created_date, updated_date FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST,
  created_date DESC NULLS LAST, order_status DESC NULLS LAST, total DESC NULLS LAST,
  customer_id DESC NULLS LAST) = 1
"""

ORDER_INGEST_WITH_QUARANTINE_SQL = r"""
WITH v AS (
  SELECT batch_id, line_no, loaded_at, id, order_status, total, trim(total) AS t,
    id IS NULL AS null_id,
    coalesce(order_status IS NOT NULL AND order_status <> ''
             AND order_status NOT IN ('PENDING', 'PROCESSING', 'COMPLETED', 'CANCELLED'), false) AS invalid_status,
    CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN round(TRY_CAST(trim(total) AS DECIMAL(38,18)), 2) END AS amount
  FROM order_batches
), w AS (
  SELECT *,
    NOT (total IS NULL OR t = '' OR coalesce(abs(amount) < 100000000, false)) AS bad_total,
    coalesce(abs(amount) < 100000000 AND amount < 0, false) AS negative_total
  FROM v
), r AS (
  SELECT batch_id, id, count(*) > 1 AS repeated FROM w WHERE id IS NOT NULL GROUP BY batch_id, id
), s AS (SELECT DISTINCT id FROM shop_orders), j AS (
  SELECT w.*, coalesce(r.repeated, false) AS repeated, s.id IS NOT NULL AS stored
  FROM w LEFT JOIN r ON r.batch_id = w.batch_id AND r.id = w.id LEFT JOIN s ON s.id = w.id
), f AS (
  SELECT id, loaded_at AS f_loaded, batch_id AS f_batch FROM j
  WHERE id IS NOT NULL AND NOT invalid_status AND NOT bad_total AND NOT negative_total AND NOT repeated
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_id) = 1
), k AS (
  SELECT j.*, j.stored OR coalesce(j.loaded_at > f.f_loaded OR (j.loaded_at = f.f_loaded AND j.batch_id > f.f_batch),
                                   false) AS key_exists
  FROM j LEFT JOIN f ON f.id = j.id
), x AS (
  SELECT batch_id, line_no, list_sort(list_filter([
    CASE WHEN bad_total THEN 'bad_total' END, CASE WHEN invalid_status THEN 'invalid_status' END,
    CASE WHEN key_exists THEN 'key_exists' END, CASE WHEN repeated THEN 'key_repeated' END,
    CASE WHEN negative_total THEN 'negative_total' END, CASE WHEN null_id THEN 'null_id' END],
    lambda r: r IS NOT NULL)) AS reasons
  FROM k
)
SELECT batch_id, line_no, len(reasons) = 0 AS accepted, reasons FROM x
"""
