"""Storing orders that the API accepted but the orders table lacks, with their invoices.

An order and its invoice go to two tables, and a job can be lost between the two writes.
So a run first records what it is about to post, in one write that either exists or
doesn't.  Then it appends whatever recorded orders and invoices their tables still lack.
A later run does the same for all records, which completes a run that was cut short and
adds nothing after one that wasn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.operators.checks import below
from sparkgate.operators.joins import missing_children
from sparkgate.plans.api import exchange_parse, order_requests, response_body_parse
from sparkgate.plans.audit import DEFAULT_AS_OF, ntz
from sparkgate.session import new_location
from sparkgate.sources.sinks import append_missing, read_or_empty
from sparkgate.sources.tables import INVOICES, ORDERS, read_table

ORDERS_PATH = "/api/v2/orders"
RECORDS = "id bigint, customer_id bigint, order_status string, total decimal(10,2), invoice_number string, as_of timestamp_ntz"


def accepted_orders(exchanges: DataFrame) -> DataFrame:
    """(id, customer_id, total) of every order that a POST created.

    If several requests name one id, the one that began first counts, then the one with
    the lowest request_id.  A request that gives no customer or total has null there.
    """
    posts = exchanges.where((F.col("method") == "POST") & F.col("path").startswith(ORDERS_PATH))
    created = exchange_parse(posts).where("status_code = 201").select("request_id")
    named = response_body_parse(posts).where("id is not null").select("request_id", "id")
    first = (
        posts.select("request_id", "start_ns").join(created, "request_id").join(named, "request_id")
        .groupBy("id").agg(F.min(F.struct("start_ns", "request_id")).alias("_first"))
        .select("id", F.col("_first.request_id").alias("request_id"))
    )
    given = order_requests(posts).select("request_id", "customer_id", "total")
    return first.join(given, "request_id", "left").select("id", "customer_id", "total")


def new_postings(exchanges: DataFrame, orders: DataFrame, invoices: DataFrame, as_of: str) -> DataFrame:
    """What is to be posted: accepted orders whose id isn't stored and whose total isn't negative.

    ``invoice_number`` is null where an invoice has the order's id, as its own or as the order it bills.
    """
    fresh = missing_children(accepted_orders(exchanges), "id", orders, "id").where(~below(F.col("total"), 0))
    taken = invoices.select(F.explode(F.array("id", "order_id")).alias("id")).where("id is not null").distinct()
    return fresh.join(taken.withColumn("_taken", F.lit(True)), "id", "left").select(
        "id", "customer_id", F.lit("COMPLETED").alias("order_status"), "total",
        F.when(F.col("_taken").isNull(), F.concat(F.lit("INV-"), F.col("id").cast("string"))).alias("invoice_number"),
        ntz(as_of).alias("as_of"),
    )


def post_accepted_orders(
    spark: SparkSession, exchanges: DataFrame, orders: DataFrame, invoices: DataFrame, location: str,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Post new orders and invoices below ``location``; returns all orders posted there.

    ``orders`` and ``invoices`` are the tables as extracted; what earlier runs appended at
    ``location`` counts as stored too.  The dates aren't given and take their default, ``as_of``.
    """
    known = {
        contract.name: base.select(*contract.columns).unionByName(read_or_empty(spark, f"{location}/{contract.name}", contract.schema))
        for contract, base in ((ORDERS, orders), (INVOICES, invoices))
    }
    recorded = read_or_empty(spark, f"{location}/postings", RECORDS)
    planned = new_postings(exchanges, known[ORDERS.name].select("id").union(recorded.select("id")), known[INVOICES.name], as_of)
    planned.write.mode("append").parquet(f"{location}/postings")

    recorded = spark.read.schema(RECORDS).parquet(f"{location}/postings")
    when = {"created_date": ntz(as_of), "updated_date": ntz(as_of)}
    append_missing(spark, recorded.drop("invoice_number", "as_of"), f"{location}/{ORDERS.name}", ORDERS, when)
    billed = recorded.where("invoice_number is not null").select(
        "id", F.col("id").alias("order_id"), "invoice_number", F.col("total").alias("amount")
    )
    append_missing(spark, billed, f"{location}/{INVOICES.name}", INVOICES, when)
    return posted_orders(spark, location)


def posted_orders(spark: SparkSession, location: str) -> DataFrame:
    """Every order posted at ``location`` as stored, with the number of its invoice."""
    orders, invoices = (read_or_empty(spark, f"{location}/{c.name}", c.schema) for c in (ORDERS, INVOICES))
    return orders.join(invoices.select("id", "invoice_number"), "id", "left").select(*ORDERS.columns, "invoice_number")


def accepted_order_posting_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    exchanges, orders, invoices = (read_table(spark, data_dir, t) for t in ("api_exchanges", "shop_orders", "shop_invoices"))
    return post_accepted_orders(spark, exchanges, orders, invoices, new_location(spark, "accepted_orders"), as_of)
