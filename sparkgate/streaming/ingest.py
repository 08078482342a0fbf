"""Streaming order ingest and host alerts.

Order batches: the lines of a batch may arrive over several triggers, and whether one is
accepted depends on the others.  So a trigger first stores its lines in a folder named by
its epoch, which a replay overwrites.  Then it judges, by the rules of the batch ingest, the
batches that are complete: those loaded long enough before the newest line.  A closing step
judges what is left.  Judged lines keep their decision, so stops and restarts repeat nothing.

Host alerts are stateless: each reading is judged on arrival (late readings
included) and written by the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.functions.hosts import disk_pct, mem_pct
from sparkgate.plans.hosts import DISK_LIMIT, MEMORY_LIMIT
from sparkgate.plans.loading import ORDER_INGEST_WITH_QUARANTINE_SQL, ingest_batches
from sparkgate.session import new_location
from sparkgate.sources.sinks import read_complete
from sparkgate.sources.tables import read_table
from sparkgate.streaming.sources import run_available, stream_table


def arrived_lines(spark: SparkSession, location: str, schema) -> DataFrame:
    return read_complete(spark, f"{location}/arrived", "epoch", schema).select(*schema.names)


def order_batch_writer(spark: SparkSession, base_orders: DataFrame, location: str, patience: str):
    """The ``foreachBatch`` function of the streaming ingest.

    A trigger that completes no batch only stores its lines.  One that does reads the lines
    loaded since the last such trigger, as their files' statistics tell; the first after
    a start reads all.
    """
    judged_before = None

    def process(batch: DataFrame, epoch_id: int) -> None:
        nonlocal judged_before
        batch.write.mode("overwrite").parquet(f"{location}/arrived/epoch={epoch_id}")
        lines = arrived_lines(spark, location, batch.schema)
        newest = lines.where(F.col("loaded_at") >= judged_before) if judged_before else lines
        cutoff = newest.agg((F.max("loaded_at") - F.expr(f"INTERVAL {patience}")).alias("t")).first().t
        complete = newest.where(F.col("loaded_at") < cutoff) if cutoff else newest.limit(0)
        if complete.limit(1).count():
            ingest_batches(spark, complete, base_orders, location)
            judged_before = cutoff

    return process


def start_order_ingest(
    spark: SparkSession, batches: DataFrame, base_orders: DataFrame, location: str, patience: str = "1 day"
) -> None:
    """Take in all available lines and judge the complete batches.

    ``patience`` says how long after a batch its last lines may still come.  Lines that
    come later, and the newest batches, wait for ``close_order_ingest``.
    """
    writer = batches.writeStream.foreachBatch(order_batch_writer(spark, base_orders, location, patience))
    run_available(writer, f"{location}/_checkpoint")


def close_order_ingest(spark: SparkSession, schema, base_orders: DataFrame, location: str) -> DataFrame:
    """Judge all lines that are still waiting; returns the decision on every line."""
    return ingest_batches(spark, arrived_lines(spark, location, schema), base_orders, location)


# ------------------------------------------------------------ host alerts


def host_alerts(readings: DataFrame, disk_limit: int = DISK_LIMIT, memory_limit: int = MEMORY_LIMIT) -> DataFrame:
    """One row per broken rule of each reading: host, ts, rule and observed value."""
    d = disk_pct(F.col("disk_use"))
    m = mem_pct(F.col("mem_used"), F.col("mem_total"))
    alerts = F.array_compact(
        F.array(
            F.when(d > disk_limit, F.struct(F.lit("disk").alias("rule"), d.cast("bigint").alias("observed"))),
            F.when(m > memory_limit, F.struct(F.lit("memory").alias("rule"), m.cast("bigint").alias("observed"))),
        )
    )
    return readings.select("host", "ts", F.explode(alerts).alias("_a")).select(
        "host", "ts", F.col("_a.rule").alias("rule"), F.col("_a.observed").alias("observed")
    )


def start_host_alerts(readings: DataFrame, location: str) -> None:
    writer = host_alerts(readings).writeStream.outputMode("append").format("parquet").option(
        "path", f"{location}/alerts"
    )
    run_available(writer, f"{location}/_checkpoint")


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/alerts").select("host", "ts", "rule", "observed")


# ---------------------------------------------------------------- jobs


def stream_order_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = new_location(spark, "stream_order_ingest")
    batches, orders = stream_table(spark, data_dir, "order_batches"), read_table(spark, data_dir, "shop_orders")
    start_order_ingest(spark, batches, orders, location)
    return close_order_ingest(spark, batches.schema, orders, location)


def stream_host_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = new_location(spark, "stream_host_alerts")
    start_host_alerts(stream_table(spark, data_dir, "host_metrics"), location)
    return read_alerts(spark, location)


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

_DISK = r"""
CASE WHEN regexp_full_match(regexp_replace(trim(disk_use), '%$', ''), '\s*[+-]?[0-9]+\s*')
     THEN TRY_CAST(trim(regexp_replace(trim(disk_use), '%$', '')) AS INTEGER) END
"""
_MEM = "CAST(round_even(CASE WHEN mem_total <> 0 THEN mem_used / mem_total * 100.0 END, 0) AS INTEGER)"

STREAM_HOST_ALERTS_SQL = f"""
SELECT host, ts, 'disk' AS rule, CAST({_DISK} AS BIGINT) AS observed FROM host_metrics WHERE {_DISK} > 90
UNION ALL
SELECT host, ts, 'memory', CAST({_MEM} AS BIGINT) FROM host_metrics WHERE {_MEM} > 95
"""

# The final decisions equal the batch ingest's.
STREAM_ORDER_INGEST_SQL = ORDER_INGEST_WITH_QUARANTINE_SQL
