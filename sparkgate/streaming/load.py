"""Load-test samples as a stream: running summaries, windowed SLA verdicts, typed copy.

Each job takes a streaming DataFrame of sample rows and a folder of its
own.  Progress and state live in ``<folder>/_checkpoint``; a stopped query
restarted on the same folder resumes from there, and its sinks are
idempotent per micro-batch (or the exactly-once file sink), so no sample is
counted or written twice.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkgate.operators.aggregates import latest_per_key
from sparkgate.plans import load_test
from sparkgate.functions.numbers import timestamp_from_millis
from sparkgate.session import new_location
from sparkgate.sources.sinks import read_complete
from sparkgate.streaming.sources import epoch_writer, run_available, stream_table

# ------------------------------------------------------------ running summary


#: After so many micro-batches the current rows are stored again in one place.
SNAPSHOT_EVERY = 20


def start_load_summary(samples: DataFrame, location: str) -> None:
    """Keep one running aggregate row per run in the state store; every
    micro-batch writes the rows it changed (update mode) to its epoch folder.

    Now and then a snapshot of all current rows follows, so that readers needn't go through
    every past update.  Snapshots are only added; an unfinished one is never read.
    """
    running = samples.groupBy("run_id").agg(*load_test.summary_measures())
    write_updates = epoch_writer({"updates": lambda batch, epoch: batch}, location)

    def write(batch: DataFrame, epoch: int) -> None:
        write_updates(batch, epoch)
        if (epoch + 1) % SNAPSHOT_EVERY == 0:
            current_rows(batch.sparkSession, location).write.parquet(f"{location}/snapshots/write={time.time_ns()}")

    run_available(running.writeStream.outputMode("update").foreachBatch(write), f"{location}/_checkpoint")


def current_rows(spark: SparkSession, location: str) -> DataFrame:
    """Per run, the row of its latest update and that update's epoch, from the newest
    snapshot and the updates after it."""
    updates = spark.read.parquet(f"{location}/updates").withColumn("epoch", F.col("epoch").cast("long"))
    schema = T.StructType([*updates.schema, T.StructField("write", T.LongType())])
    snapshots = read_complete(spark, f"{location}/snapshots", "write", schema)
    newest = snapshots.agg(F.max("write")).first()[0]
    if newest is not None:
        snapshot = snapshots.where(F.col("write") == newest).drop("write")
        last = snapshot.agg(F.max("epoch")).first()[0]
        updates = updates.where(F.col("epoch") > (-1 if last is None else last)).unionByName(snapshot)
    return latest_per_key(updates, ["run_id"], [F.col("epoch")])


def read_load_summary(spark: SparkSession, location: str) -> DataFrame:
    """The current summary: per run, the row of its latest update."""
    return load_test.finish_summary(current_rows(spark, location)).select(
        "run_id",
        F.col("samples").cast("bigint").alias("samples"),
        "duration_s", "rate", "mean_ms", "min_ms", "max_ms",
        F.col("errors").cast("bigint").alias("errors"),
        "error_pct",
    )


def stream_load_summary(spark: SparkSession, samples: DataFrame, location: str) -> DataFrame:
    start_load_summary(samples, location)
    return read_load_summary(spark, location)


# ------------------------------------------------------------ windowed SLA

DEFAULT_WINDOW = "1 minute"
DEFAULT_WATERMARK = "10 minutes"


def start_window_sla(
    samples: DataFrame, location: str, window: str = DEFAULT_WINDOW, watermark: str = DEFAULT_WATERMARK
) -> None:
    """Aggregate samples per run and tumbling event-time window.

    Every micro-batch writes the windows it changed to its epoch folder, so the
    newest windows have a verdict too.  Samples arriving behind the watermark
    (latest event time seen minus ``watermark``) are dropped and the state of
    windows behind it is freed, so state stays bounded for an endless feed.
    """
    timed = samples.where(F.col("time_stamp").isNotNull()).withColumn(
        "event_ts", timestamp_from_millis(F.col("time_stamp"))
    )
    windows = (
        timed.withWatermark("event_ts", watermark)
        .groupBy("run_id", F.window("event_ts", window).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(~F.col("success")).alias("errors"),
            F.avg("elapsed").alias("mean_ms"),
        )
        .select(
            "run_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "samples", "errors", "mean_ms",
        )
    )
    writer = windows.writeStream.outputMode("update").foreachBatch(
        epoch_writer({"windows": lambda batch, epoch: batch}, location)
    )
    run_available(writer, f"{location}/_checkpoint")


def read_window_sla(spark: SparkSession, location: str, **limits) -> DataFrame:
    """Each window's latest figures with their throughput, error share and SLA verdict."""
    try:
        updates = spark.read.parquet(f"{location}/windows")
    except AnalysisException:
        return spark.createDataFrame([], WINDOW_SLA_SCHEMA)
    windows = latest_per_key(updates, ["run_id", "window_start", "window_end"], [F.col("epoch")])
    seconds = F.unix_timestamp("window_end") - F.unix_timestamp("window_start")
    summary = windows.select(
        "run_id", "window_start", "window_end",
        F.col("samples").cast("bigint").alias("samples"),
        F.col("errors").cast("bigint").alias("errors"),
        "mean_ms",
        (F.col("samples") / seconds).alias("rate"),
        (F.col("errors") * 100.0 / F.col("samples")).alias("error_pct"),
    )
    rules = load_test.failed_rules(**limits)
    return summary.withColumn("failed_rules", rules).withColumn(
        "status", F.when(F.size("failed_rules") == 0, "PASS").otherwise("FAIL")
    )


WINDOW_SLA_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("samples", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("mean_ms", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("error_pct", T.DoubleType()),
        T.StructField("failed_rules", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
    ]
)


# ------------------------------------------------------------ typed copy

SAMPLE_COLUMNS = [
    "run_id", "ts", "time_stamp", "elapsed", "label", "response_code", "success", "bytes", "latency",
    "connect",
]
SAMPLE_TABLES = ("samples", "quarantine")


def start_sample_ingest(samples: DataFrame, location: str) -> None:
    """Copy arriving samples with a typed ``ts``; rows without run_id or label
    are quarantined.  Each micro-batch is one write to ``<location>/rows/
    epoch=<id>``, split into ``table=samples`` and ``table=quarantine``, so
    the batch is read once and a replay overwrites its own folder.

    Each task keeps a file open for either table.  Otherwise Spark would sort all rows of
    the task by table before writing them."""
    valid = F.col("run_id").isNotNull() & F.col("label").isNotNull()
    typed = samples.withColumn("ts", timestamp_from_millis(F.col("time_stamp"))).withColumn(
        "table", F.when(valid, F.lit("samples")).otherwise(F.lit("quarantine"))
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Spark begins to sort once so many files are open.  The stream has a session of its own,
        # so no other write is concerned.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(SAMPLE_TABLES) + 1)
        batch.write.mode("overwrite").partitionBy("table").parquet(f"{location}/rows/epoch={epoch_id}")

    run_available(typed.writeStream.foreachBatch(write), f"{location}/_checkpoint")


def read_samples_table(spark: SparkSession, location: str) -> DataFrame:
    rows = spark.read.option("basePath", f"{location}/rows").parquet(f"{location}/rows")
    return rows.where(F.col("table") == "samples").select(*SAMPLE_COLUMNS)


def read_sample_quarantine(spark: SparkSession, location: str) -> DataFrame:
    rows = spark.read.option("basePath", f"{location}/rows").parquet(f"{location}/rows")
    return rows.where(F.col("table") == "quarantine").drop("table", "epoch")


# ---------------------------------------------------------------- jobs


def stream_load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = new_location(spark, "stream_load_summary")
    return stream_load_summary(spark, stream_table(spark, data_dir, "load_samples"), location)


def stream_window_sla_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = new_location(spark, "stream_window_sla")
    start_window_sla(stream_table(spark, data_dir, "load_samples"), location)
    return read_window_sla(spark, location)


def stream_sample_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = new_location(spark, "stream_sample_ingest")
    start_sample_ingest(stream_table(spark, data_dir, "load_samples"), location)
    return read_samples_table(spark, location)


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

STREAM_LOAD_SUMMARY_SQL = load_test.LOAD_RUN_SUMMARY_SQL

STREAM_SAMPLE_INGEST_SQL = """
SELECT run_id, make_timestamp(time_stamp * 1000) AS ts, time_stamp, elapsed, label, response_code,
  success, bytes, latency, connect
FROM load_samples WHERE run_id IS NOT NULL AND label IS NOT NULL
"""

# When the whole table arrives in one micro-batch, no sample is late.
STREAM_WINDOW_SLA_SQL = """
WITH s AS (
  SELECT run_id, make_timestamp(time_stamp * 1000) AS ts, elapsed, success
  FROM load_samples WHERE time_stamp IS NOT NULL
), w AS (
  SELECT run_id, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
    time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
    CAST(count(*) AS BIGINT) AS samples, CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS errors,
    avg(elapsed) AS mean_ms
  FROM s GROUP BY ALL
)
SELECT run_id, window_start, window_end, samples, errors, mean_ms, samples / 60.0 AS rate,
  100.0 * errors / samples AS error_pct,
  list_sort(list_filter([
    CASE WHEN NOT coalesce(100.0 * errors / samples <= 1, false) THEN 'error_rate' END,
    CASE WHEN NOT coalesce(mean_ms <= 500, false) THEN 'mean_response' END,
    CASE WHEN NOT coalesce(samples / 60.0 >= 100, false) THEN 'throughput' END], lambda x: x IS NOT NULL))
    AS failed_rules,
  CASE WHEN coalesce(100.0 * errors / samples <= 1, false) AND coalesce(mean_ms <= 500, false)
        AND coalesce(samples / 60.0 >= 100, false) THEN 'PASS' ELSE 'FAIL' END AS status
FROM w
"""
