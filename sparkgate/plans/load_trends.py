"""Load tests over time: regressions from run to run, and samples that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.plans.load_test import ENDPOINT_REPORT_SQL, MAX_ERROR_PCT, MAX_MEAN_MS, endpoint_report
from sparkgate.session import new_location
from sparkgate.sources.tables import read_table

#: How long a streaming watermark waits for late samples by default, in minutes.
WATERMARK_MINUTES = 10
#: Load levels are compared in bands of so many concurrent users.
USERS_PER_BAND = 10
MOST_MS = (1 << 63) - 1


def load_regression_report(samples: DataFrame) -> DataFrame:
    """Each run's endpoints and total beside the nearest earlier run that has them.

    Runs are in order of their first sample, ties by run_id; runs without any
    sample time are left out.  The window sees one row per run and endpoint.
    """
    starts = samples.groupBy("run_id").agg(F.min("time_stamp").alias("started")).where("started is not null")
    earlier = Window.partitionBy("label").orderBy("started", "run_id")
    figures = ("p95", "error_pct", "rate")
    compared = (
        endpoint_report(samples).select("run_id", "label", *figures).join(starts, "run_id")
        .withColumns({f"previous_{c}": F.lag(c).over(earlier) for c in ("run_id", *figures)})
    )
    return compared.select(
        "run_id", "label", "previous_run_id", "p95", "previous_p95",
        F.when(F.col("previous_p95") != 0, F.col("p95") / F.col("previous_p95")).alias("p95_ratio"),
        "error_pct", "previous_error_pct", "rate", "previous_rate",
    )


def load_regression_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a load-test run became slower or less reliable than the one before."""
    return load_regression_report(read_table(spark, data_dir, "load_samples"))


def late_sample_report(arrivals: DataFrame, watermark_minutes: float = WATERMARK_MINUTES) -> DataFrame:
    """Per run: late samples, how late, and the share a watermark would drop.

    A sample is late by the newest time stamp that arrived before it, of any run,
    less its own.  The arrivals are written in ranges of their order; the newest time
    stamp before a range comes from one row per range, so no task sees all arrivals.
    """
    spark, order = arrivals.sparkSession, ("arrived_at", "arrival_id")
    path = new_location(spark, "arrivals")
    (
        arrivals.select("run_id", "time_stamp", *order).repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id()).write.parquet(path)
    )
    ranged = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy("part").agg(F.max("time_stamp").alias("newest")).select(
        "part", F.max("newest").over(before).alias("base")
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    newest, own = F.greatest("base", "newest"), F.col("time_stamp")
    lateness = F.when(newest > own, F.coalesce(F.try_subtract(newest, own), F.lit(MOST_MS))).when(own.isNotNull(), 0)
    judged = (
        ranged.withColumn("newest", F.max("time_stamp").over(within)).join(bases, "part")
        .select("run_id", lateness.alias("lateness"))
    )
    return judged.groupBy("run_id").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("lateness") > 0).alias("late_samples"),
        F.count_if(F.col("lateness") > watermark_minutes * 60_000).alias("dropped_samples"),
        F.max("lateness").alias("max_lateness_ms"),
    ).select(
        "run_id", "samples", "late_samples", "dropped_samples",
        (F.col("dropped_samples") * 100.0 / F.col("samples")).cast("double").alias("dropped_pct"), "max_lateness_ms",
    )


def late_sample_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a ten-minute watermark would drop of each run's samples."""
    return late_sample_report(read_table(spark, data_dir, "sample_arrivals"))


def load_capacity_report(
    samples: DataFrame, band: int = USERS_PER_BAND, max_mean_ms: float = MAX_MEAN_MS, max_error_pct: float = MAX_ERROR_PCT
) -> DataFrame:
    """Per endpoint, how many concurrent users it bears within the service levels, over all runs.

    Load levels form bands of ``band`` users, named by their upper end.  ``capacity`` is the
    highest band tested below the first one that breaks a level, null if the lowest does;
    ``breaks_at`` is that first band, with its figures.  Samples without a user count are left out.
    """
    levels = samples.where("all_threads is not null").groupBy(
        "label", (F.ceil(F.col("all_threads") / band) * band).cast("int").alias("users")
    ).agg(F.avg("elapsed").alias("mean_ms"), (F.count_if(~F.col("success")) * 100.0 / F.count("*")).alias("error_pct"))
    broken = (F.col("mean_ms") > max_mean_ms) | (F.col("error_pct") > max_error_pct)
    # One row per endpoint and band is left, so an endpoint's bands fit one sorted window.
    below = Window.partitionBy("label").orderBy("users")
    judged = levels.withColumn("_broken", F.coalesce(broken, F.lit(False))).withColumn("_breaks", F.count_if("_broken").over(below))
    first = F.when(F.col("_broken") & (F.col("_breaks") == 1), F.struct("users", "mean_ms", "error_pct"))
    return judged.groupBy("label").agg(
        F.max("users").alias("tested"), F.max(F.when(F.col("_breaks") == 0, F.col("users"))).alias("capacity"), F.max(first).alias("_first")
    ).select(
        "label", "tested", "capacity", F.col("_first.users").alias("breaks_at"), "_first.mean_ms", "_first.error_pct"
    )


def load_capacity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many concurrent users each endpoint bears."""
    return load_capacity_report(read_table(spark, data_dir, "load_samples"))


LOAD_CAPACITY_REPORT_SQL = """
WITH l AS (
  SELECT label, CAST(ceil(all_threads / 10.0) * 10 AS INTEGER) AS users, avg(elapsed) AS mean_ms,
    count(*) FILTER (WHERE NOT success) * 100.0 / count(*) AS error_pct
  FROM load_samples WHERE all_threads IS NOT NULL GROUP BY ALL
), f AS (SELECT label, min(users) AS breaks_at FROM l WHERE mean_ms > 500 OR error_pct > 1 GROUP BY label)
SELECT l.label, max(l.users) AS tested, max(l.users) FILTER (WHERE f.breaks_at IS NULL OR l.users < f.breaks_at) AS capacity,
  max(f.breaks_at) AS breaks_at, max(l.mean_ms) FILTER (WHERE l.users = f.breaks_at) AS mean_ms,
  max(l.error_pct) FILTER (WHERE l.users = f.breaks_at) AS error_pct
FROM l LEFT JOIN f ON f.label = l.label GROUP BY l.label
"""

LOAD_REGRESSION_REPORT_SQL = f"""
WITH report AS ({ENDPOINT_REPORT_SQL}),
starts AS (SELECT run_id, min(time_stamp) AS started FROM load_samples GROUP BY run_id),
compared AS (
  SELECT run_id, label, lag(run_id) OVER w AS previous_run_id, p95, lag(p95) OVER w AS previous_p95,
    error_pct, lag(error_pct) OVER w AS previous_error_pct, rate, lag(rate) OVER w AS previous_rate
  FROM report JOIN starts USING (run_id) WHERE started IS NOT NULL
  WINDOW w AS (PARTITION BY label ORDER BY started, run_id)
)
SELECT run_id, label, previous_run_id, p95, previous_p95,
  CASE WHEN previous_p95 <> 0 THEN p95 / previous_p95 END AS p95_ratio,
  error_pct, previous_error_pct, rate, previous_rate
FROM compared
"""

LATE_SAMPLE_REPORT_SQL = """
WITH seen AS (
  SELECT run_id, time_stamp, max(time_stamp) OVER (
    ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sample_arrivals
), late AS (
  SELECT run_id, CASE WHEN time_stamp IS NOT NULL
    THEN greatest(coalesce(newest, time_stamp) - time_stamp, 0) END AS lateness
  FROM seen
)
SELECT run_id, count(*) AS samples, count(*) FILTER (WHERE lateness > 0) AS late_samples,
  count(*) FILTER (WHERE lateness > 600000) AS dropped_samples,
  100.0 * count(*) FILTER (WHERE lateness > 600000) / count(*) AS dropped_pct, max(lateness) AS max_lateness_ms
FROM late GROUP BY run_id
"""
