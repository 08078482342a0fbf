"""Disk and memory incidents of hosts, from their readings.

An incident is an unbroken series of readings above a limit.  Each hour's readings are first
merged into stretches on one side of the limit, so that only these few rows are compared
across hours.  All stretches of an incident have the same number of stretches within the
limit before them, so that number names the incident, and the next stretch within the limit
ends it.  Numbers come from ``running_count``, which spreads even one host over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.functions.hosts import disk_pct, mem_pct
from sparkgate.operators.windows import hour_of, running_count
from sparkgate.plans.hosts import _DISK, _MEM, DISK_LIMIT, MEMORY_LIMIT
from sparkgate.plans.logs import _PARSED, run_log_parse, run_windows
from sparkgate.sources.tables import read_table

INCIDENT = ["host", "rule", "started"]


def stretches(metrics: DataFrame, disk_limit: int, memory_limit: int) -> DataFrame:
    """Per host, rule and hour, successive readings on one side of the limit as one row.

    Readings without a value are ignored.  Those of one host and time count as one, with
    their greatest value.  All steps work on the readings of one host and hour, so these
    are shuffled once.
    """
    readings = (
        metrics.select(
            "host", "ts", hour_of("ts").alias("hour"),
            disk_pct(F.col("disk_use")).alias("disk"), mem_pct(F.col("mem_used"), F.col("mem_total")).alias("memory"),
        ).where("ts is not null and (disk is not null or memory is not null)")
        .repartition("host", "hour")
        .groupBy("host", "hour", "ts").agg(F.max("disk").alias("disk"), F.max("memory").alias("memory"))
    )
    so_far = Window.partitionBy("host", "hour").orderBy("ts")

    def judged(rule: str, limit: int) -> Column:
        # Readings on one side of the limit with equally many on the other side before them follow each other.
        breach = F.col(rule) > limit
        others = F.when(breach, F.count_if(~breach).over(so_far)).otherwise(F.count_if(breach).over(so_far))
        return F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("value"), breach.alias("breach"), others.alias("others"))

    rules = F.array(judged("disk", disk_limit), judged("memory", memory_limit))
    return (
        readings.select("host", "hour", "ts", rules.alias("rules")).select("host", "hour", "ts", F.inline("rules"))
        .where("value is not null").groupBy("host", "hour", "rule", "breach", "others")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("readings"), F.max("value").alias("peak"))
        .drop("hour", "others")
    )


def incidents(metrics: DataFrame, disk_limit: int = DISK_LIMIT, memory_limit: int = MEMORY_LIMIT) -> DataFrame:
    """One row per host, rule and series of breaches, with when it started and recovered."""
    breach = F.col("breach")
    numbered = running_count(stretches(metrics, disk_limit, memory_limit), ["host", "rule"], ["first"], ~breach, "n")
    series = F.when(breach, F.col("n")).otherwise(F.col("n") - 1)
    return numbered.groupBy("host", "rule", series.alias("series")).agg(
        F.min(F.when(breach, F.col("first"))).alias("started"), F.max(F.when(breach, F.col("last"))).alias("last_breach"),
        F.min(F.when(~breach, F.col("first"))).alias("recovered"), F.sum(F.when(breach, F.col("readings"))).alias("breaches"),
        F.max(F.when(breach, F.col("peak"))).alias("peak"),
    ).where("started is not null").drop("series")


def runs_during(found: DataFrame, windows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per incident, how many run windows share a moment with it; ``keep`` names further columns to return.

    These are the runs that began by its last breach, less those that had ended before it
    started.  Both numbers are running counts, so runs and incidents never meet in pairs.
    """
    columns = [*INCIDENT, *keep]
    mark = lambda side, at, order: F.struct(F.lit(side).alias("side"), F.col(at).alias("at"), F.lit(order).alias("order"))
    # At equal times, a run that begins counts and one that ends doesn't.
    of_runs = F.inline(F.array(mark(1, "first_ts", 0), mark(-1, "last_ts", 1)))
    of_incidents = F.inline(F.array(mark(1, "last_breach", 1), mark(-1, "started", 0)))
    both = found.select(*columns, F.lit(False).alias("run"), of_incidents).unionByName(
        windows.where("first_ts is not null").select(F.lit(True).alias("run"), of_runs), allowMissingColumns=True
    )
    counted = running_count(both, ["side"], ["at", "order"], F.col("run"), "n")
    return counted.where(~F.col("run")).groupBy(*columns).agg(F.sum(F.col("side") * F.col("n")).alias("runs_hit"))


def host_incidents(metrics: DataFrame, log: DataFrame) -> DataFrame:
    details = ["last_breach", "recovered", "breaches", "peak"]
    return runs_during(incidents(metrics), run_windows(run_log_parse(log)), keep=details)


def host_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each host was short of disk or memory, and how many gate runs that hit."""
    return host_incidents(read_table(spark, data_dir, "host_metrics"), read_table(spark, data_dir, "run_log"))


HOST_INCIDENTS_SQL = _PARSED + f"""
, w AS (SELECT run_id, min(ts) AS a, max(ts) AS b FROM p GROUP BY run_id),
v AS (
  SELECT host, ts, 'disk' AS rule, {_DISK} AS value, 90 AS lim FROM host_metrics
  UNION ALL SELECT host, ts, 'memory', {_MEM}, 95 FROM host_metrics
), r AS (
  SELECT host, rule, ts, max(value) AS value, max(value) > max(lim) AS breach
  FROM v WHERE value IS NOT NULL GROUP BY host, rule, ts
), n AS (
  SELECT *, count(*) FILTER (WHERE NOT breach) OVER (PARTITION BY host, rule ORDER BY ts)
    - CASE WHEN breach THEN 0 ELSE 1 END AS series FROM r
), i AS (
  SELECT host, rule, min(ts) FILTER (WHERE breach) AS started, max(ts) FILTER (WHERE breach) AS last_breach,
    min(ts) FILTER (WHERE NOT breach) AS recovered, count(*) FILTER (WHERE breach) AS breaches,
    max(value) FILTER (WHERE breach) AS peak
  FROM n GROUP BY host, rule, series HAVING count(*) FILTER (WHERE breach) > 0
)
SELECT host, rule, started, last_breach, recovered, breaches, peak,
  (SELECT count(*) FROM w WHERE w.a <= i.last_breach AND w.b >= i.started) AS runs_hit
FROM i
"""
