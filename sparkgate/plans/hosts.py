"""Host health: disk and memory thresholds, probe availability, stage A and diagnosis.

Readings are judged row by row.  What happened on the hosts during each gate run comes
from ``totals_within``, which adds readings up before they meet the runs, so runs that
overlap don't multiply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.functions.hosts import disk_pct, mem_pct
from sparkgate.operators.windows import totals_within
from sparkgate.plans.logs import run_log_parse, run_windows
from sparkgate.sources.tables import read_table

DISK_LIMIT = 90
MEMORY_LIMIT = 95
OPTIONAL_TARGETS = ("report_store",)


def disk_threshold_check(metrics: DataFrame, limit: int = DISK_LIMIT) -> DataFrame:
    """Readings whose disk use is strictly above ``limit`` (90 passes, 91 fails)."""
    return metrics.select("host", "ts", disk_pct(F.col("disk_use")).alias("disk_pct")).where(
        F.col("disk_pct") > limit
    )


def memory_threshold_check(metrics: DataFrame, limit: int = MEMORY_LIMIT) -> DataFrame:
    """Readings whose rounded memory use is strictly above ``limit``."""
    return metrics.select(
        "host", "ts", mem_pct(F.col("mem_used"), F.col("mem_total")).alias("mem_pct")
    ).where(F.col("mem_pct") > limit)


def target_availability(probes: DataFrame, optional=OPTIONAL_TARGETS) -> DataFrame:
    """Per run and target: attempts, whether any succeeded, and UP / WARNING / DOWN."""
    agg = probes.groupBy("run_id", "target").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.coalesce(F.bool_or(F.coalesce(F.col("ok"), F.lit(False))), F.lit(False)).alias("available"),
    )
    status = (
        F.when(F.col("available"), "UP")
        .when(F.col("target").isin(list(optional)), "WARNING")
        .otherwise("DOWN")
    )
    return agg.withColumn("status", status)


def target_up(probes: DataFrame, target: str, out: str) -> DataFrame:
    """Per run: did any probe of ``target`` succeed?"""
    hit = (F.col("target") == target) & F.coalesce(F.col("ok"), F.lit(False))
    return probes.groupBy("run_id").agg(F.coalesce(F.bool_or(hit), F.lit(False)).alias(out))


def breaches_per_run(windows: DataFrame, metrics: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per run (and group, such as the host): disk and memory breaches inside the run's window.

    Both rules are flagged in one scan, and only readings that break one are added up.
    """
    flagged = metrics.select(
        *(groups or []), "ts",
        F.coalesce(disk_pct(F.col("disk_use")) > DISK_LIMIT, F.lit(False)).alias("_disk"),
        F.coalesce(mem_pct(F.col("mem_used"), F.col("mem_total")) > MEMORY_LIMIT, F.lit(False)).alias("_mem"),
    ).where(F.col("_disk") | F.col("_mem"))
    measures = {
        "disk_breaches": ("sum", F.col("_disk").cast("bigint")), "memory_breaches": ("sum", F.col("_mem").cast("bigint")),
    }
    return totals_within(flagged, "ts", groups or [], measures, windows, "run_id", "first_ts", "last_ts")


def infra_health_stage(log: DataFrame, probes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stage A per gate run: database reachable and no disk or memory breach during the run."""
    windows = run_windows(run_log_parse(log))
    breaches = breaches_per_run(windows, metrics)
    db = target_up(probes, "database", "db_available")
    out = windows.select("run_id").join(db, "run_id", "left").join(breaches, "run_id", "left")
    cols = {
        "db_available": F.coalesce(F.col("db_available"), F.lit(False)),
        "disk_breaches": F.coalesce(F.col("disk_breaches"), F.lit(0)).cast("bigint"),
        "memory_breaches": F.coalesce(F.col("memory_breaches"), F.lit(0)).cast("bigint"),
    }
    out = out.select("run_id", *[v.alias(k) for k, v in cols.items()])
    passed = F.col("db_available") & (F.col("disk_breaches") == 0) & (F.col("memory_breaches") == 0)
    return out.withColumn("status", F.when(passed, "PASS").otherwise("FAIL"))


def failure_diagnosis(failed_runs: DataFrame, log: DataFrame, metrics: DataFrame) -> DataFrame:
    """Host load during each failed run, with a CPU- or I/O-bound suggestion.

    ``failed_runs`` holds the run ids to diagnose (stage D failures).
    """
    windows = run_windows(run_log_parse(log)).join(failed_runs.select("run_id").distinct(), "run_id")
    measures = {"readings": ("sum", F.lit(1))}
    for name in ("cpu", "io"):
        value = F.col(f"{name}_pct")
        measures |= {f"_{name}": ("sum", value), f"_{name}_n": ("sum", F.when(value.isNotNull(), 1)), f"max_{name}": ("max", value)}
    agg = totals_within(metrics, "ts", ["host"], measures, windows, "run_id", "first_ts", "last_ts").select(
        "run_id", "host", F.col("readings").cast("bigint").alias("readings"),
        (F.col("_cpu") / F.col("_cpu_n")).alias("mean_cpu"), F.col("max_cpu").cast("int").alias("max_cpu"),
        (F.col("_io") / F.col("_io_n")).alias("mean_io"), F.col("max_io").cast("int").alias("max_io"),
    )
    suggestion = (
        F.when(F.col("mean_cpu") > F.col("mean_io"), "CPU-bound")
        .when(F.col("mean_cpu") < F.col("mean_io"), "I/O-bound")
        .otherwise("undetermined")
    )
    return agg.withColumn("suggestion", suggestion)


# ---------------------------------------------------------------- jobs


def disk_threshold_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return disk_threshold_check(read_table(spark, data_dir, "host_metrics"))


def memory_threshold_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory_threshold_check(read_table(spark, data_dir, "host_metrics"))


def target_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_availability(read_table(spark, data_dir, "probes"))


def infra_health_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return infra_health_stage(
        read_table(spark, data_dir, "run_log"),
        read_table(spark, data_dir, "probes"),
        read_table(spark, data_dir, "host_metrics"),
    )


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

_DISK = r"""
CASE WHEN regexp_full_match(regexp_replace(trim(disk_use), '%$', ''), '\s*[+-]?[0-9]+\s*')
     THEN TRY_CAST(trim(regexp_replace(trim(disk_use), '%$', '')) AS INTEGER) END
"""
_MEM = "CAST(round_even(CASE WHEN mem_total <> 0 THEN mem_used / mem_total * 100.0 END, 0) AS INTEGER)"

DISK_THRESHOLD_CHECK_SQL = f"""
SELECT host, ts, disk_pct FROM (SELECT host, ts, {_DISK} AS disk_pct FROM host_metrics)
WHERE disk_pct > 90
"""

MEMORY_THRESHOLD_CHECK_SQL = f"""
SELECT host, ts, mem_pct FROM (SELECT host, ts, {_MEM} AS mem_pct FROM host_metrics)
WHERE mem_pct > 95
"""

TARGET_AVAILABILITY_SQL = """
SELECT run_id, target, CAST(count(*) AS BIGINT) AS attempts,
  coalesce(bool_or(coalesce(ok, false)), false) AS available,
  CASE WHEN coalesce(bool_or(coalesce(ok, false)), false) THEN 'UP'
       WHEN target = 'report_store' THEN 'WARNING' ELSE 'DOWN' END AS status
FROM probes GROUP BY run_id, target
"""

INFRA_HEALTH_STAGE_SQL = rf"""
WITH p AS (
  SELECT run_id,
    CASE WHEN regexp_matches(line, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} - ')
         THEN TRY_STRPTIME(left(line, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM run_log
), w AS (SELECT run_id, min(ts) AS a, max(ts) AS b FROM p GROUP BY run_id),
disk AS (SELECT ts FROM host_metrics WHERE {_DISK} > 90),
mem AS (SELECT ts FROM host_metrics WHERE {_MEM} > 95),
db AS (SELECT run_id, bool_or(target = 'database' AND coalesce(ok, false)) AS up FROM probes GROUP BY run_id),
r AS (
  SELECT w.run_id, coalesce(db.up, false) AS db_available,
    (SELECT count(*) FROM disk WHERE disk.ts BETWEEN w.a AND w.b) AS disk_breaches,
    (SELECT count(*) FROM mem WHERE mem.ts BETWEEN w.a AND w.b) AS memory_breaches
  FROM w LEFT JOIN db ON db.run_id = w.run_id
)
SELECT run_id, db_available, CAST(disk_breaches AS BIGINT) AS disk_breaches,
  CAST(memory_breaches AS BIGINT) AS memory_breaches,
  CASE WHEN db_available AND disk_breaches = 0 AND memory_breaches = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
"""
