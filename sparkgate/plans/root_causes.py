"""Why the stages of a gate run failed.

Every stage gives its evidence in one form: run, stage, cause, what the cause concerns and
how many events stand behind it.  A cause is listed only where it applies, and a stage
fails exactly if it has one.  Causes are found for all runs at once, each from the tables
that its stage reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.plans import api, consistency, gate, hosts, load_test, logs
from sparkgate.sources.tables import read_table


def evidence(rows: DataFrame, stage: str, cause: Column | str, subject: Column | str, events: Column) -> DataFrame:
    """One row per cause; texts given as ``str`` are values, not column names."""
    text = lambda value: F.lit(value) if isinstance(value, str) else value
    return rows.select(
        "run_id", F.lit(stage).alias("stage"), text(cause).alias("cause"), text(subject).cast("string").alias("subject"),
        F.coalesce(events, F.lit(0)).cast("bigint").alias("events"),
    )


def unreachable(runs: DataFrame, probes: DataFrame, target: str, stage: str) -> DataFrame:
    """Runs without a successful probe of ``target``, and how often it was tried."""
    tried = probes.where(F.col("target") == target).groupBy("run_id").agg(
        F.count("*").alias("tries"), F.max(F.coalesce("ok", F.lit(False))).alias("up")
    )
    down = runs.join(tried, "run_id", "left").where(~F.coalesce("up", F.lit(False)))
    return evidence(down, stage, "unreachable", target, F.col("tries"))


def infra_causes(log: DataFrame, probes: DataFrame, metrics: DataFrame) -> list[DataFrame]:
    windows = logs.run_windows(logs.run_log_parse(log))
    breaches = hosts.breaches_per_run(windows, metrics, ["host"])
    return [unreachable(windows.select("run_id"), probes, "database", "A")] + [
        evidence(breaches.where(F.col(f"{rule}_breaches") > 0), "A", rule, F.col("host"), F.col(f"{rule}_breaches"))
        for rule in ("disk", "memory")
    ]


def api_causes(log: DataFrame, probes: DataFrame, exchanges: DataFrame) -> list[DataFrame]:
    runs = log.select("run_id").distinct()
    bad = api.bad_health_calls(exchanges).groupBy("run_id", "status_code").agg(F.count("*").alias("calls"))
    unrecorded = gate.order_recorded(log).where(~F.col("order_recorded"))
    status = F.coalesce(F.col("status_code").cast("string"), F.lit("none"))
    return [
        unreachable(runs, probes, "api", "B"),
        evidence(bad.join(runs, "run_id", "left_semi"), "B", "health", status, F.col("calls")),
        evidence(unrecorded, "B", "no_order", "ORDER_ID", F.lit(0)),
    ]


def order_causes(log: DataFrame, orders: DataFrame, invoices: DataFrame) -> list[DataFrame]:
    named = logs.stored_orders_of_runs(log, orders)
    found = [evidence(named.where("outcome != 'PASS'"), "C", "order", F.col("order_text"), F.col("order_rows"))]
    missing = consistency.completed_without_invoice(orders, invoices).count()
    if missing:
        runs = log.select("run_id").distinct()
        found.append(evidence(runs, "C", "missing_invoices", "shop_invoices", F.lit(missing)))
    return found


def load_causes(log: DataFrame, samples: DataFrame, metrics: DataFrame) -> list[DataFrame]:
    summary = load_test.load_run_summary(samples).join(log.select("run_id").distinct(), "run_id", "left_semi")
    broken = summary.select("run_id", "samples", F.explode(load_test.failed_rules()).alias("rule"))
    hosts_load = hosts.failure_diagnosis(broken, log, metrics)
    return [
        evidence(broken, "D", F.col("rule"), "load_samples", F.col("samples")),
        evidence(hosts_load, "D", F.col("suggestion"), F.col("host"), F.col("readings")),
    ]


def root_cause_report(
    log: DataFrame, probes: DataFrame, metrics: DataFrame, exchanges: DataFrame,
    orders: DataFrame, invoices: DataFrame, samples: DataFrame,
) -> DataFrame:
    """(run_id, stage, cause, subject, events) for every failed stage of every run in the log."""
    causes = [
        *infra_causes(log, probes, metrics), *api_causes(log, probes, exchanges),
        *order_causes(log, orders, invoices), *load_causes(log, samples, metrics),
    ]
    return reduce(DataFrame.unionByName, causes)


def root_cause_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = "run_log probes host_metrics api_exchanges shop_orders shop_invoices load_samples"
    return root_cause_report(*(read_table(spark, data_dir, name) for name in tables.split()))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

ROOT_CAUSE_REPORT_SQL = rf"""
WITH p AS (
  SELECT run_id,
    CASE WHEN regexp_matches(line, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} - ')
         THEN TRY_STRPTIME(left(line, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM run_log
), w AS (SELECT run_id, min(ts) AS a, max(ts) AS b FROM p GROUP BY run_id),
a AS (SELECT * FROM ({hosts.INFRA_HEALTH_STAGE_SQL})), b AS (SELECT * FROM ({gate.API_INTEGRITY_STAGE_SQL})),
c AS (SELECT * FROM ({gate.ORDER_CONSISTENCY_STAGE_SQL})),
d AS (SELECT * FROM ({load_test.LOAD_SLA_STAGE_SQL}) WHERE status = 'FAIL' AND run_id IN (SELECT run_id FROM run_log)),
disk AS (SELECT host, ts FROM ({hosts.DISK_THRESHOLD_CHECK_SQL})),
memory AS (SELECT host, ts FROM ({hosts.MEMORY_THRESHOLD_CHECK_SQL})),
tries AS (SELECT run_id, target, count(*) AS n FROM probes GROUP BY run_id, target),
calls AS (
  SELECT run_id, CASE WHEN regexp_full_match(string_split(response, chr(10))[-1], '[0-9]{{1,3}}')
    THEN CAST(string_split(response, chr(10))[-1] AS INTEGER) END AS code
  FROM api_exchanges WHERE method = 'GET' AND starts_with(path, '/api/v2/health')
), load AS (
  SELECT d.run_id, h.host, count(*) AS n, avg(h.cpu_pct) AS cpu, avg(h.io_pct) AS io
  FROM d JOIN w ON w.run_id = d.run_id JOIN host_metrics h ON h.ts BETWEEN w.a AND w.b GROUP BY d.run_id, h.host
)
SELECT a.run_id, 'A' AS stage, 'unreachable' AS cause, 'database' AS subject, CAST(coalesce(n, 0) AS BIGINT) AS events
FROM a LEFT JOIN tries t ON t.run_id = a.run_id AND t.target = 'database' WHERE NOT db_available
UNION ALL SELECT w.run_id, 'A', 'disk', host, count(*) FROM w JOIN disk ON ts BETWEEN w.a AND w.b GROUP BY ALL
UNION ALL SELECT w.run_id, 'A', 'memory', host, count(*) FROM w JOIN memory ON ts BETWEEN w.a AND w.b GROUP BY ALL
UNION ALL SELECT b.run_id, 'B', 'unreachable', 'api', coalesce(n, 0)
FROM b LEFT JOIN tries t ON t.run_id = b.run_id AND t.target = 'api' WHERE NOT api_available
UNION ALL SELECT run_id, 'B', 'health', coalesce(CAST(code AS VARCHAR), 'none'), count(*) FROM calls
WHERE code IS DISTINCT FROM 200 AND run_id IN (SELECT run_id FROM run_log) GROUP BY run_id, code
UNION ALL SELECT run_id, 'B', 'no_order', 'ORDER_ID', 0 FROM b WHERE NOT order_recorded
UNION ALL SELECT e.run_id, 'C', 'order', e.order_text, (SELECT count(*) FROM shop_orders o WHERE o.id = e.order_id)
FROM ({logs.EXPECTED_STATUS_CHECK_SQL}) e WHERE e.outcome <> 'PASS'
UNION ALL SELECT run_id, 'C', 'missing_invoices', 'shop_invoices', missing_invoices FROM c WHERE missing_invoices > 0
UNION ALL SELECT run_id, 'D', unnest(failed_rules), 'load_samples', (SELECT count(*) FROM load_samples s WHERE s.run_id = d.run_id)
FROM d
UNION ALL SELECT run_id, 'D', CASE WHEN cpu > io THEN 'CPU-bound' WHEN cpu < io THEN 'I/O-bound' ELSE 'undetermined' END,
  host, n FROM load
"""
