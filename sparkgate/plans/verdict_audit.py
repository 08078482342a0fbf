"""Did the gate record what the data shows?

For each run and stage, the status that the stage's inputs give stands beside the one in the
run's log and the one in the stored check results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.plans import gate, hosts, load_test, logs
from sparkgate.sources.tables import read_table


def verdict_audit(computed: DataFrame, logged: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare three (run_id, stage, status) tables for the runs of ``computed`` and stages A to D.

    FALSE_PASS: recorded as passed, but the data doesn't say so.  FALSE_FAIL: recorded as
    failed, but the data passes.  AGREED: all three say the same.  INCOMPLETE: anything else.
    """
    sides = {"computed": computed, "logged": logged, "stored": stored}
    rows = None
    for name, side in sides.items():
        part = side.where(F.col("stage").isin(*gate.STAGES)).select(
            "run_id", "stage", *(F.when(F.lit(name == other), F.col("status")).alias(other) for other in sides)
        )
        rows = part if rows is None else rows.unionByName(part)
    # One row per side, run and stage at most: an aggregate lines them up without joins.
    lined_up = rows.groupBy("run_id", "stage").agg(*(F.max(name).alias(name) for name in sides)).where("computed is not null")
    status = {name: F.coalesce(F.col(name), F.lit("PENDING")) for name in sides}
    recorded = lambda value: (F.col("logged") == value) | (F.col("stored") == value)
    finding = (
        F.when((F.col("computed") != "PASS") & recorded("PASS"), "FALSE_PASS")
        .when((F.col("computed") == "PASS") & recorded("FAIL"), "FALSE_FAIL")
        .when((F.col("computed") == F.col("logged")) & (F.col("logged") == F.col("stored")), "AGREED")
        .otherwise("INCOMPLETE")
    )
    return lined_up.withColumns(status).withColumn("finding", finding)


def verdict_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate stages whose logged or stored status disagrees with the data."""
    t = lambda name: read_table(spark, data_dir, name)
    log = t("run_log")
    results = gate.gate_results(
        log, t("probes"), t("host_metrics"), t("api_exchanges"), t("shop_orders"), t("shop_invoices"), t("load_samples")
    )
    timeline = logs.stage_timeline(logs.run_log_parse(log))
    return verdict_audit(gate.stage_status(results), timeline, gate.stage_status(t("gate_checks")))


VERDICT_AUDIT_SQL = f"""
WITH computed AS (
  SELECT run_id, 'A' AS stage, status FROM ({hosts.INFRA_HEALTH_STAGE_SQL})
  UNION ALL SELECT run_id, 'B', status FROM ({gate.API_INTEGRITY_STAGE_SQL})
  UNION ALL SELECT run_id, 'C', status FROM ({gate.ORDER_CONSISTENCY_STAGE_SQL})
  UNION ALL SELECT run_id, 'D', status FROM ({load_test.LOAD_SLA_STAGE_SQL})
), logged AS ({logs.STAGE_TIMELINE_SQL}), stored AS ({gate.STAGE_STATUS_SQL}),
grid AS (SELECT DISTINCT run_id, unnest(['A', 'B', 'C', 'D']) AS stage FROM run_log),
j AS (
  SELECT g.run_id, g.stage, coalesce(c.status, 'PENDING') AS computed, coalesce(l.status, 'PENDING') AS logged,
    coalesce(s.status, 'PENDING') AS stored
  FROM grid g LEFT JOIN computed c USING (run_id, stage) LEFT JOIN logged l USING (run_id, stage)
  LEFT JOIN stored s USING (run_id, stage)
)
SELECT *, CASE WHEN computed <> 'PASS' AND 'PASS' IN (logged, stored) THEN 'FALSE_PASS'
  WHEN computed = 'PASS' AND 'FAIL' IN (logged, stored) THEN 'FALSE_FAIL'
  WHEN computed = logged AND logged = stored THEN 'AGREED' ELSE 'INCOMPLETE' END AS finding
FROM j
"""
