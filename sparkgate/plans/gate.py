"""The release gate: stage statuses, the verdict, reports and the stage jobs.

Check outcomes are rows ``(run_id, stage, check_name, status, observed,
detail)``.  A stage FAILs if any of its checks failed, is PENDING if none
ran, and PASSes otherwise; a run is APPROVED only if every stage passed.
Stages are data, so a user's own stage counts toward the verdict like the
stock ones.  Per-run lists (failed stages, report lines) are bounded by the
number of stages of a run, never by the number of checks or rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.plans import api, consistency, hosts, integrity, load_test, logs
from sparkgate.plans.audit import DEFAULT_AS_OF, cutoff
from sparkgate.functions.numbers import strip
from sparkgate.session import new_location
from sparkgate.sources.sinks import CHECK_RESULTS_SCHEMA, read_results, write_results
from sparkgate.sources.tables import read_table

STAGES = ("A", "B", "C", "D")
NON_FAILING = ("PASS", "WARNING", "INFO")
RESULT_COLUMNS = [f.name for f in CHECK_RESULTS_SCHEMA.fields]


def stage_status(results: DataFrame, stages=STAGES) -> DataFrame:
    """PASS, FAIL or PENDING per run and stage, with the number of failed checks.

    Every run gets the declared stages plus any other stage it has rows
    for.  Stage names are trimmed; statuses are trimmed and upper-cased, and
    anything but PASS, WARNING or INFO (ERROR, null, ...) fails.
    """
    norm = results.select(
        "run_id", strip(F.col("stage")).alias("stage"), F.upper(strip(F.col("status"))).alias("_status")
    )
    failed = ~F.coalesce(F.col("_status").isin(*NON_FAILING), F.lit(False))
    per_stage = norm.groupBy("run_id", "stage").agg(
        F.count_if(failed).alias("failed_checks"), F.count(F.lit(1)).alias("_rows")
    )
    # The input is read once: per run, the stages it has rows for become a
    # small map (one entry per stage), and the declared stages are added to
    # its keys, so no second pass over the results finds the runs.
    per_run = per_stage.where(F.col("stage").isNotNull()).groupBy("run_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("stage", F.struct("failed_checks", "_rows")))
        ).alias("_m")
    )
    stages = F.array_sort(F.array_distinct(F.concat(F.array(*[F.lit(x) for x in stages]), F.map_keys("_m"))))
    full = per_run.select("run_id", "_m", F.explode(stages).alias("stage")).select(
        "run_id", "stage", F.col("_m")[F.col("stage")].alias("_s")
    )
    n_failed = F.coalesce(F.col("_s.failed_checks"), F.lit(0)).cast("bigint")
    status = F.when(n_failed > 0, "FAIL").when(F.col("_s").isNull(), "PENDING").otherwise("PASS")
    return full.select("run_id", "stage", status.alias("status"), n_failed.alias("failed_checks"))


def per_run_stages(status: DataFrame) -> DataFrame:
    """One row per run: its (stage, status) pairs sorted by stage, and whether all passed.

    The list holds one entry per stage of the run, so it stays a handful of
    entries however many checks or rows the run has.  Decision, failed
    stages and report are all derived from this one aggregate.
    """
    return status.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("stage", "status"))).alias("_stages"),
        F.bool_and(F.col("status") == "PASS").alias("_approved"),
    )


def _failed_stages() -> Column:
    return F.transform(F.filter(F.col("_stages"), lambda s: s["status"] == "FAIL"), lambda s: s["stage"])


def _decision() -> Column:
    return F.when(F.col("_approved"), "APPROVAL").otherwise("REJECTION")


def _report() -> Column:
    lines = F.transform(
        F.col("_stages"), lambda s: F.concat(F.lit("Stage "), s["stage"], F.lit(": "), s["status"])
    )
    final = F.when(F.col("_approved"), F.lit("FINAL DECISION: APPROVAL")).otherwise(
        F.concat(
            F.lit("FINAL DECISION: REJECTION - "),
            F.array_join(F.transform(_failed_stages(), lambda s: F.concat(s, F.lit(" "))), ""),
            F.lit("Failure(s)"),
        )
    )
    return F.array_join(F.concat(F.array(F.lit("Validation Report")), lines, F.array(final)), "\n")


def gate_decision(status: DataFrame) -> DataFrame:
    """APPROVAL when every stage of a run passed; otherwise REJECTION naming the FAIL stages."""
    return per_run_stages(status).select(
        "run_id", _decision().alias("decision"), F.array_join(_failed_stages(), " ").alias("failed_stages")
    )


def gate_report_text(status: DataFrame) -> DataFrame:
    """One plain-text report per run: a line per stage, then the decision."""
    return per_run_stages(status).select("run_id", _report().alias("report"))


def stage_failure_rates(status: DataFrame) -> DataFrame:
    """Across runs: how often each stage failed or never finished."""
    return status.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("failed_runs"),
        F.count_if(F.col("status") == "PENDING").cast("bigint").alias("pending_runs"),
    ).withColumn("fail_pct", F.col("failed_runs") * 100.0 / F.col("runs"))


# ------------------------------------------------------------ stage jobs


def order_recorded(log: DataFrame) -> DataFrame:
    """Per run: does its log record an order id?"""
    marker = F.col("line").contains(logs.ORDER_MARKER) & (logs.marker_text(F.col("line")) != "")
    return log.groupBy("run_id").agg(F.coalesce(F.bool_or(marker), F.lit(False)).alias("order_recorded"))


def api_integrity_stage(log: DataFrame, probes: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Stage B per gate run: API reachable, health calls answer 200, an order id recorded."""
    runs = order_recorded(log)
    health = api.bad_health_calls(exchanges).groupBy("run_id").agg(F.count(F.lit(1)).alias("bad_health_calls"))
    up = hosts.target_up(probes, "api", "api_available")
    out = runs.join(up, "run_id", "left").join(health, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("api_available"), F.lit(False)).alias("api_available"),
        F.coalesce(F.col("bad_health_calls"), F.lit(0)).cast("bigint").alias("bad_health_calls"),
        "order_recorded",
    )
    ok = F.col("api_available") & (F.col("bad_health_calls") == 0) & F.col("order_recorded")
    return out.withColumn("status", F.when(ok, "PASS").otherwise("FAIL"))


def order_consistency_stage(log: DataFrame, orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Stage C per gate run: its order stored once as COMPLETED, and no completed
    order lacks an invoice (a count over the whole tables, the same for every run)."""
    missing = consistency.completed_without_invoice(orders, invoices).count()
    checked = logs.expected_status_check(log, orders)
    ok = (F.col("order_outcome") == "PASS") & (F.col("missing_invoices") == 0)
    return checked.select(
        "run_id",
        F.col("outcome").alias("order_outcome"),
        F.lit(missing).cast("bigint").alias("missing_invoices"),
    ).withColumn("status", F.when(ok, "PASS").otherwise("FAIL"))


def as_results(
    stage_rows: DataFrame, stage: str, check_name: str,
    observed: Column | None = None, detail: Column | None = None,
) -> DataFrame:
    """Turn per-run stage rows (run_id, status, ...) into check-result rows,
    keeping the figures behind the status as observed value and detail."""
    return stage_rows.select(
        "run_id",
        F.lit(stage).alias("stage"),
        F.lit(check_name).alias("check_name"),
        "status",
        (observed if observed is not None else F.lit(None)).cast("double").alias("observed"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def gate_results(
    log: DataFrame, probes: DataFrame, metrics: DataFrame, exchanges: DataFrame,
    orders: DataFrame, invoices: DataFrame, samples: DataFrame, stored: DataFrame | None = None,
) -> DataFrame:
    """Check-result rows of the whole gate for every run of the log: stages A
    to D computed from their inputs, plus any stored results of those runs."""
    runs = log.select("run_id").distinct()
    c = F.col
    computed = [
        as_results(
            hosts.infra_health_stage(log, probes, metrics), "A", "infra_health",
            c("disk_breaches") + c("memory_breaches"),
            F.format_string("database %s, disk breaches %d, memory breaches %d",
                            F.when(c("db_available"), "up").otherwise("down"),
                            c("disk_breaches"), c("memory_breaches")),
        ),
        as_results(
            api_integrity_stage(log, probes, exchanges), "B", "api_integrity", c("bad_health_calls"),
            F.format_string("api %s, bad health calls %d, order recorded %s",
                            F.when(c("api_available"), "up").otherwise("down"),
                            c("bad_health_calls"), c("order_recorded").cast("string")),
        ),
        as_results(
            order_consistency_stage(log, orders, invoices), "C", "order_consistency",
            c("missing_invoices"),
            F.format_string("order %s, completed orders without invoice %d",
                            c("order_outcome"), c("missing_invoices")),
        ),
        as_results(
            load_test.load_sla_stage(samples).join(runs, "run_id", "left_semi"), "D", "load_sla",
            F.size("failed_rules"),
            F.concat(F.lit("failed rules: "), F.array_join("failed_rules", ", ")),
        ),
    ]
    if stored is not None:
        computed.append(stored.select(*RESULT_COLUMNS).join(runs, "run_id", "left_semi"))
    return reduce(DataFrame.unionByName, computed)


def verdict(status: DataFrame) -> DataFrame:
    """Per run: the status of stages A to D, the decision, failed stages and report."""

    def stage_of(name: str) -> Column:
        match = F.filter(F.col("_stages"), lambda s: s["stage"] == name)
        return F.try_element_at(match, F.lit(1))["status"]

    return per_run_stages(status).select(
        "run_id",
        *[stage_of(s).alias(f"stage_{s.lower()}") for s in STAGES],
        _decision().alias("decision"),
        F.array_join(_failed_stages(), " ").alias("failed_stages"),
        _report().alias("report"),
    )


def release_gate_verdict(
    log: DataFrame, probes: DataFrame, metrics: DataFrame, exchanges: DataFrame,
    orders: DataFrame, invoices: DataFrame, samples: DataFrame, stored: DataFrame | None = None,
) -> DataFrame:
    """The whole gate per run of the log: stages A to D from their inputs plus any
    stored check results, the decision naming failed stages, and the report."""
    results = gate_results(log, probes, metrics, exchanges, orders, invoices, samples, stored)
    return verdict(stage_status(results))


def run_gate(
    spark: SparkSession, results_path: str, log: DataFrame, probes: DataFrame, metrics: DataFrame,
    exchanges: DataFrame, orders: DataFrame, invoices: DataFrame, samples: DataFrame,
) -> DataFrame:
    """Run the gate, keep its evidence, and decide from what was kept.

    The computed check results replace the stored results of these runs in
    the results store at ``results_path`` (other runs stay); the verdict is
    then read from the store, so the decision and its evidence agree.
    """
    runs = log.select("run_id").distinct()
    write_results(gate_results(log, probes, metrics, exchanges, orders, invoices, samples), results_path)
    stored = read_results(spark, results_path).join(runs, "run_id", "left_semi")
    return verdict(stage_status(stored))


def run_health_dashboard(samples: DataFrame, checks: DataFrame) -> DataFrame:
    """Per load-tested run: load figures, SLA result, stored stage D status and decision."""
    summary = load_test.load_run_summary(samples)
    sla = load_test.sla_verdict(summary).select("run_id", (F.col("status") == "PASS").alias("sla_passed"))
    status = stage_status(checks)
    stage_d = status.where(F.col("stage") == "D").select("run_id", F.col("status").alias("stage_d_status"))
    decision = gate_decision(status).select("run_id", "decision")
    return (
        summary.select("run_id", "samples", "rate", "mean_ms", "error_pct")
        .join(sla, "run_id")
        .join(stage_d, "run_id", "left")
        .join(decision, "run_id", "left")
    )


# ------------------------------------------------- validation suite


def _outcome(spark, run_id, check_name, fn: Callable[[], tuple[str, float | None, str]]):
    try:
        status, observed, detail = fn()
    except Exception as exc:  # an erroring check becomes a FAIL row; the others still run
        status, observed, detail = "FAIL", None, f"error: {type(exc).__name__}: {exc}"
    return (run_id, "C", check_name, status, None if observed is None else float(observed), detail)


def validation_suite(
    spark: SparkSession, orders: DataFrame, invoices: DataFrame, customers: DataFrame,
    run_id: int, order_id: int = 1001, as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The stock database checks as check-result rows for one gate run.

    Each check is one small aggregate run inside its own ``try``: an error
    in one (a missing column, a bad file) becomes a FAIL row and the other
    checks still run.  Only the five result rows reach the driver.
    """

    def order_status():
        rows = (
            orders.where(F.col("id") == order_id)
            .agg(F.count(F.lit(1)).alias("n"), F.max("order_status").alias("s"))
            .first()
        )
        ok = rows.n == 1 and rows.s == "COMPLETED"
        return ("PASS" if ok else "FAIL"), None, f"order {order_id}: {rows.n} row(s), status {rows.s}"

    def consistency_check():
        n = consistency.completed_without_invoice(orders, invoices).count()
        return ("PASS" if n == 0 else "FAIL"), n, f"{n} completed order(s) without invoice"

    def integrity_check():
        rows = integrity.integrity_dashboard(orders, invoices, customers).collect()
        n = sum(r.issue_count for r in rows)
        return ("PASS" if n == 0 else "FAIL"), n, ", ".join(f"{r.issue_type}: {r.issue_count}" for r in rows)

    def recent(df, name):
        def check():
            n = df.where(F.col("created_date") >= cutoff(as_of)).count()
            return "INFO", n, f"{n} {name} created since {as_of} minus 1 day"
        return check

    checks = [
        ("order_status", order_status),
        ("consistency", consistency_check),
        ("integrity", integrity_check),
        ("recent_orders", recent(orders, "orders")),
        ("recent_invoices", recent(invoices, "invoices")),
    ]
    rows = [_outcome(spark, run_id, name, fn) for name, fn in checks]
    return spark.createDataFrame(rows, CHECK_RESULTS_SCHEMA)


# ------------------------------------------------- custom checks


def custom_check(
    runs: DataFrame, violations: DataFrame, stage: str, check_name: str, severity: str = "FAIL"
) -> DataFrame:
    """Check results of a user's check for every run.

    ``violations`` are the offending rows; if they carry ``run_id`` they
    count for that run only, otherwise for every run.  A run with violations
    gets ``severity`` (FAIL, or WARNING for a check that only warns), the
    others PASS; the observed value is the number of offending rows.
    """
    ids = runs.select("run_id").distinct()
    if "run_id" in violations.columns:
        counts = violations.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
        joined = ids.join(counts, "run_id", "left")
    else:
        total = violations.count()
        joined = ids.withColumn("_n", F.lit(total))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.select(
        "run_id", F.lit(stage).alias("stage"), F.lit(check_name).alias("check_name"),
        F.when(n > 0, F.lit(severity)).otherwise(F.lit("PASS")).alias("status"),
        n.cast("double").alias("observed"),
        F.concat(n.cast("string"), F.lit(" violating row(s)")).alias("detail"),
    )


def with_custom_stage(
    stored: DataFrame, check: Callable[[DataFrame], DataFrame], stage: str, check_name: str,
    severity: str = "FAIL",
) -> DataFrame:
    """Stored results plus a user's check, applied as ``check(stored)`` -> violating rows."""
    extra = custom_check(stored, stored.transform(check), stage, check_name, severity)
    return stored.select(*RESULT_COLUMNS).unionByName(extra)


def unknown_status_rows(stored: DataFrame) -> DataFrame:
    """Example user check: stored results whose status is not a known outcome."""
    known = F.upper(strip(F.col("status"))).isin("PASS", "FAIL", "WARNING", "INFO")
    return stored.where(~F.coalesce(known, F.lit(False))).select("run_id")


# ---------------------------------------------------------------- jobs


def _gate_checks(spark, data_dir):
    return read_table(spark, data_dir, "gate_checks")


def stage_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_status(_gate_checks(spark, data_dir))


def gate_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_decision(stage_status(_gate_checks(spark, data_dir)))


def gate_report_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_report_text(stage_status(_gate_checks(spark, data_dir)))


def stage_failure_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_failure_rates(stage_status(_gate_checks(spark, data_dir)))


def api_integrity_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_integrity_stage(
        read_table(spark, data_dir, "run_log"),
        read_table(spark, data_dir, "probes"),
        read_table(spark, data_dir, "api_exchanges"),
    )


def order_consistency_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_consistency_stage(
        read_table(spark, data_dir, "run_log"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "shop_invoices"),
    )


def release_gate_verdict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = lambda name: read_table(spark, data_dir, name)
    return release_gate_verdict(
        t("run_log"), t("probes"), t("host_metrics"), t("api_exchanges"),
        t("shop_orders"), t("shop_invoices"), t("load_samples"), t("gate_checks"),
    )


def run_health_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_health_dashboard(read_table(spark, data_dir, "load_samples"), _gate_checks(spark, data_dir))


def failure_diagnosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    status = stage_status(_gate_checks(spark, data_dir))
    failed = status.where((F.col("stage") == "D") & (F.col("status") == "FAIL")).select("run_id")
    return hosts.failure_diagnosis(
        failed, read_table(spark, data_dir, "run_log"), read_table(spark, data_dir, "host_metrics")
    )


def validation_suite_job(
    spark: SparkSession, data_dir: str, run_id: int = 1, order_id: int = 1001,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the stock checks for one run, store them by run and read that run back."""
    t = lambda name: read_table(spark, data_dir, name)
    rows = validation_suite(spark, t("shop_orders"), t("shop_invoices"), t("shop_customers"),
                            run_id, order_id, as_of)
    location = new_location(spark, "validation_suite")
    write_results(rows, location)
    return read_results(spark, location, run_id=run_id)


def check_results_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every run's results, then read the store back."""
    location = new_location(spark, "check_results")
    write_results(_gate_checks(spark, data_dir), location)
    return read_results(spark, location)


def custom_stage_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict with a user's stage E added: stored results with an unknown status fail it."""
    combined = with_custom_stage(_gate_checks(spark, data_dir), unknown_status_rows, "E", "known_status")
    return gate_decision(stage_status(combined))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

_STATUS_CTE = """
WITH norm AS (
  SELECT run_id, trim(stage) AS stage, upper(trim(status)) AS st FROM gate_checks
), per AS (
  SELECT run_id, stage, count(*) FILTER (WHERE st IS NULL OR st NOT IN ('PASS', 'WARNING', 'INFO')) AS f,
         count(*) AS n
  FROM norm GROUP BY run_id, stage
), declared AS (
  SELECT DISTINCT run_id, unnest(['A', 'B', 'C', 'D']) AS stage FROM norm
), status AS (
  SELECT coalesce(d.run_id, p.run_id) AS run_id, coalesce(d.stage, p.stage) AS stage,
    CASE WHEN coalesce(p.f, 0) > 0 THEN 'FAIL' WHEN p.n IS NULL THEN 'PENDING' ELSE 'PASS' END AS status,
    CAST(coalesce(p.f, 0) AS BIGINT) AS failed_checks
  FROM declared d FULL OUTER JOIN per p ON p.run_id = d.run_id AND p.stage = d.stage
)
"""

STAGE_STATUS_SQL = _STATUS_CTE + "SELECT * FROM status"

GATE_DECISION_SQL = _STATUS_CTE + """
SELECT run_id, CASE WHEN bool_and(status = 'PASS') THEN 'APPROVAL' ELSE 'REJECTION' END AS decision,
  coalesce(array_to_string(list_sort(list(stage) FILTER (WHERE status = 'FAIL')), ' '), '') AS failed_stages
FROM status GROUP BY run_id
"""

GATE_REPORT_TEXT_SQL = _STATUS_CTE + """
SELECT run_id,
  'Validation Report' || chr(10)
  || array_to_string(list_sort(list('Stage ' || stage || ': ' || status)), chr(10)) || chr(10)
  || CASE WHEN bool_and(status = 'PASS') THEN 'FINAL DECISION: APPROVAL'
     ELSE 'FINAL DECISION: REJECTION - '
       || coalesce(array_to_string(list_sort(list(stage || ' ') FILTER (WHERE status = 'FAIL')), ''), '')
       || 'Failure(s)' END AS report
FROM status GROUP BY run_id
"""

STAGE_FAILURE_RATES_SQL = _STATUS_CTE + """
SELECT stage, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed_runs,
  CAST(count(*) FILTER (WHERE status = 'PENDING') AS BIGINT) AS pending_runs,
  100.0 * count(*) FILTER (WHERE status = 'FAIL') / count(*) AS fail_pct
FROM status GROUP BY stage
"""

API_INTEGRITY_STAGE_SQL = r"""
WITH runs AS (
  SELECT run_id, coalesce(bool_or(contains(line, 'ORDER_ID:')
    AND replace(split_part(line, ':', 2), ' ', '') <> ''), false) AS order_recorded
  FROM run_log GROUP BY run_id
), up AS (
  SELECT run_id, bool_or(target = 'api' AND coalesce(ok, false)) AS api_available FROM probes GROUP BY run_id
), bad AS (
  SELECT run_id, count(*) AS n FROM api_exchanges
  WHERE method = 'GET' AND starts_with(path, '/api/v2/health')
    AND NOT coalesce(regexp_full_match(string_split(response, chr(10))[-1], '[0-9]{1,3}')
                     AND CAST(string_split(response, chr(10))[-1] AS INTEGER) = 200, false)
  GROUP BY run_id
)
SELECT runs.run_id, coalesce(up.api_available, false) AS api_available,
  CAST(coalesce(bad.n, 0) AS BIGINT) AS bad_health_calls, runs.order_recorded,
  CASE WHEN coalesce(up.api_available, false) AND coalesce(bad.n, 0) = 0 AND runs.order_recorded
       THEN 'PASS' ELSE 'FAIL' END AS status
FROM runs LEFT JOIN up USING (run_id) LEFT JOIN bad USING (run_id)
"""

RUN_HEALTH_DASHBOARD_SQL = load_test._SUMMARY_CTE + ", " + _STATUS_CTE.strip()[len("WITH "):] + """
, decision AS (
  SELECT run_id, CASE WHEN bool_and(status = 'PASS') THEN 'APPROVAL' ELSE 'REJECTION' END AS decision
  FROM status GROUP BY run_id
)
SELECT s.run_id, s.samples, s.rate, s.mean_ms, s.error_pct,
  coalesce(s.rate >= 100, false) AND coalesce(s.mean_ms <= 500, false) AND coalesce(s.error_pct <= 1, false)
    AS sla_passed,
  st.status AS stage_d_status, d.decision
FROM summary s LEFT JOIN status st ON st.run_id = s.run_id AND st.stage = 'D'
LEFT JOIN decision d ON d.run_id = s.run_id
"""

ORDER_CONSISTENCY_STAGE_SQL = (
    "WITH esc AS (" + logs.EXPECTED_STATUS_CHECK_SQL + "), miss AS (SELECT count(*) AS n FROM ("
    + consistency.COMPLETED_WITHOUT_INVOICE_SQL + "))"
    + """
SELECT esc.run_id, esc.outcome AS order_outcome, CAST(miss.n AS BIGINT) AS missing_invoices,
  CASE WHEN esc.outcome = 'PASS' AND miss.n = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM esc, miss
"""
)

FAILURE_DIAGNOSIS_SQL = _STATUS_CTE + r"""
, p AS (
  SELECT run_id,
    CASE WHEN regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} - ')
         THEN TRY_STRPTIME(left(line, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM run_log
), w AS (
  SELECT p.run_id, min(p.ts) AS a, max(p.ts) AS b FROM p
  WHERE p.run_id IN (SELECT run_id FROM status WHERE stage = 'D' AND status = 'FAIL')
  GROUP BY p.run_id
)
SELECT w.run_id, h.host, CAST(count(*) AS BIGINT) AS readings, avg(h.cpu_pct) AS mean_cpu,
  CAST(max(h.cpu_pct) AS INT) AS max_cpu, avg(h.io_pct) AS mean_io, CAST(max(h.io_pct) AS INT) AS max_io,
  CASE WHEN avg(h.cpu_pct) > avg(h.io_pct) THEN 'CPU-bound'
       WHEN avg(h.cpu_pct) < avg(h.io_pct) THEN 'I/O-bound' ELSE 'undetermined' END AS suggestion
FROM w JOIN host_metrics h ON h.ts BETWEEN w.a AND w.b
GROUP BY w.run_id, h.host
"""

CHECK_RESULTS_STORE_SQL = "SELECT run_id, stage, check_name, status, observed, detail FROM gate_checks"

CUSTOM_STAGE_CHECKS_SQL = (
    """
WITH combined AS (
  SELECT run_id, stage, status FROM gate_checks
  UNION ALL
  SELECT run_id, 'E',
    CASE WHEN count(*) FILTER (WHERE NOT coalesce(upper(trim(status)) IN ('PASS', 'FAIL', 'WARNING', 'INFO'),
                                                    false)) > 0 THEN 'FAIL' ELSE 'PASS' END
  FROM gate_checks GROUP BY run_id
),"""
    + _STATUS_CTE.strip()[len("WITH "):].replace("FROM gate_checks", "FROM combined")
    + """
SELECT run_id, CASE WHEN bool_and(status = 'PASS') THEN 'APPROVAL' ELSE 'REJECTION' END AS decision,
  coalesce(array_to_string(list_sort(list(stage) FILTER (WHERE status = 'FAIL')), ' '), '') AS failed_stages
FROM status GROUP BY run_id
"""
)

RELEASE_GATE_VERDICT_SQL = (
    "WITH combined AS ("
    + " SELECT run_id, 'A' AS stage, status FROM (" + hosts.INFRA_HEALTH_STAGE_SQL + ")"
    + " UNION ALL SELECT run_id, 'B', status FROM (" + API_INTEGRITY_STAGE_SQL + ")"
    + " UNION ALL SELECT run_id, 'C', status FROM (" + ORDER_CONSISTENCY_STAGE_SQL + ")"
    + " UNION ALL SELECT run_id, 'D', status FROM (" + load_test.LOAD_SLA_STAGE_SQL + ")"
    + "   WHERE run_id IN (SELECT run_id FROM run_log)"
    + " UNION ALL SELECT run_id, stage, status FROM gate_checks WHERE run_id IN (SELECT run_id FROM run_log)"
    + "),"
    + _STATUS_CTE.strip()[len("WITH "):].replace("FROM gate_checks", "FROM combined")
    + """
SELECT run_id,
  max(status) FILTER (WHERE stage = 'A') AS stage_a, max(status) FILTER (WHERE stage = 'B') AS stage_b,
  max(status) FILTER (WHERE stage = 'C') AS stage_c, max(status) FILTER (WHERE stage = 'D') AS stage_d,
  CASE WHEN bool_and(status = 'PASS') THEN 'APPROVAL' ELSE 'REJECTION' END AS decision,
  coalesce(array_to_string(list_sort(list(stage) FILTER (WHERE status = 'FAIL')), ' '), '') AS failed_stages,
  'Validation Report' || chr(10)
  || array_to_string(list_sort(list('Stage ' || stage || ': ' || status)), chr(10)) || chr(10)
  || CASE WHEN bool_and(status = 'PASS') THEN 'FINAL DECISION: APPROVAL'
     ELSE 'FINAL DECISION: REJECTION - '
       || coalesce(array_to_string(list_sort(list(stage || ' ') FILTER (WHERE status = 'FAIL')), ''), '')
       || 'Failure(s)' END AS report
FROM status GROUP BY run_id
"""
)
