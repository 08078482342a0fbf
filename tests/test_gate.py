"""Gate roll-up, results store, validation suite and custom stages."""

from __future__ import annotations

import math
import os

from sparkgate.plans import gate
from sparkgate.session import new_location
from sparkgate.sources.sinks import CHECK_RESULTS_SCHEMA, read_results, write_results
from sparkgate.sources.tables import read_table


def _results(spark, rows):
    """Check-result rows made up for the tests."""
    return spark.createDataFrame(
        [(r, s, "c", st, None, None) for r, s, st in rows], CHECK_RESULTS_SCHEMA
    )


def test_pending_stage_rejects_without_failed_stage(spark):
    checks = _results(spark, [(1, "A", "PASS"), (1, "B", "pass "), (1, " D", "INFO")])
    status = {(r.run_id, r.stage): r.status for r in gate.stage_status(checks).collect()}
    assert status == {(1, "A"): "PASS", (1, "B"): "PASS", (1, "C"): "PENDING", (1, "D"): "PASS"}
    decision = gate.gate_decision(gate.stage_status(checks)).collect()[0]
    assert (decision.decision, decision.failed_stages) == ("REJECTION", "")


def test_report_names_failed_stages(spark):
    # A run shaped like the legacy saved log: all four stages failed.
    checks = _results(spark, [(7, s, "FAIL") for s in "DCBA"] + [(8, s, "PASS") for s in "ABCD"])
    reports = {r.run_id: r.report for r in gate.gate_report_text(gate.stage_status(checks)).collect()}
    assert reports[7] == (
        "Validation Report\nStage A: FAIL\nStage B: FAIL\nStage C: FAIL\nStage D: FAIL\n"
        "FINAL DECISION: REJECTION - A B C D Failure(s)"
    )
    assert reports[8].endswith("Stage D: PASS\nFINAL DECISION: APPROVAL")


def test_results_store_replaces_only_rewritten_run(spark):
    location = new_location(spark, "results-test")
    first = _results(spark, [(1, "A", "PASS"), (1, "B", "FAIL"), (2, "A", "PASS")])
    write_results(first, location)
    write_results(_results(spark, [(1, "A", "FAIL")]), location)
    got = sorted((r.run_id, r.stage, r.status) for r in read_results(spark, location).collect())
    assert got == [(1, "A", "FAIL"), (2, "A", "PASS")]
    # Many runs share a bucket folder; rewriting one keeps its neighbours.
    many = _results(spark, [(r, "B", "PASS") for r in range(10, 400)])
    write_results(many, location)
    write_results(_results(spark, [(11, "B", "FAIL"), (11, "C", "PASS")]), location)
    rows = read_results(spark, location).collect()
    assert len(rows) == 2 + 390 - 1 + 2
    assert sorted((r.stage, r.status) for r in rows if r.run_id == 11) == [("B", "FAIL"), ("C", "PASS")]
    one = read_results(spark, location, run_id=11).collect()
    assert len(one) == 2


def test_check_results_store_round_trip(spark, sf001):
    stored = gate.check_results_store_job(spark, sf001).collect()
    source = read_table(spark, sf001, "gate_checks").collect()

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, stored), key=str) == sorted(map(key, source), key=str)


def test_validation_suite_isolates_errors(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    invoices = read_table(spark, sf001, "shop_invoices")
    # A copy without created_date, so the recent_orders check cannot be computed.
    kept = orders.drop("created_date")
    broken = spark.createDataFrame(kept.toPandas(), kept.schema)
    rows = {r.check_name: r for r in gate.validation_suite(
        spark, broken, invoices, read_table(spark, sf001, "shop_customers"), run_id=5).collect()}
    assert set(rows) == {"order_status", "consistency", "integrity", "recent_orders", "recent_invoices"}
    assert rows["recent_orders"].status == "FAIL" and rows["recent_orders"].detail.startswith("error")
    assert rows["recent_invoices"].status == "INFO"
    assert all(r.stage == "C" and r.run_id == 5 for r in rows.values())


def test_validation_suite_job_counts(spark, sf001):
    import duckdb

    rows = {r.check_name: r for r in gate.validation_suite_job(spark, sf001, run_id=3).collect()}
    orders = os.path.join(sf001, "shop_orders.parquet")
    n = duckdb.sql(f"SELECT count(*) FROM '{orders}' WHERE created_date >= TIMESTAMP '2026-03-29'").fetchall()[0][0]
    assert rows["recent_orders"].observed == n
    assert rows["consistency"].status == ("PASS" if rows["consistency"].observed == 0 else "FAIL")


def test_custom_stage_counts_toward_verdict(spark):
    checks = _results(spark, [(1, s, "PASS") for s in "ABCD"] + [(2, s, "PASS") for s in "ABC"]
                      + [(2, "D", "bogus")])
    combined = gate.with_custom_stage(checks, gate.unknown_status_rows, "E", "known_status")
    decisions = {r.run_id: (r.decision, r.failed_stages)
                 for r in gate.gate_decision(gate.stage_status(combined)).collect()}
    assert decisions == {1: ("APPROVAL", ""), 2: ("REJECTION", "D E")}


def test_release_gate_verdict_shape(spark, sf001):
    out = gate.release_gate_verdict_job(spark, sf001)
    rows = out.collect()
    runs = read_table(spark, sf001, "run_log").select("run_id").distinct().count()
    assert len(rows) == runs
    for r in rows:
        assert r.decision in ("APPROVAL", "REJECTION")
        assert r.report.startswith("Validation Report\n")
        failed = [s for s in "ABCD" if getattr(r, f"stage_{s.lower()}") == "FAIL"]
        assert all(s in r.failed_stages.split() for s in failed)


def test_run_gate_keeps_evidence_and_decides_from_it(spark, sf001):
    t = lambda name: read_table(spark, sf001, name)
    location = new_location(spark, "gate-evidence")
    decided = gate.run_gate(spark, location, t("run_log"), t("probes"), t("host_metrics"),
                            t("api_exchanges"), t("shop_orders"), t("shop_invoices"), t("load_samples"))
    evidence = read_results(spark, location)
    runs = t("run_log").select("run_id").distinct().count()
    assert decided.count() == runs
    assert evidence.where("stage IN ('A', 'B', 'C')").count() == 3 * runs
    assert evidence.where("detail IS NULL").count() == 0
    computed = gate.release_gate_verdict(t("run_log"), t("probes"), t("host_metrics"), t("api_exchanges"),
                                         t("shop_orders"), t("shop_invoices"), t("load_samples"))
    want = sorted((r.run_id, r.decision, r.failed_stages) for r in computed.collect())
    got = sorted((r.run_id, r.decision, r.failed_stages) for r in decided.collect())
    assert got == want
