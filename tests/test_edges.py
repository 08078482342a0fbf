"""Edge rows: limits, nulls, duplicates, empty tables and odd text values.

Every row in this file is made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from sparkgate.functions.numbers import money_text
from sparkgate.plans import audit, hosts, integrity, load_test

ORDERS = (
    "id bigint, customer_id bigint, order_status string, total decimal(10,2), "
    "created_date timestamp_ntz, updated_date timestamp_ntz"
)
INVOICES = "id bigint, order_id bigint, invoice_number string, amount decimal(10,2), created_date timestamp_ntz"
CUSTOMERS = "id bigint, name string, email string"
METRICS = "host string, ts timestamp_ntz, disk_use string, mem_used bigint, mem_total bigint, cpu_pct int, io_pct int"
T0 = datetime(2026, 3, 1)


def test_disk_and_memory_limits(spark):
    rows = [
        ("h", T0, "90%", 954, 1000, 1, 1),     # disk 90 passes; memory 95.4 % passes
        ("h", T0, " 91% ", 956, 1000, 1, 1),   # disk 91 fails; memory 95.6 % fails
        ("h", T0, "91", 955, 1000, 1, 1),      # memory 95.5 % rounds half to even: 96 fails
        ("h", T0, "n/a", 945, 1000, 1, 1),     # 94.5 % rounds to 94
        ("h", T0, "", None, 1000, 1, 1),
        ("h", T0, None, 10, 0, 1, 1),          # no total: no reading
    ]
    metrics = spark.createDataFrame(rows, METRICS)
    disk = [r.disk_pct for r in hosts.disk_threshold_check(metrics).collect()]
    assert sorted(disk) == [91, 91]
    memory = sorted(r.mem_pct for r in hosts.memory_threshold_check(metrics).collect())
    assert memory == [96, 96]


def test_sla_limits_exact_and_truncated(spark):
    summary = spark.createDataFrame(
        [(1, 100.0, 500.0, 1.0), (2, 150.0, 500.9, 1.99), (3, float("nan"), None, 0.0), (4, 99.9, 10.0, 0.0)],
        "run_id bigint, rate double, mean_ms double, error_pct double",
    )
    got = {(r.run_id, r.rule): (r.passed, r.passed_truncated) for r in load_test.sla_check(summary).collect()}
    assert got[(1, "throughput")] == (True, True)
    assert got[(1, "mean_response")] == (True, True)
    assert got[(1, "error_rate")] == (True, True)
    assert got[(2, "mean_response")] == (False, True)
    assert got[(2, "error_rate")] == (False, True)
    assert got[(3, "throughput")] == (False, False)
    assert got[(3, "mean_response")] == (False, False)
    assert got[(4, "throughput")] == (False, False)
    verdict = {r.run_id: (list(r.failed_rules), r.status) for r in load_test.sla_verdict(summary).collect()}
    assert verdict[1] == ([], "PASS")
    assert verdict[2] == (["error_rate", "mean_response"], "FAIL")
    assert verdict[3] == (["mean_response", "throughput"], "FAIL")


def test_probe_retry_counts_as_up(spark):
    probes = spark.createDataFrame(
        [(1, "database", 1, False), (1, "database", 2, True), (1, "api", 1, None),
         (1, "report_store", 1, False)],
        "run_id bigint, target string, attempt int, ok boolean",
    )
    got = {r.target: (r.attempts, r.available, r.status) for r in hosts.target_availability(probes).collect()}
    assert got == {"database": (2, True, "UP"), "api": (1, False, "DOWN"),
                   "report_store": (1, False, "WARNING")}


def test_dashboard_on_empty_tables_has_four_zero_rows(spark):
    orders = spark.createDataFrame([], ORDERS)
    invoices = spark.createDataFrame([], INVOICES)
    customers = spark.createDataFrame([], CUSTOMERS)
    got = {r.issue_type: r.issue_count for r in integrity.integrity_dashboard(orders, invoices, customers).collect()}
    assert got == {"Orphaned Orders": 0, "Invalid Status": 0, "Negative Totals": 0, "Duplicate Invoices": 0}
    counts = {r.table_name: r.label for r in audit.table_row_counts(
        {"orders": orders, "invoices": invoices, "customers": customers}).collect()}
    assert counts["orders"] == "Orders count: 0"


def test_row_rules_nulls_and_duplicates(spark):
    orders = spark.createDataFrame(
        [(1, None, None, None, T0, T0), (2, 7, "completed", Decimal("0.00"), T0, T0),
         (3, 8, "", Decimal("-1.00"), T0, T0), (4, 7, "COMPLETED ", Decimal("5.00"), T0, T0)],
        ORDERS,
    )
    customers = spark.createDataFrame([(7, "", "a@x"), (8, " ", None), (9, None, None)], CUSTOMERS)
    invoices = spark.createDataFrame(
        [(1, 5, "INV-1", None, T0), (2, 5, "INV-2", None, T0), (3, 5, "INV-3", None, T0),
         (4, None, "INV-4", None, T0), (5, None, "INV-5", None, T0)],
        INVOICES,
    )
    assert sorted(r.id for r in integrity.invalid_status_rows(orders).collect()) == [2, 4]
    assert [r.id for r in integrity.negative_total_rows(orders).collect()] == [3]
    assert sorted(r.id for r in integrity.missing_required_values(customers).collect()) == [7, 9]
    assert [r.id for r in integrity.orphaned_orders(orders, customers).collect()] == [1]
    groups = {r.order_id: r.invoice_count for r in integrity.duplicate_invoice_groups(invoices).collect()}
    assert groups == {5: 3, None: 2}
    dash = {r.issue_type: r.issue_count for r in integrity.integrity_dashboard(orders, invoices, customers).collect()}
    assert dash == {"Orphaned Orders": 1, "Invalid Status": 2, "Negative Totals": 1, "Duplicate Invoices": 2}
    assert integrity.invoice_foreign_key_violations(invoices, orders).count() == 3
    keys = {(r.table_name, r.column_name, r.key_value): r.row_count
            for r in integrity.key_uniqueness_violations(customers, orders, invoices).collect()}
    assert keys == {}  # two null emails are allowed by a unique rule


def test_primary_key_rejects_null_and_repeats(spark):
    orders = spark.createDataFrame(
        [(None, 1, "PENDING", None, T0, T0), (5, 1, "PENDING", None, T0, T0), (5, 1, "PENDING", None, T0, T0)],
        ORDERS,
    )
    empty_c = spark.createDataFrame([], CUSTOMERS)
    empty_i = spark.createDataFrame([], INVOICES)
    keys = {(r.column_name, r.key_value): r.row_count
            for r in integrity.key_uniqueness_violations(empty_c, orders, empty_i).collect()}
    assert keys == {("id", None): 1, ("id", "5"): 2}


def test_money_text_rules(spark):
    texts = ["123.45", "1.005", "100000000.00", "-5.00", "", "12,50", "abc", " 42.10 ", "1e3", "NaN", None, "7.",
             "99999999.995"]
    df = spark.createDataFrame([(t,) for t in texts], "total string")
    blank, amount, fits = money_text(F.col("total"))
    got = {r.total: (r.fits, r.amount) for r in df.select("total", fits.alias("fits"), amount.alias("amount")).collect()}
    assert got["1.005"] == (True, Decimal("1.01"))
    assert got["100000000.00"][0] is False
    assert got["99999999.995"][0] is False  # rounds to 100000000.00
    assert got["-5.00"] == (True, Decimal("-5.00"))
    assert got[""] == (True, None) and got[None] == (True, None)
    assert got["12,50"][0] is False and got["abc"][0] is False and got["NaN"][0] is False
    assert got[" 42.10 "] == (True, Decimal("42.10"))
    assert got["1e3"] == (True, Decimal("1000.00"))
    assert got["7."] == (True, Decimal("7.00"))


def test_created_exactly_at_cutoff_is_an_insert(spark):
    as_of = datetime(2026, 3, 30)
    cut = datetime(2026, 3, 29)
    orders = spark.createDataFrame(
        [(1, 1, "PENDING", None, cut, cut), (2, 1, "PENDING", None, datetime(2026, 3, 1), cut),
         (3, 1, "PENDING", None, None, cut), (4, 1, "PENDING", None, datetime(2026, 5, 1), None)],
        ORDERS,
    )
    invoices = spark.createDataFrame([], INVOICES)
    customers = spark.createDataFrame([], CUSTOMERS)
    got = {r.table_name: (r.inserts_24h, r.updates_24h) for r in audit.activity_audit(
        orders, invoices, customers, as_of).collect()}
    assert got == {"ORDERS": (2, 1), "INVOICES": (0, None), "CUSTOMERS": (None, None)}
    recent = sorted(r.id for r in audit.recent_rows(orders, invoices, as_of).collect())
    assert recent == [1, 4]


def test_load_summary_nulls_and_zero_duration(spark):
    samples = spark.createDataFrame(
        [(1, 1000, 0, True), (1, 1000, None, False), (2, None, 5, True), (3, 5000, 10, True),
         (3, 6000, 1000, False)],
        "run_id bigint, time_stamp bigint, elapsed bigint, success boolean",
    )
    got = {r.run_id: r for r in load_test.load_run_summary(samples).collect()}
    assert got[1].samples == 2 and got[1].errors == 1 and got[1].duration_s == 0.0 and got[1].rate is None
    assert got[2].duration_s is None and got[2].rate is None and got[2].mean_ms == 5.0
    assert got[3].duration_s == 2.0 and math.isclose(got[3].rate, 1.0) and got[3].error_pct == 50.0
