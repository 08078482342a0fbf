"""Sources and sinks: raw log files, appends with defaults, declared schemas."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkgate.plans import consistency, logs
from sparkgate.session import new_location
from sparkgate.sources import run_logs, sinks
from sparkgate.sources.tables import ORDERS, ContractError, conform, read_declared


def test_read_log_files_keeps_line_order(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    # Made-up gate logs for the test: times tie, bare lines carry no time.
    with open(os.path.join(folder, "gate-7.log"), "w") as fh:
        fh.write("2026-03-01 01:00:00 - Starting Stage A: health\nORDER_ID:42\n\n"
                 "2026-03-01 01:00:00 - Stage A: health PASSED\n")
    with open(os.path.join(folder, "gate-8.log"), "w") as fh:
        fh.write("2026-03-01 02:00:00 - Starting Stage B: api\r\nno newline at end")
    lines = run_logs.read_log_files(spark, folder)
    got = sorted((r.run_id, r.line_no, r.line) for r in lines.collect())
    assert got == [
        (7, 1, "2026-03-01 01:00:00 - Starting Stage A: health"), (7, 2, "ORDER_ID:42"), (7, 3, ""),
        (7, 4, "2026-03-01 01:00:00 - Stage A: health PASSED"),
        (8, 1, "2026-03-01 02:00:00 - Starting Stage B: api"), (8, 2, "no newline at end"),
    ]
    timeline = {(r.run_id, r.stage): r.status for r in logs.stage_timeline(logs.run_log_parse(lines)).collect()}
    assert timeline == {(7, "A"): "PASS", (8, "B"): "PENDING"}
    marker = {r.run_id: r.order_id for r in logs.order_marker_extract(lines).collect()}
    assert marker == {7: 42, 8: 1001}


def test_append_rows_defaults_and_explicit_nulls(spark):
    path = new_location(spark, "append-test")
    at = datetime(2026, 3, 30)
    rows = spark.createDataFrame([(1, 5, "PENDING", None), (2, None, None, None)],
                                 "id bigint, customer_id bigint, order_status string, updated_date timestamp_ntz")
    sinks.append_rows(rows, path, ORDERS.schema,
                      defaults={"created_date": F.to_timestamp_ntz(F.lit("2026-03-30 00:00:00")),
                                "updated_date": F.to_timestamp_ntz(F.lit("2026-03-30 00:00:00"))})
    sinks.append_rows(rows.limit(1), path, ORDERS.schema)
    key = lambda r: tuple(str(v) for v in r)
    got = sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=key)
    want = [(1, 5, "PENDING", None, None, None), (1, 5, "PENDING", None, at, None),
            (2, None, None, None, at, None)]
    assert got == sorted(want, key=key)


def test_declared_read_fails_on_missing_table_or_column(spark, sf001):
    from sparkgate.sources.tables import TableContract

    with pytest.raises(ContractError, match="shop_nothing"):
        read_declared(spark, sf001, TableContract("shop_nothing", ORDERS.schema))
    short = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ContractError, match="customer_id"):
        conform(short, ORDERS)
    wide = spark.createDataFrame([(1, 2, "X", "1.50", None, None, "extra")],
                                 "id bigint, customer_id bigint, order_status string, total string, "
                                 "created_date timestamp_ntz, updated_date timestamp_ntz, note string")
    typed = conform(wide, ORDERS)
    assert typed.schema == ORDERS.schema


def test_anti_join_outer_join_and_set_difference_agree(spark, sf001):
    from sparkgate.sources.tables import read_table

    orders = read_table(spark, sf001, "shop_orders").dropDuplicates(["id"])
    invoices = read_table(spark, sf001, "shop_invoices")
    completed = orders.where(F.col("order_status") == "COMPLETED").select("id")
    refs = invoices.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_r")).distinct()
    by_outer = completed.join(refs, completed.id == refs._r, "left").where(F.col("_r").isNull()).select("id")
    anti = consistency.completed_missing_invoice_rows(orders, invoices).select("id")
    diff = consistency.completed_without_invoice(orders, invoices).select(F.col("order_id").alias("id"))
    a, b, c = (sorted(r.id for r in df.collect()) for df in (by_outer, anti, diff))
    assert a == b == c


def test_status_code_check_with_expected(spark):
    from sparkgate.plans import api

    ex = spark.createDataFrame(
        [(1, 1, "GET", "/a", None, 0, 1, "ok\n200"), (2, 1, "GET", "/a", None, 0, 1, "ok\n201"),
         (3, 1, "GET", "/a", None, 0, 1, "no status")],
        "request_id bigint, run_id bigint, method string, path string, request_body string, "
        "start_ns bigint, end_ns bigint, response string",
    )
    assert sorted(r.request_id for r in api.status_code_check(ex, expected=200).collect()) == [2, 3]
    assert sorted(r.request_id for r in api.status_code_check(ex).collect()) == [3]


def test_expected_status_exact_or_whitespace_stripped(spark):
    # Log lines and orders made up for the test.
    log = spark.createDataFrame([(1, 1, "ORDER_ID: 7"), (2, 1, "ORDER_ID:8"), (3, 1, "no marker")],
                                "run_id bigint, line_no bigint, line string")
    orders = spark.createDataFrame(
        [(7, 1, " COMPLETED\t", None, None, None), (8, 1, "COMPLETED", None, None, None),
         (8, 1, "COMPLETED", None, None, None)],
        "id bigint, customer_id bigint, order_status string, total decimal(10,2), "
        "created_date timestamp_ntz, updated_date timestamp_ntz",
    )
    exact = {r.run_id: r.outcome for r in logs.expected_status_check(log, orders).collect()}
    assert exact == {1: "MISMATCH", 2: "MULTIPLE", 3: "NOT_FOUND"}
    loose = {r.run_id: r.outcome for r in logs.expected_status_check(log, orders, strip_whitespace=True).collect()}
    assert loose == {1: "PASS", 2: "MULTIPLE", 3: "NOT_FOUND"}


def test_large_log_files_are_numbered_across_splits(spark, tmp_path):
    texts = {n: [f"line {i} " + "x" * (i * n % 40) for i in range(150 * n)] for n in (1, 2, 3)}
    texts[2][40:43] = ["", "ends in two\r", "a \r inside"]
    for run, lines in texts.items():
        (tmp_path / f"gate-{run}.log").write_bytes(("\n".join(lines) + "\n" * (run % 2)).encode())
    (tmp_path / "gate-4.log").write_bytes(b"")
    limits = {"spark.sql.files.maxPartitionBytes": "700b", "spark.sql.files.openCostInBytes": "10b"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        logs = run_logs.read_log_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = {(r.run_id, r.line_no): r.line for r in logs.collect()}
    finally:
        for key in limits:
            spark.conf.unset(key)
    assert got == {(run, i + 1): line.removesuffix("\r") for run, lines in texts.items() for i, line in enumerate(lines)}
