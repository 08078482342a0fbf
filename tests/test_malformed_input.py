"""Malformed lines and bodies give nulls or flags, never a failed job.

All lines, bodies and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sparkgate.operators.windows import totals_within
from sparkgate.plans import api, gate, load_test, logs
from sparkgate.sources import result_files
from sparkgate.sources.sinks import CHECK_RESULTS_SCHEMA

LINES = "run_id long, line_no long, line string"
GOOD = "summary = 3000 in 00:09:30 = 150.5/s Avg: 250 Min: 0 Max: 61 Err: 0 (0.00%)"


def test_summary_lines_of_any_content(spark):
    lines = [
        GOOD,
        "summary = 0 in 00:00:05 = 0.0/s Avg: 0 Min: 0 Max: 0 Err: 0 (0.00%)",
        "summary = 5 in 9223372036854775807:00:05 = 1.0/s Avg: 1 Min: 1 Max: 1 Err: 0 (0.00%)",
        "\t" + GOOD,
        "summary = 10 in 00:00:05 = 2.0d/s Avg: 1.0d Min: 1 Max: 1 Err: 0 (NaN%)",
        "summary =",
    ]
    rows = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], LINES)
    got = {r.line_no: r for r in result_files.summary_line_parse(rows).collect()}
    assert len(got) == len(lines) and not any(r.consistent for r in got.values())
    assert (got[0].samples, got[0].duration_s, got[0].rate) == (3000, 570, 150.5)
    assert got[2].duration_s is None
    assert (got[3].samples, got[3].rate) == (3000, 150.5)
    assert got[4].rate is None and got[4].mean_ms is None and got[4].error_pct is None


def test_csv_sample_with_a_time_beyond_the_calendar(spark):
    rows = spark.createDataFrame(
        [(1, 1, "timeStamp,elapsed,success"), (1, 2, "9223372036854775807,5,true"), (1, 3, "0,5,true")], LINES
    )
    got = {r.line_no: r for r in result_files.samples_from_csv(rows).collect()}
    assert got[2].valid and got[2].ts is None and got[2].elapsed == 5
    assert got[3].ts is not None


def test_log_time_with_second_sixty(spark):
    rows = spark.createDataFrame([(1, 1, "2026-03-01 10:00:60 - late"), (1, 2, "2026-03-01 10:00:59 - ok")], LINES)
    got = {r.line_no: r for r in logs.run_log_parse(rows).collect()}
    assert got[1].ts is None and got[1].message == "2026-03-01 10:00:60 - late"
    assert got[2].ts == datetime.datetime(2026, 3, 1, 10, 0, 59) and got[2].message == "ok"


def _exchange(spark, responses, bodies=None):
    rows = [
        (i, 1, "POST", "/api/v2/orders", b, 0, 1, r)
        for i, (r, b) in enumerate(zip(responses, bodies or [None] * len(responses)))
    ]
    return spark.createDataFrame(
        rows, "request_id long, run_id long, method string, path string, request_body string, "
        "start_ns long, end_ns long, response string",
    )


def test_text_after_a_json_body_makes_it_no_json(spark):
    bodies = ['{"status":"healthy"}', '{"status":"healthy"}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '\n {"id":7} \n', "[1]"]
    got = api.response_body_parse(_exchange(spark, [f"{b}\n200" for b in bodies])).orderBy("request_id").collect()
    assert [r.is_json for r in got] == [True, False, False, False, True, False]
    assert got[4].id == 7


def test_status_line_with_a_carriage_return_is_no_status(spark):
    got = api.exchange_parse(_exchange(spark, ["ok\n200\r", "ok\n200"])).orderBy("request_id").collect()
    assert [r.status_code for r in got] == [None, 200]


def test_order_bodies_with_leading_lines_and_trailing_text(spark):
    bodies = [
        '\n{"customer_id": 3, "items": [{"product_id": 1, "quantity": 2}], "total": 5}',
        "customer_id=3&total=5&items=%5B%7B%22product_id%22%3A1%2C%22quantity%22%3A2%7D%5Djunk",
    ]
    got = api.order_request_items(_exchange(spark, ["\n201"] * 2, bodies)).orderBy("request_id").collect()
    assert [(r.parsed, r.customer_id, r.product_id) for r in got] == [(True, 3, 1), (True, 3, None)]


def test_status_with_a_tab_counts(spark):
    rows = spark.createDataFrame([(1, "A\t", "x", "PASS\t", None, None)], CHECK_RESULTS_SCHEMA)
    got = {r.stage: r.status for r in gate.stage_status(rows).collect()}
    assert got == {"A": "PASS", "B": "PENDING", "C": "PENDING", "D": "PENDING"}


def test_window_of_two_thousand_years_costs_no_more_than_the_readings(spark):
    time = datetime.datetime
    readings = spark.createDataFrame([("h", time(2026, 3, 1, 5))], "host string, ts timestamp_ntz")
    runs = spark.createDataFrame(
        [(1, time(1, 1, 1), time(2026, 4, 1)), (2, time(2026, 3, 2), time(2026, 3, 3))],
        "run_id long, begun timestamp_ntz, ended timestamp_ntz",
    )
    found = totals_within(readings, "ts", ["host"], {"n": ("sum", F.lit(1))}, runs, "run_id", "begun", "ended")
    assert [tuple(r) for r in found.collect()] == [(1, "h", 1)]


def test_result_files_are_judged_by_what_they_hold(spark):
    rows = spark.createDataFrame([
        (1, 1, "banner"), (1, 2, GOOD),
        (2, 1, "summary = 1 in x = NaN/s"),
        (3, 1, "timeStamp,elapsed,success"), (3, 2, "1000,100,true"), (3, 3, "1010,5,true"), (3, 4, "broken"),
        (4, 1, "nothing"),
    ], LINES)
    got = {r.run_id: r for r in load_test.result_file_verdict(rows).collect()}
    assert (got[1].form, got[1].status, got[1].rate) == ("summary", "PASS", 150.5)
    assert got[2].failed_rules == ["error_rate", "mean_response", "throughput"]
    assert (got[3].form, got[3].rate, got[3].failed_rules) == ("csv", 20.0, ["throughput"])
    assert (got[4].form, got[4].status) == ("none", "FAIL")


def test_routes_of_a_contract_of_any_size(spark):
    routes = spark.createDataFrame(
        [("/", None, 404), ("/api/v2/orders", None, 200), ("/api/v2/orders", "POST", 201)]
        + [(f"/other/{i}", "GET", 200) for i in range(1500)],
        "prefix string, method string, expected_status int",
    )
    got = api.route_contract_check(_exchange(spark, ["\n201"]), routes).collect()
    assert [(r.expected_status, r.mismatch) for r in got] == [(201, False)]
