"""Late samples and regressions on small hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from sparkgate.plans.load_trends import late_sample_report, load_capacity_report, load_regression_report

MINUTE = 60_000


def test_lateness_follows_the_newest_sample_of_any_run(spark):
    at = datetime(2026, 1, 1)
    stamps = [(1, 20 * MINUTE), (2, 5 * MINUTE), (1, None), (2, 19 * MINUTE), (1, 30 * MINUTE), (3, None)]
    rows = [(i, at + timedelta(seconds=i // 2), run, ms) for i, (run, ms) in enumerate(stamps)]
    arrivals = spark.createDataFrame(
        rows[::-1], "arrival_id long, arrived_at timestamp_ntz, run_id long, time_stamp long"
    ).repartition(4)
    got = {tuple(r) for r in late_sample_report(arrivals).collect()}
    assert got == {
        (1, 3, 0, 0, 0.0, 0), (2, 2, 2, 1, 50.0, 15 * MINUTE), (3, 1, 0, 0, 0.0, None),
    }


def test_an_endpoint_is_compared_with_the_last_run_that_has_it(spark):
    rows = [(9, 1000, "a", 100), (5, 2000, "b", 50), (7, 3000, "a", 150), (8, None, "a", 10)]
    samples = spark.createDataFrame(
        [(run, ts, label, ms, True, 1, 1) for run, ts, label, ms in rows],
        "run_id long, time_stamp long, label string, elapsed long, success boolean, bytes long, sent_bytes long",
    )
    got = {(r.run_id, r.label): (r.previous_run_id, r.p95_ratio) for r in load_regression_report(samples).collect()}
    assert got == {
        (9, "a"): (None, None), (5, "b"): (None, None), (7, "a"): (9, 1.5),
        (9, "TOTAL"): (None, None), (5, "TOTAL"): (9, 0.5), (7, "TOTAL"): (5, 3.0),
    }


def test_capacity_ends_below_the_first_broken_level(spark):
    rows = [("a", 1, 100, True), ("a", 10, 900, True), ("a", 11, 400, True), ("a", 25, 700, True), ("a", 40, 10, True)]
    rows += [("b", 5, 10, False), ("c", 5, 10, True), ("c", 95, None, True), ("d", None, 10, True)]
    samples = spark.createDataFrame(rows, "label string, all_threads int, elapsed long, success boolean")
    assert {tuple(r) for r in load_capacity_report(samples).collect()} == {
        ("a", 40, 20, 30, 700.0, 0.0), ("b", 10, None, 10, 10.0, 100.0), ("c", 100, 100, None, None, None),
    }
