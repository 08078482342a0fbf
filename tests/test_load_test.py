"""Load-test jobs without a closed SQL form: approximate percentiles and previews."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from sparkgate.plans import audit, load_test
from sparkgate.sources.tables import read_table
from tests.test_plans import plan_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_one_percent_rank(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    path = os.path.join(data_dir, "load_samples.parquet")
    values = defaultdict(list)
    for run_id, label, elapsed in duckdb.sql(
        f"SELECT run_id, label, elapsed FROM '{path}' WHERE elapsed IS NOT NULL"
    ).fetchall():
        values[(run_id, label)].append(elapsed)
    got = load_test.endpoint_percentiles_approx_job(spark, data_dir).collect()
    assert {(r.run_id, r.label) for r in got} == set(values)
    for r in got:
        group = sorted(values[(r.run_id, r.label)])
        n = len(group)
        assert r.samples == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95), (0.99, r.p99)):
            below = sum(1 for x in group if x < v)
            at_or_below = sum(1 for x in group if x <= v)
            assert v in group
            assert below <= math.ceil(q * n + 0.01 * n)
            assert at_or_below >= math.floor(q * n - 0.01 * n)


def test_preview_rows_come_from_the_input(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    rows = [tuple(r) for r in audit.order_preview_job(spark, sf001).collect()]
    assert len(rows) == 5
    source = Counter(tuple(r) for r in orders.collect())
    for row, count in Counter(rows).items():
        assert source[row] >= count


def test_summary_is_independent_of_partitioning(spark, sf001):
    samples = read_table(spark, sf001, "load_samples")
    one = sorted(tuple(r) for r in load_test.load_run_summary(samples.coalesce(1)).collect())
    many = sorted(tuple(r) for r in load_test.load_run_summary(samples.repartition(13)).collect())
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:2] == b[:2]
        assert all(x == y or (isinstance(x, float) and math.isclose(x, y)) for x, y in zip(a, b))


SAMPLES = "run_id long, time_stamp long, label string, elapsed long, success boolean, bytes long, sent_bytes long"


def test_percentiles_meet_the_other_figures_of_their_own_group(spark):
    rows = [(1, "TOTAL", 10), (1, "TOTAL", 30), (1, None, 50), (1, None, None), (None, "a", 7), (None, "a", 7), (2, "a", None)]
    samples = spark.createDataFrame([(run, 0, label, ms, True, 1, 1) for run, label, ms in rows], SAMPLES)
    report = load_test.endpoint_report(samples).collect()
    assert Counter((r.run_id, r.label, r.samples, r.max_ms, r.p50) for r in report) == Counter([
        (1, "TOTAL", 2, 30, 20.0), (1, None, 2, 50, 50.0), (1, "TOTAL", 4, 50, 30.0),
        (None, "a", 2, 7, 7.0), (None, "TOTAL", 2, 7, 7.0), (2, "a", 1, None, None), (2, "TOTAL", 1, None, None),
    ])


def test_percentiles_are_found_over_groups_and_latencies_only(spark):
    report = load_test.endpoint_report(spark.createDataFrame([(1, 0, "a", 1, True, 1, 1)], SAMPLES))
    nodes = re.findall(r"ObjectHashAggregate\nInput \[\d+\]: \[(.*)\]\n.*\nFunctions \[\d+\]: \[partial_percentile", plan_of(report))
    assert sorted(re.sub(r"#\w+", "", columns) for columns in nodes) == ["run_id, elapsed", "run_id, label, elapsed"]
