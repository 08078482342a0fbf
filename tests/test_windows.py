"""Totals of events within windows against a plain loop, on readings made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkgate.operators.windows import totals_within

BEGIN = datetime(2026, 3, 1, 0, 30)


def measures():
    return {"n": ("sum", F.lit(1)), "total": ("sum", F.col("value")), "most": ("max", F.col("value"))}


@pytest.mark.parametrize("hours", [1, 7, 300])
def test_totals_equal_a_plain_loop(spark, hours):
    rng = random.Random(hours)
    time = lambda: BEGIN + timedelta(minutes=rng.randrange(60 * hours))
    events = [(rng.choice("ab"), time(), rng.choice([None, 1, 5, 9])) for _ in range(400)] + [("a", None, 3)]
    spans = [sorted((time(), time())) for _ in range(60)] + [[BEGIN - timedelta(days=9), BEGIN + timedelta(days=90)], [None, None]]
    spans += [[BEGIN.replace(minute=0), BEGIN.replace(minute=0) + timedelta(hours=h)] for h in range(5)]
    windows = [(i, *span) for i, span in enumerate(spans)]
    expected = set()
    for i, start, end in windows:
        for host in "ab":
            values = [v for h, ts, v in events if h == host and ts and start and start <= ts <= end]
            known = [v for v in values if v is not None]
            if values:
                expected.add((i, host, len(values), sum(known) if known else None, max(known, default=None)))
    found = totals_within(
        spark.createDataFrame(events, "host string, ts timestamp_ntz, value int"), "ts", ["host"], measures(),
        spark.createDataFrame(windows, "id int, begun timestamp_ntz, ended timestamp_ntz"), "id", "begun", "ended",
    ).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_events_give_no_totals(spark):
    events = spark.createDataFrame([], "host string, ts timestamp_ntz, value int")
    windows = spark.createDataFrame([(1, BEGIN, BEGIN)], "id int, begun timestamp_ntz, ended timestamp_ntz")
    assert totals_within(events, "ts", [], measures(), windows, "id", "begun", "ended").count() == 0
