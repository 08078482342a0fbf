"""Host incidents, on readings and run times made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from sparkgate.plans import incidents

START = datetime(2026, 3, 1, 23, 30)
METRICS = "host string, ts timestamp_ntz, disk_use string, mem_used long, mem_total long"


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_incidents_and_their_runs_equal_a_plain_walk(spark):
    rng = random.Random(5)
    readings = [(h, at(m), f"{rng.choice((80, 91, 95, 99))}%", None, 1) for h in "ab" for m in range(0, 400, 7)]
    readings += [("a", at(rng.randrange(400)), rng.choice(("", "n/a", "100%")), None, 0) for _ in range(30)]
    windows = [(i, at(s), at(s + rng.randrange(90))) for i, s in enumerate(rng.choices(range(-50, 420), k=60))]
    windows.append((99, None, None))

    want = set()
    for host in "ab":
        values = {}
        for h, ts, use, *_ in readings:
            if h == host and use.endswith("%"):
                values[ts] = max(values.get(ts, 0), int(use[:-1]))
        series = []
        for ts in [*sorted(values), None]:
            if ts and values[ts] > 90:
                series.append(ts)
                continue
            if series:
                hits = sum(a is not None and a <= series[-1] and b >= series[0] for _, a, b in windows)
                want.add((host, "disk", series[0], series[-1], ts, len(series), max(values[t] for t in series), hits))
            series = []

    found = incidents.incidents(spark.createDataFrame(readings + readings[:20], METRICS))
    runs = spark.createDataFrame(windows, "run_id long, first_ts timestamp_ntz, last_ts timestamp_ntz")
    got = found.join(incidents.runs_during(found, runs), incidents.INCIDENT).select(
        *incidents.INCIDENT, "last_breach", "recovered", "breaches", "peak", "runs_hit"
    )
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_no_readings_give_no_incidents(spark):
    log = spark.createDataFrame([(1, 1, "2026-03-01 00:00:00 - start")], "run_id long, line_no long, line string")
    assert incidents.host_incidents(spark.createDataFrame([], METRICS), log).count() == 0


def test_odd_readings_leave_incidents_whole(spark):
    odd = [(None, at(0), "99%", None, 1), ("a", None, "99%", None, 1), ("a", at(70), None, None, None), ("a", at(75), "n/a", 1, 0)]
    disk = [("a", at(m), use, 99, 100) for m, use in ((0, "95%"), (65, "99%"), (65, "10%"), (65, "99%"), (130, "91%"), (200, "90%"))]
    found = incidents.incidents(spark.createDataFrame(odd + disk, METRICS)).select(
        *incidents.INCIDENT, "last_breach", "recovered", "breaches", "peak"
    )
    assert {tuple(r) for r in found.collect()} == {
        ("a", "disk", at(0), at(130), at(200), 3, 99), ("a", "memory", at(0), at(200), None, 4, 99),
    }


def test_readings_are_shuffled_once_and_leave_few_rows(spark):
    rows = [("a", at(m), "95%" if m < 90 else "80%", 1, 100) for m in range(150)]
    metrics = spark.createDataFrame(rows, METRICS)
    merged = incidents.stretches(metrics, 90, 95)
    # One row per rule in each of three hours, as disk use only changes sides when an hour begins.
    assert merged.count() == 6 and merged.agg({"readings": "sum"}).first()[0] == 300
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
