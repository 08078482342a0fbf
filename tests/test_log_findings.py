"""Log patterns and the audit of recorded verdicts, on logs made up for the tests."""

from __future__ import annotations

from sparkgate.plans import log_patterns, verdict_audit


def test_patterns_count_runs_by_outcome(spark):
    runs = {
        1: ["x 1", "Starting Stage A: t", "retry 1  of 3", "retry 22 of 3", "  ", "Stage A: t FAILED", "retry 9 of 9"],
        2: ["Starting Stage A: t", "retry 5 of\t6 ", "Stage A: t PASSED"],
        3: ["Starting Stage A: t", "lost", "Starting Stage A: t", "Starting Stage B: t", "retry 1 of 1", "bye"],
    }
    rows = [(run, n, line) for run, lines in runs.items() for n, line in enumerate(lines)]
    found = log_patterns.failure_log_patterns(spark.createDataFrame(rows, "run_id long, line_no long, line string"))
    assert sorted(map(tuple, found.collect())) == [
        ("A", "Starting Stage A: t", 0, 0, 1, 0.0), ("A", "lost", 0, 0, 1, 0.0), ("A", "retry # of #", 1, 1, 0, 50.0),
        ("B", "bye", 0, 0, 1, 0.0), ("B", "retry # of #", 0, 0, 1, 0.0),
    ]


def test_findings_name_wrong_records(spark):
    cases = {  # computed, logged, stored
        1: ("FAIL", "PASS", "FAIL"), 2: ("PENDING", None, "PASS"), 3: ("PASS", "FAIL", "PASS"), 4: ("PASS", "PASS", "PASS"),
        5: ("PENDING", None, None), 6: ("PASS", "PASS", None), 7: (None, "PASS", "PASS"),
    }
    sides = [
        spark.createDataFrame([(run, "D", c[i]) for run, c in cases.items() if c[i]], "run_id long, stage string, status string")
        for i in range(3)
    ]
    assert {r.run_id: r.finding for r in verdict_audit.verdict_audit(*sides).collect()} == {
        1: "FALSE_PASS", 2: "FALSE_PASS", 3: "FALSE_FAIL", 4: "AGREED", 5: "AGREED", 6: "INCOMPLETE",
    }
