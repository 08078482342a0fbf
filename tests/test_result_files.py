"""CSV sample ingest and summary-line parsing against plain-Python versions."""

from __future__ import annotations

import csv
import os
from datetime import datetime, timezone

import duckdb
import pytest

from sparkgate.sources import result_files as rf

NAMES = {
    "ts": "timeStamp", "elapsed": "elapsed", "label": "label", "response_code": "responseCode",
    "response_message": "responseMessage", "success": "success",
    "failure_message": "failureMessage", "bytes": "bytes", "latency": "Latency",
    "connect": "Connect",
}


def _int(text):
    try:
        return int(text.strip())
    except (ValueError, AttributeError):
        return None


def brute_force_csv(lines):
    """Parse result-file lines with the csv module, one run at a time."""
    by_run = {}
    for run_id, line_no, line in lines:
        by_run.setdefault(run_id, []).append((line_no, line))
    out = []
    for run_id, rows in by_run.items():
        rows.sort()
        first = dict(rows).get(1)
        if first is None or "timeStamp" not in first.split(","):
            continue
        header = first.split(",")
        for line_no, line in rows:
            if line_no <= 1 or not line.strip() or line == first:
                continue
            fields = next(csv.reader([line]))
            values = dict(zip(header, fields))
            ts, el, ok = _int(values.get("timeStamp")), _int(values.get("elapsed")), values.get("success")
            valid = len(fields) == len(header) and ts is not None and el is not None and ok in ("true", "false")
            row = {"run_id": run_id, "line_no": line_no, "valid": valid}
            for out_name, name in NAMES.items():
                raw = values.get(name) if valid else None
                if raw is None:
                    row[out_name] = None
                elif out_name == "ts":
                    row[out_name] = datetime.fromtimestamp(ts / 1000, tz=timezone.utc).replace(tzinfo=None)
                elif out_name == "success":
                    row[out_name] = raw == "true"
                elif out_name in ("elapsed", "bytes", "latency", "connect"):
                    row[out_name] = _int(raw)
                else:
                    row[out_name] = raw
            out.append(tuple(row[c] for c in rf.SAMPLE_COLUMNS))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_ingest_matches_python_csv(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    path = os.path.join(data_dir, "result_files.parquet")
    lines = duckdb.sql(f"SELECT run_id, line_no, line FROM '{path}'").fetchall()
    want = sorted(brute_force_csv(lines), key=_key)
    got = sorted((tuple(r) for r in rf.samples_csv_ingest_job(spark, data_dir).collect()), key=_key)
    assert len(got) == len(want)
    assert got == want


def test_quoted_fields_and_permuted_header(spark):
    # Made-up result-file lines for the test.
    header_a = "timeStamp,elapsed,label,responseCode,responseMessage,success,failureMessage,bytes"
    header_b = "label,success,elapsed,timeStamp,bytes,responseCode,responseMessage,failureMessage"
    rows = [
        (1, 1, header_a),
        (1, 2, '1000,5,"GET /a, b",200,OK,true,"said ""no"", twice",10'),
        (1, 3, header_a),
        (1, 4, "   "),
        (1, 5, "1000,5,x,200,OK,maybe,,10"),
        (1, 6, '1000,5,"cut off'),
        (2, 1, header_b),
        (2, 2, "GET /a,false,7,2000,11,500,Oops,"),
        (3, 1, "summary =   10 in 00:00:10 =    1.0/s Avg:     5 Min:     1 Max:     9 Err:     0 (0.00%)"),
    ]
    lines = spark.createDataFrame(rows, "run_id bigint, line_no bigint, line string")
    got = {(r.run_id, r.line_no): r for r in rf.samples_from_csv(lines).collect()}
    assert set(got) == {(1, 2), (1, 5), (1, 6), (2, 2)}
    first = got[(1, 2)]
    assert first.valid and first.label == "GET /a, b" and first.failure_message == 'said "no", twice'
    assert not got[(1, 5)].valid and got[(1, 5)].label is None
    assert not got[(1, 6)].valid
    other = got[(2, 2)]
    assert other.valid and other.elapsed == 7 and other.success is False and other.bytes == 11
    assert other.response_code == "500" and other.failure_message == "" and other.latency is None


def test_summary_line_consistency(spark):
    # The legacy gate's simulated line: 3000 samples in 570 s is not 150.5/s,
    # and a mean of 250 exceeds the maximum of 61.
    rows = [
        (1, 1, "summary = 3000 in 00:09:30 = 150.5/s Avg: 250 Min: 0 Max: 61 Err: 0 (0.00%)"),
        (1, 2, "summary =   1265 in 00:01:00 =   21.1/s Avg:   100 Min:    10 Max:  1015 Err:     6 (0.47%)"),
        (1, 3, "summary =   5726 in 00:04:30 =    NaN/s Avg:   100 Min:     1 Max:  1275 Err:    20 (0.35%)"),
        (1, 4, "summary =   5726 in 00:04:30 =   21.2/s Avg:   100 Min:"),
        (1, 5, "summary +    649 in 00:00:30 =   21.6/s Avg:    89 Min:    10 Max:  1015 Err:     1 (0.15%)"),
    ]
    lines = spark.createDataFrame(rows, "run_id bigint, line_no bigint, line string")
    got = {r.line_no: r for r in rf.summary_line_parse(lines).collect()}
    assert set(got) == {1, 2, 3, 4}
    legacy = got[1]
    assert (legacy.samples, legacy.duration_s, legacy.rate, legacy.mean_ms) == (3000, 570, 150.5, 250.0)
    assert (legacy.min_ms, legacy.max_ms, legacy.errors, legacy.error_pct) == (0, 61, 0, 0.0)
    assert legacy.consistent is False
    assert got[2].consistent is True
    assert got[3].rate is None and got[3].consistent is False
    assert got[4].max_ms is None and got[4].consistent is False
    latest = rf.latest_summary_per_run(lines).collect()
    assert [r.line_no for r in latest] == [4]
