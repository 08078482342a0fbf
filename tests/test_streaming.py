"""Streaming jobs survive a stop and restart without loss or double counting.

Each test feeds a table to the stream as several files in two phases: the
query processes the first phase and stops, more files arrive, and the query
restarts on the same checkpoint.  The final result must equal the batch job
over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkgate.plans import load_test, loading
from sparkgate.session import new_location
from sparkgate.sources.tables import read_table
from sparkgate.streaming import ingest, load


def _stage(table, chunks, folder, start, stop):
    """Write chunks[start:stop] as files with increasing modification times."""
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.take(chunks[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _chunks(n_rows, parts):
    size = -(-n_rows // parts)
    return [list(range(i, min(i + size, n_rows))) for i in range(0, n_rows, size)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_load_summary_restart(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "load_samples.parquet"))
    chunks = _chunks(table.num_rows, 6)
    src = tempfile.mkdtemp(prefix="stream-src-")
    location = new_location(spark, "stream-summary-test")
    schema = read_table(spark, sf001, "load_samples").schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
    _stage(table, chunks, src, 0, 3)
    load.start_load_summary(stream(), location)
    _stage(table, chunks, src, 3, len(chunks))
    load.start_load_summary(stream(), location)
    load.start_load_summary(stream(), location)  # nothing new: nothing changes
    want = load_test.load_run_summary(read_table(spark, sf001, "load_samples"))
    got = load.read_load_summary(spark, location)
    assert _rows(got) == _rows(want)


def test_sample_ingest_restart_is_exactly_once(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "load_samples.parquet"))
    chunks = _chunks(table.num_rows, 4)
    src = tempfile.mkdtemp(prefix="stream-src-")
    location = new_location(spark, "stream-ingest-test")
    schema = read_table(spark, sf001, "load_samples").schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    _stage(table, chunks, src, 0, 2)
    load.start_sample_ingest(stream(), location)
    _stage(table, chunks, src, 2, len(chunks))
    load.start_sample_ingest(stream(), location)
    got = load.read_samples_table(spark, location)
    want = read_table(spark, sf001, "load_samples").withColumn("ts", F.timestamp_millis("time_stamp")).select(
        *load.SAMPLE_COLUMNS
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_ingest_stream_equals_batch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    batches = read_table(spark, data_dir, "order_batches")
    base = read_table(spark, data_dir, "shop_orders")
    table = pq.read_table(os.path.join(data_dir, "order_batches.parquet"))
    # One file per batch, arriving in (loaded_at, batch_id) order.
    keys = sorted({(r["loaded_at"], r["batch_id"]) for r in table.select(["loaded_at", "batch_id"]).to_pylist()})
    rows = table.select(["loaded_at", "batch_id"]).to_pylist()
    chunks = [[i for i, r in enumerate(rows) if (r["loaded_at"], r["batch_id"]) == k] for k in keys]
    src = tempfile.mkdtemp(prefix="stream-src-")
    location = new_location(spark, "stream-orders-test")
    stream = lambda: spark.readStream.schema(batches.schema).option("maxFilesPerTrigger", 1).parquet(src)
    half = max(1, len(chunks) // 2)
    _stage(table, chunks, src, 0, half)
    ingest.start_order_ingest(spark, stream(), base, location)
    _stage(table, chunks, src, half, len(chunks))
    ingest.start_order_ingest(spark, stream(), base, location)
    got = ingest.close_order_ingest(spark, batches.schema, base, location)
    want = loading.ingest_decisions(batches, base.select("id")).select(*loading.DECISION_COLUMNS)
    assert _rows(got) == _rows(want)


def test_order_ingest_waits_for_all_lines_of_a_batch(spark, sf001):
    batches = read_table(spark, sf001, "order_batches")
    base = read_table(spark, sf001, "shop_orders")
    table = pq.read_table(os.path.join(sf001, "order_batches.parquet"))
    times = table.column("loaded_at").to_pylist()
    order = sorted(range(table.num_rows), key=lambda i: (times[i], i % 3, i))
    chunks = [order[at : at + 170] for at in range(0, len(order), 170)]  # cut right through batches
    src = tempfile.mkdtemp(prefix="stream-src-")
    location = new_location(spark, "stream-orders-test")
    stream = lambda: spark.readStream.schema(batches.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _stage(table, chunks, src, 0, len(chunks) - 1)
    ingest.start_order_ingest(spark, stream(), base, location, patience="1 hour")
    judged = loading.ingest_runs(spark, location).count()
    _stage(table, chunks, src, len(chunks) - 1, len(chunks))
    ingest.start_order_ingest(spark, stream(), base, location, patience="1 hour")
    got = ingest.close_order_ingest(spark, batches.schema, base, location)
    want = loading.ingest_decisions(batches, base.select("id")).select(*loading.DECISION_COLUMNS)
    assert 0 < judged < batches.count() and _rows(got) == _rows(want)
    assert loading.appended_orders(spark, location).count() == want.where("accepted").count()


def test_host_alerts_restart_is_exactly_once(spark, sf001):
    readings = read_table(spark, sf001, "host_metrics")
    table = pq.read_table(os.path.join(sf001, "host_metrics.parquet"))
    chunks = _chunks(table.num_rows, 4)
    src = tempfile.mkdtemp(prefix="stream-src-")
    location = new_location(spark, "stream-alerts-test")
    stream = lambda: spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _stage(table, chunks, src, 0, 2)
    ingest.start_host_alerts(stream(), location)
    _stage(table, chunks, src, 2, len(chunks))
    ingest.start_host_alerts(stream(), location)
    ingest.start_host_alerts(stream(), location)  # nothing new: nothing changes
    assert _rows(ingest.read_alerts(spark, location)) == _rows(ingest.host_alerts(readings))


def test_window_sla_matches_batch_windows(spark, sf001):
    location = new_location(spark, "stream-window-test")
    samples = read_table(spark, sf001, "load_samples")
    from sparkgate.streaming.sources import stream_table
    load.start_window_sla(stream_table(spark, sf001, "load_samples"), location)
    got = load.read_window_sla(spark, location)
    batch = (
        samples.where(F.col("time_stamp").isNotNull())
        .groupBy("run_id", F.window(F.timestamp_millis("time_stamp"), "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("run_id", F.col("w.start").alias("window_start"), "n")
    )
    joined = got.join(batch, ["run_id", "window_start"], "left")
    assert got.count() > 0
    assert joined.where(F.col("n").isNull() | (F.col("n") != F.col("samples"))).count() == 0
    assert {r.status for r in got.select("status").distinct().collect()} <= {"PASS", "FAIL"}


def test_window_sla_drops_samples_behind_the_watermark(spark):
    # Samples made up for the test: run 1 at minute 0 and minute 30, then a
    # late sample for minute 0 that arrives after the watermark passed it.
    from datetime import datetime, timezone

    import pyarrow as pa

    base = int(datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp() * 1000)
    schema = pa.schema([("run_id", pa.int64()), ("time_stamp", pa.int64()), ("elapsed", pa.int64()),
                        ("success", pa.bool_())])
    src = tempfile.mkdtemp(prefix="stream-src-")
    location = new_location(spark, "stream-late-test")

    def put(i, rows):
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    put(0, [{"run_id": 1, "time_stamp": base + 1000, "elapsed": 10, "success": True},
            {"run_id": 1, "time_stamp": base + 30 * 60000, "elapsed": 20, "success": False}])
    stream = lambda: spark.readStream.schema(
        "run_id bigint, time_stamp bigint, elapsed bigint, success boolean").parquet(src)
    load.start_window_sla(stream(), location)
    put(1, [{"run_id": 1, "time_stamp": base + 2000, "elapsed": 30, "success": True}])
    load.start_window_sla(stream(), location)
    got = {r.window_start.minute: (r.samples, r.errors) for r in load.read_window_sla(spark, location).collect()}
    # The late sample of minute 0 was dropped; minute 30, the newest, has its verdict.
    assert got == {0: (1, 0), 30: (1, 1)}


def test_sample_ingest_quarantines_rows_without_run_or_label(spark):
    # Samples made up for the test; two lack a run id or a label.
    import pyarrow as pa

    schema = pa.schema([("run_id", pa.int64()), ("time_stamp", pa.int64()), ("elapsed", pa.int64()),
                        ("label", pa.string()), ("response_code", pa.string()), ("success", pa.bool_()),
                        ("bytes", pa.int64()), ("latency", pa.int64()), ("connect", pa.int64())])
    rows = [
        {"run_id": 1, "time_stamp": 1000, "elapsed": 5, "label": "GET /a", "response_code": "200",
         "success": True, "bytes": 1, "latency": 1, "connect": 0},
        {"run_id": None, "time_stamp": 2000, "elapsed": 5, "label": "GET /a", "response_code": "200",
         "success": True, "bytes": 1, "latency": 1, "connect": 0},
        {"run_id": 2, "time_stamp": None, "elapsed": None, "label": None, "response_code": "500",
         "success": False, "bytes": None, "latency": None, "connect": None},
    ]
    src = tempfile.mkdtemp(prefix="stream-src-")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(src, "part-0.parquet"))
    location = new_location(spark, "stream-quarantine-test")
    stream = spark.readStream.schema(
        "run_id bigint, time_stamp bigint, elapsed bigint, label string, response_code string, success boolean, "
        "bytes bigint, latency bigint, connect bigint").parquet(src)
    load.start_sample_ingest(stream, location)
    kept = load.read_samples_table(spark, location).collect()
    held = load.read_sample_quarantine(spark, location).collect()
    assert [(r.run_id, r.ts.year) for r in kept] == [(1, 1970)]
    assert sorted((r.run_id, r.label) for r in held if r.run_id) == [(2, None)]
    assert len(held) == 2


class _Plans:
    """Keeps the plans of all queries that Spark reports to it."""

    def __init__(self):
        self.seen = []

    def onSuccess(self, name, execution, nanos):
        self.seen.append(execution.executedPlan().toString())

    def onFailure(self, name, execution, error):
        pass

    class Java:
        implements = ["org.apache.spark.sql.util.QueryExecutionListener"]


def test_sample_ingest_splits_rows_without_sorting_them(spark):
    source, location = new_location(spark, "samples"), new_location(spark, "ingest")
    columns = ("if(id % 3 = 0, null, id) run_id", "id time_stamp", "id elapsed", "if(id % 5 = 0, null, 'GET /a') label",
               "'200' response_code", "true success", "id bytes", "id latency", "id connect")
    arrive = lambda first, end: spark.range(first, end).selectExpr(*columns).write.mode("append").parquet(source)
    arrive(0, 500)
    stream = lambda: spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    load.start_sample_ingest(stream(), location)
    arrive(500, 1000)
    plans, managed = _Plans(), spark._jsparkSession.listenerManager()
    managed.register(plans)
    try:
        load.start_sample_ingest(stream(), location)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    finally:
        managed.unregister(plans)
    writes = [p for p in plans.seen if "InsertIntoHadoopFsRelationCommand" in p]
    assert writes and not any("Sort " in p for p in writes)
    kept, held = load.read_samples_table(spark, location), load.read_sample_quarantine(spark, location)
    valid = {i for i in range(1000) if i % 3 and i % 5}
    assert sorted(r.elapsed for r in kept.collect()) == sorted(valid)
    assert sorted(r.elapsed for r in held.collect()) == sorted({*range(1000)} - valid)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_summary_reads_the_newest_snapshot_and_later_updates(spark, monkeypatch):
    monkeypatch.setattr(load, "SNAPSHOT_EVERY", 2)
    source, place = new_location(spark, "samples"), new_location(spark, "summary")
    schema = "run_id long, time_stamp long, elapsed long, success boolean"
    rows = [[(run, 1000 * part + run, 10 * part, part != run) for run in range(part, 6)] for part in range(5)]
    for part in rows:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    load.start_load_summary(feed, place)
    want = sorted(map(tuple, load_test.load_run_summary(spark.read.parquet(source)).collect()))
    assert sorted(map(tuple, load.read_load_summary(spark, place).collect())) == want
    # A row added to an old update shows that old updates aren't read.
    stray = spark.read.parquet(f"{place}/updates/epoch=0").limit(1).withColumn("run_id", F.lit(77).cast("long"))
    stray.write.mode("append").parquet(f"{place}/updates/epoch=0")
    assert sorted(map(tuple, load.read_load_summary(spark, place).collect())) == want
