"""Loading jobs against sequential plain-Python versions, plus repeat-safety."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from sparkgate.plans import loading
from sparkgate.session import new_location
from sparkgate.sources.tables import read_table

ALLOWED = {"PENDING", "PROCESSING", "COMPLETED", "CANCELLED"}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _total(text):
    """(fits, amount) for a batch total written as text."""
    if text is None or text.strip() == "":
        return True, None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return False, None
    d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return (abs(d) < 100000000), (d if abs(d) < 100000000 else None)


def brute_force_ingest(batch_rows, stored_ids):
    """Process batches one after another in (loaded_at, batch_id) order."""
    stored = set(stored_ids)
    by_batch = {}
    for row in batch_rows:
        by_batch.setdefault((row["loaded_at"], row["batch_id"]), []).append(row)
    out = {}
    for key in sorted(by_batch):
        rows = by_batch[key]
        counts = {}
        for r in rows:
            if r["id"] is not None:
                counts[r["id"]] = counts.get(r["id"], 0) + 1
        accepted_now = []
        for r in rows:
            reasons = set()
            if r["id"] is None:
                reasons.add("null_id")
            elif r["id"] in stored:
                reasons.add("key_exists")
            if r["id"] is not None and counts[r["id"]] > 1:
                reasons.add("key_repeated")
            st = r["order_status"]
            if st is not None and st != "" and st not in ALLOWED:
                reasons.add("invalid_status")
            fits, amount = _total(r["total"])
            if not fits:
                reasons.add("bad_total")
            if amount is not None and amount < 0:
                reasons.add("negative_total")
            out[(r["batch_id"], r["line_no"])] = (not reasons, sorted(reasons))
            if not reasons:
                accepted_now.append(r["id"])
        stored.update(accepted_now)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sequential_version(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    batches = con.execute(
        f"SELECT * FROM '{os.path.join(data_dir, 'order_batches.parquet')}'").fetchdf().to_dict("records")
    for r in batches:
        r["id"] = None if r["id"] != r["id"] or r["id"] is None else int(r["id"])
    stored = [r[0] for r in con.execute(
        f"SELECT id FROM '{os.path.join(data_dir, 'shop_orders.parquet')}'").fetchall()]
    want = brute_force_ingest(batches, stored)
    got = {(r.batch_id, r.line_no): (r.accepted, list(r.reasons))
           for r in loading.order_ingest_with_quarantine_job(spark, data_dir).collect()}
    assert got == want


def test_ingest_rerun_appends_nothing_and_splits_input(spark, sf001):
    batches = read_table(spark, sf001, "order_batches")
    base = read_table(spark, sf001, "shop_orders")
    location = new_location(spark, "ingest-test")
    first = loading.ingest_batches(spark, batches, base, location)
    accepted = first.where("accepted").count()
    appended = loading.appended_orders(spark, location).count()
    quarantined = loading.quarantined_rows(spark, location).count()
    assert appended == accepted and accepted + quarantined == batches.count()
    second = loading.ingest_batches(spark, batches, base, location)
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))
    assert loading.appended_orders(spark, location).count() == appended
    assert loading.quarantined_rows(spark, location).count() == quarantined


def test_invoice_issuance_is_repeat_safe(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    invoices = read_table(spark, sf001, "shop_invoices")
    location = new_location(spark, "issue-test")
    first = loading.issue_and_append(spark, orders, invoices, location)
    assert first.count() > 0
    assert loading.issue_and_append(spark, orders, invoices, location).count() == 0


def test_purge_writes_consistent_tables(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    invoices = read_table(spark, sf001, "shop_invoices")
    location = new_location(spark, "purge-test")
    summary = loading.purge(spark, orders, invoices, location, loading.DEFAULT_PURGE_BEFORE)
    kept_orders = spark.read.parquet(f"{location}/orders")
    kept_invoices = spark.read.parquet(f"{location}/invoices")
    removed = summary.agg(F.sum("removed_order_rows").alias("orders"), F.sum("removed_invoices").alias("invoices")).first()
    assert kept_orders.count() == orders.count() - removed.orders
    assert kept_orders.where("order_status = 'CANCELLED' AND created_date < TIMESTAMP_NTZ '2025-09-01'").count() == 0
    gone = summary.join(kept_orders, summary.order_id == kept_orders.id, "left_anti")
    assert kept_invoices.join(gone, kept_invoices.order_id == gone.order_id, "left_semi").count() == 0
    assert kept_invoices.count() == invoices.count() - removed.invoices


def test_current_state_prefers_latest_and_nulls_lowest(spark):
    # Order versions below are made up for the test.
    from datetime import datetime
    from decimal import Decimal as D

    t1, t2 = datetime(2026, 3, 1), datetime(2026, 3, 2)
    rows = [
        (1, 5, "PENDING", D("1.00"), t1, t1), (1, 5, "COMPLETED", D("1.00"), t1, t2),
        (2, 5, "PENDING", D("1.00"), t1, None), (2, 5, "CANCELLED", D("1.00"), None, None),
        (3, 5, "PENDING", None, t1, t1), (3, 5, "PENDING", D("2.00"), t1, t1),
        (4, None, "X", D("1.00"), t1, t1), (4, None, "X", D("1.00"), t1, t1),
    ]
    df = spark.createDataFrame(rows, "id bigint, customer_id bigint, order_status string, "
                                     "total decimal(10,2), created_date timestamp_ntz, updated_date timestamp_ntz")
    got = {r.id: (r.order_status, r.total) for r in loading.current_order_state(df).collect()}
    assert got == {1: ("COMPLETED", D("1.00")), 2: ("PENDING", D("1.00")),
                   3: ("PENDING", D("2.00")), 4: ("X", D("1.00"))}


def test_a_failed_write_keeps_the_current_state(spark):
    path = new_location(spark, "current-state-test")
    row = "id bigint, customer_id bigint, order_status string, total decimal(10,2), created_date timestamp_ntz, updated_date timestamp_ntz"
    orders = spark.createDataFrame([(1, 5, "PENDING", None, None, None)], row)
    loading.write_current_state(spark, orders, path)
    with pytest.raises(Exception, match="broken row"):
        loading.write_current_state(
            spark, orders.withColumn("order_status", F.raise_error(F.lit("broken row")).cast("string")), path
        )
    assert [r.order_status for r in loading.read_current_state(spark, path).collect()] == ["PENDING"]
    loading.write_current_state(spark, orders.withColumn("order_status", F.lit("COMPLETED")), path)
    assert [r.order_status for r in loading.read_current_state(spark, path).collect()] == ["COMPLETED"]
