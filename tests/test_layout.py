"""Lookup layout, file listing and layout audit."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkgate.plans import layout
from sparkgate.session import new_location
from sparkgate.sources.tables import read_table


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _files_read(df) -> int:
    df.collect()
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return int(leaf.metrics().apply("numFiles").value())


def test_lookup_layout_prunes_partitions_and_buckets(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    layout.write_lookup_layout(orders, "orders_lookup_test", new_location(spark, "lookup"), buckets=4)
    by_status = layout.lookup_by_status(spark, "orders_lookup_test", "PROCESSING")
    plan = _plan(by_status)
    assert "PartitionFilters: [isnotnull(status_key" in plan
    assert by_status.count() == orders.where(F.col("order_status") == "PROCESSING").count()
    any_id = orders.first().id
    by_id = layout.lookup_by_id(spark, "orders_lookup_test", any_id)
    assert by_id.count() == orders.where(F.col("id") == any_id).count()
    everything = spark.table("orders_lookup_test")
    assert _files_read(by_id) * 4 <= _files_read(everything) + 4
    assert _files_read(layout.lookup_by_status(spark, "orders_lookup_test", "PROCESSING")) <= 4
    # Empty and padded statuses survive the round trip unchanged.
    back = spark.table("orders_lookup_test").groupBy("order_status").count().collect()
    want = orders.groupBy("order_status").count().collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, want), key=str)


def test_layout_listing_counts_every_row(spark, sf001):
    listing = layout.layout_listing_job(spark, sf001)
    per_table = {r.table_name: r.n for r in listing.where("column_name = 'id'")
                 .groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    for name in layout.SHOP_TABLES:
        assert per_table[name] == read_table(spark, sf001, name).count()


def test_layout_audit_sees_overlapping_files(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    spread = new_location(spark, "spread")
    orders.repartition(4).write.parquet(spread)          # ids scattered over files
    ranged = new_location(spark, "ranged")
    orders.repartitionByRange(4, "id").write.parquet(ranged)  # disjoint id ranges
    audit = layout.layout_audit(spark, {"spread": spark.read.parquet(spread),
                                        "ranged": spark.read.parquet(ranged)})
    got = {(r.table_name, r.column_name): r.covered_by for r in audit.collect()}
    assert got[("ranged", "id")] == "file_ranges"
    assert got[("spread", "id")] is None
    assert {r.status for r in audit.collect()} == {"WARNING"}


def test_layout_audit_counts_catalog_partitions_and_buckets(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    layout.write_lookup_layout(orders, "orders_audit_test", new_location(spark, "audit-layout"), buckets=4)
    audit = layout.layout_audit(
        spark, {"orders_audit_test": spark.table("orders_audit_test")},
        catalog_tables={"orders_audit_test": "orders_audit_test"},
    )
    got = {r.column_name: r.covered_by for r in audit.collect()}
    assert got["id"] in ("bucket", "partition")
    assert got["order_status"] == "partition"
