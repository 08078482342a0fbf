"""Repairs and comparisons of shop tables, on rows made up for the tests."""

from __future__ import annotations

from sparkgate.plans import audit_trail, consistency, repairs
from sparkgate.session import new_location
from sparkgate.sources.tables import CUSTOMERS, INVOICES, ORDERS


def orders(spark, rows):
    return spark.createDataFrame([(i, customer, status, None, None, None) for i, customer, status in rows], ORDERS.schema)


def test_customers_merge_once(spark):
    customers = spark.createDataFrame([
        (5, " ", "A@x.test"), (7, None, " a@x.test\t"), (9, "Ann", "a@X.test"), (3, "Bo", "b@x.test"),
        (1, "No", None), (2, "No", None), (4, None, " "), (6, "", ""),
    ], CUSTOMERS.schema)
    held = orders(spark, [(1, 9, "A"), (1, 9, "B"), (2, 7, "A"), (3, 5, "A"), (4, None, "A"), (5, 77, "A")])
    place = new_location(spark, "merge-test")
    got = {r.id: (r.name, r.email, r.merged_ids, r.moved_orders) for r in repairs.merge_customers(spark, customers, held, place).collect()}
    assert got == {
        5: ("Ann", "A@x.test", [7, 9], 3), 3: ("Bo", "b@x.test", [], 0), 1: ("No", None, [], 0), 2: ("No", None, [], 0),
        4: (None, " ", [], 0), 6: ("", "", [], 0),
    }
    merged, moved = (spark.read.parquet(f"{place}/{t}") for t in ("shop_customers", "shop_orders"))
    assert sorted((r.id, r.customer_id or 0, r.order_status) for r in moved.collect()) == [
        (1, 5, "A"), (1, 5, "B"), (2, 5, "A"), (3, 5, "A"), (4, 0, "A"), (5, 77, "A"),
    ]
    again = repairs.merge_customers(spark, merged, moved, new_location(spark, "merge-test"))
    assert again.where("size(merged_ids) > 0 or moved_orders > 0").count() == 0


def test_lost_invoices_are_linked_once(spark):
    held = orders(spark, [(i, 1, "COMPLETED") for i in (10, 11, 12, 13, 13)])
    invoices = spark.createDataFrame([(i, order, number, None, None) for i, order, number in [
        (1, None, " inv-10\n"), (2, 99, "INV-11"), (3, 11, "x"), (4, None, "INV-12"), (5, None, "INV-12"),
        (6, None, None), (7, None, "INV-013"), (8, 98, "INV-13"), (9, None, "INV-77"), (20, None, "INV-99999999999999999999"),
    ]], INVOICES.schema)
    place = new_location(spark, "links-test")
    got = {r.id: (r.old_order_id, r.new_order_id, r.outcome) for r in repairs.repair_invoice_links(spark, invoices, held, place).collect()}
    assert got == {
        1: (None, 10, "RELINKED"), 2: (99, None, "BILLED"), 4: (None, None, "AMBIGUOUS"), 5: (None, None, "AMBIGUOUS"),
        6: (None, None, "UNKNOWN"), 7: (None, None, "UNKNOWN"), 8: (98, 13, "RELINKED"), 9: (None, None, "UNKNOWN"),
        20: (None, None, "UNKNOWN"),
    }
    repaired = spark.read.parquet(f"{place}/shop_invoices")
    assert {r.id for r in repaired.exceptAll(invoices).collect()} == {1, 8} and repaired.count() == invoices.count()
    assert repairs.lost_invoices(repaired, held).where("outcome = 'RELINKED'").count() == 0
    missing = [r.order_id for r in consistency.completed_without_invoice(held, repaired).select("order_id").collect()]
    assert missing == [12]


def test_recorded_changes_lead_from_one_state_to_the_other(spark):
    earlier = orders(spark, [(1, 1, "A"), (2, None, "A"), (3, 3, None), (4, 4, "A ")])
    later = orders(spark, [(1, 1, "A"), (2, 2, "B"), (4, 4, "A"), (5, None, None)])
    trail = new_location(spark, "trail-test")
    changes = audit_trail.record_changes(spark, earlier, later, trail).collect()
    assert sorted((r.id, r.change, r.changed_columns) for r in changes) == [
        (2, "update", ["customer_id", "order_status"]), (3, "delete", []), (4, "update", ["order_status"]), (5, "insert", []),
    ]
    state = {r.id: r.asDict() for r in earlier.collect()}
    for r in changes:
        state.pop(r.id, None)
        if r.new:
            state[r.id] = r.new.asDict()
    assert state == {r.id: r.asDict() for r in later.collect()}
    back = audit_trail.record_changes(spark, later, earlier, trail)
    assert {r.id: r.change for r in back.collect()} == {2: "update", 3: "insert", 4: "update", 5: "delete"}
    assert spark.read.parquet(trail).count() == 8
    assert audit_trail.state_changes(later, later).count() == 0
