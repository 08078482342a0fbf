"""Consistency jobs against DuckDB and against small hand-built tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from sparkgate.plans import consistency as c

ORDERS_SCHEMA = (
    "id bigint, customer_id bigint, order_status string, total decimal(10,2), "
    "created_date timestamp_ntz, updated_date timestamp_ntz"
)
INVOICES_SCHEMA = (
    "id bigint, order_id bigint, invoice_number string, amount decimal(10,2), "
    "created_date timestamp_ntz"
)

T0 = datetime(2026, 3, 1)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(i, cu, s, None if t is None else Decimal(t), T0, T0) for i, cu, s, t in rows],
        ORDERS_SCHEMA,
    )


def _invoices(spark, rows):
    return spark.createDataFrame(
        [(i, o, f"INV-{i}", None if a is None else Decimal(a), T0) for i, o, a in rows],
        INVOICES_SCHEMA,
    )


def test_set_difference_versus_anti_join(spark):
    # left keys 1, 1, 2, 2, null(not allowed for ids, so 3 stands in); right keys 2, null
    orders = _orders(spark, [(1, 1, "COMPLETED", "1"), (1, 1, "COMPLETED", "1"),
                             (2, 1, "COMPLETED", "1"), (2, 1, "COMPLETED", "1"),
                             (3, 1, "completed", "1"), (4, 1, " COMPLETED", "1")])
    invoices = _invoices(spark, [(10, 2, "1"), (11, None, "1")])
    diff = sorted(r.order_id for r in c.completed_without_invoice(orders, invoices).collect())
    assert diff == [1]
    rows = sorted(r.id for r in c.completed_missing_invoice_rows(orders, invoices).collect())
    assert rows == [1, 1]
    every = sorted(r.order_id for r in c.orders_without_invoice(orders, invoices).collect())
    assert every == [1, 3, 4]


def test_reconciliation_classes(spark):
    # Orders and invoices below are made up for the test.
    orders = _orders(spark, [
        (1, 1, "COMPLETED", "10.00"),   # OK
        (2, 1, "COMPLETED", "10.00"),   # MISSING
        (3, 1, "PENDING", "10.00"),     # UNEXPECTED
        (4, 1, "COMPLETED", "10.00"),   # DUPLICATE
        (5, 1, "COMPLETED", "10.00"),   # AMOUNT_MISMATCH
        (6, 1, "COMPLETED", None),      # OK: null equals null
        (7, 1, "PENDING", "1.00"),      # not listed
        (8, 1, "COMPLETED", "10.00"),   # OK: one of two versions has the amount
        (8, 1, "COMPLETED", "11.00"),
    ])
    invoices = _invoices(spark, [
        (1, 1, "10.00"), (3, 3, "10.00"), (40, 4, "10.00"), (41, 4, "10.00"),
        (5, 5, "9.99"), (6, 6, None), (8, 8, "10.00"), (9, 99, "1.00"), (10, None, "1"),
    ])
    got = {r.order_id: (r["class"], r.invoice_count)
           for r in c.order_invoice_reconciliation(orders, invoices).collect()}
    assert got == {
        1: ("OK", 1), 2: ("MISSING", 0), 3: ("UNEXPECTED", 1), 4: ("DUPLICATE", 2),
        5: ("AMOUNT_MISMATCH", 1), 6: ("OK", 1), 8: ("OK", 1), 99: ("ORPHAN", 1),
    }


def test_consistency_result_fails_with_ids(spark):
    orders = _orders(spark, [(i, 1, "COMPLETED", "1") for i in range(20)])
    invoices = _invoices(spark, [(100, 0, "1")])
    row = c.consistency_result(orders, invoices, max_ids=3).collect()[0]
    assert row.violations == 19
    assert row.sample_ids == [1, 2, 3]
    assert row.status == "FAIL"
