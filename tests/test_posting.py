"""Posting accepted orders, on exchanges made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from sparkgate.plans import posting
from sparkgate.session import new_location
from sparkgate.sources import sinks
from sparkgate.sources.tables import INVOICES, ORDERS

EXCHANGE = (
    "request_id long, run_id long, method string, path string, request_body string, start_ns long, end_ns long, response string"
)
AS_OF = datetime(2026, 3, 30)


def inputs(spark):
    made = lambda i, order, body, start=5, method="POST", path="/api/v2/orders", status=201: (
        i, 1, method, path, body, start, start + 1, f'{{"id": {order}}}\n{status}'
    )
    exchanges = [
        made(1, 10, '{"customer_id": 7, "total": "12.345"}'),
        made(2, 10, '{"customer_id": 8, "total": 1}', start=4),  # began earlier
        made(3, 11, "customer_id=9&total=5.00"),
        made(4, 12, None), made(5, 13, '{"total": -1}'), made(6, 14, '{"total": 2}'), made(7, 15, '{"total": 3}'),
        made(8, 16, "{}", method="post"), made(9, 17, "{}", path="/api/v1/orders"), made(10, 18, "{}", status=200),
        made(11, 19, '{"total": 1, "total": 4}'),
    ]
    invoices = [(15, None, "A", None, None), (99, 11, "B", None, None)]
    return (
        spark.createDataFrame(exchanges, EXCHANGE),
        spark.createDataFrame([(14, None, None, None, None, None)], ORDERS.schema),
        spark.createDataFrame(invoices, INVOICES.schema),
    )


def expected():
    total = lambda text: None if text is None else Decimal(text)
    rows = [(10, 8, "1.00", "INV-10"), (11, 9, "5.00", None), (12, None, None, "INV-12"), (15, None, "3.00", None), (19, None, "4.00", "INV-19")]
    return [(i, customer, "COMPLETED", total(t), AS_OF, AS_OF, number) for i, customer, t, number in rows]


def test_orders_and_invoices_are_posted_once(spark):
    tables, location = inputs(spark), new_location(spark, "posting-test")
    for _ in range(2):
        assert sorted(map(tuple, posting.post_accepted_orders(spark, *tables, location).collect())) == expected()
        assert sinks.read_or_empty(spark, f"{location}/shop_orders", ORDERS.schema).count() == 5
        bills = sinks.read_or_empty(spark, f"{location}/shop_invoices", INVOICES.schema).collect()
        assert sorted((b.id, b.order_id, b.amount, b.created_date) for b in bills) == [
            (10, 10, Decimal("1.00"), AS_OF), (12, 12, None, AS_OF), (19, 19, Decimal("4.00"), AS_OF),
        ]


def test_a_rerun_completes_a_run_that_stopped_between_the_tables(spark, monkeypatch):
    tables, location = inputs(spark), new_location(spark, "posting-test")

    def fail_at_invoices(spark, rows, path, contract, defaults):
        if contract is INVOICES:
            raise OSError("lost")
        sinks.append_missing(spark, rows, path, contract, defaults)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(posting, "append_missing", fail_at_invoices)
        posting.post_accepted_orders(spark, *tables, location)
    assert {r.invoice_number for r in posting.posted_orders(spark, location).collect()} == {None}
    assert sorted(map(tuple, posting.post_accepted_orders(spark, *tables, location).collect())) == expected()
