"""Clean loading of the shop tables; the rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from sparkgate.plans import clean_load
from sparkgate.session import new_location
from sparkgate.sources.tables import CUSTOMERS, INVOICES, ORDERS, read_table


def test_a_rejected_order_takes_its_invoice_along(spark):
    day = lambda d: datetime(2026, 3, d)
    customers = [(1, "Ann", "a@x"), (2, "", "a@x"), (3, "é" * 51, ""), (4, "Bo", "")]
    orders = [
        (1, None, "SHIPPED", None, None, day(1)), (1, None, "COMPLETED", Decimal("1.00"), None, day(2)),
        (2, None, "COMPLETED", Decimal("-1.00"), None, None), (3, None, "", None, None, None),
    ]
    invoices = [(1, 1, "A", None, None), (2, 2, "B", None, None), (3, None, "", None, None), (4, 9, "", None, None), (5, 3, "A", None, None)]
    location = new_location(spark, "clean-test")
    frames = [spark.createDataFrame(rows, c.schema) for rows, c in ((customers, CUSTOMERS), (orders, ORDERS), (invoices, INVOICES))]
    found = clean_load.clean_shop_load(spark, *frames, location).collect()
    reasons = {(r.table_name.removeprefix("shop_"), r.id): r.reasons for r in found if not r.accepted}
    assert reasons == {
        ("customers", 1): ["email_repeated"], ("customers", 2): ["email_repeated", "missing_name"], ("customers", 3): ["too_long"],
        ("orders", 2): ["negative_total"], ("invoices", 1): ["number_repeated"], ("invoices", 2): ["unknown_order"],
        ("invoices", 4): ["unknown_order"], ("invoices", 5): ["number_repeated"],
    }
    assert len(found) == 4 + 3 + 5


def test_clean_tables_and_quarantine_add_up(spark, sf0001):
    tables = [read_table(spark, sf0001, c.name) for c in (CUSTOMERS, ORDERS, INVOICES)]
    location = new_location(spark, "clean-test")
    judged = clean_load.clean_shop_load(spark, *tables, location)
    quarantine = spark.read.parquet(f"{location}/quarantine")
    for contract, rows in zip((CUSTOMERS, ORDERS, INVOICES), tables):
        clean = spark.read.parquet(f"{location}/{contract.name}")
        rejected = quarantine.where(quarantine.table_name == contract.name)
        assert clean.count() + rejected.count() == rows.select("id").distinct().count()
        kept = clean.unionByName(rejected.select(*contract.columns))
        assert kept.exceptAll(rows.select(*contract.columns)).count() == 0
    assert judged.where("accepted = (size(reasons) > 0)").count() == 0
