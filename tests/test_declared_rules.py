"""Rules of declared tables, under any names."""

from __future__ import annotations

from pyspark.sql import types as T

from sparkgate.plans.declared_rules import declared_contract_check
from sparkgate.sources.tables import TableContract

PARCELS = TableContract(
    "parcels", T.StructType(), primary_key=("code",), unique=(("label",),), required=("label",),
    max_bytes={"label": 3}, allowed={"state": ("new", "sent")}, non_negative=("weight",),
    references={"depot": ("depots", "number")},
)


def test_rules_of_another_table(spark):
    parcels = spark.createDataFrame(
        [
            (1, "a", "new", 1.0, 7), (1, "a", "NEW", -1.0, 8), (2, "", "", None, None),
            (None, None, None, 0.0, 8), (3, "éé", "sent", 2.0, 7),
        ],
        "code long, label string, state string, weight double, depot long",
    )
    depots = spark.createDataFrame([(7,), (7,), (None,)], "number long")
    got = {
        (r.column_name, r.rule): (r.violations, r.status)
        for r in declared_contract_check({"parcels": parcels, "depots": depots}, [PARCELS]).collect()
    }
    assert got == {
        ("code", "primary_key"): (3, "FAIL"),
        ("label", "unique"): (2, "FAIL"),
        ("label", "required"): (2, "FAIL"),
        ("label", "max_bytes"): (1, "FAIL"),
        ("state", "allowed"): (1, "FAIL"),
        ("weight", "non_negative"): (1, "FAIL"),
        ("depot", "foreign_key"): (2, "FAIL"),
    }


def test_an_empty_table_breaks_no_rule(spark):
    rows = spark.createDataFrame([], "code long, label string, state string, weight double, depot long")
    depots = spark.createDataFrame([], "number long")
    got = declared_contract_check({"parcels": rows, "depots": depots}, [PARCELS]).collect()
    assert len(got) == 7 and all(r.violations == 0 and r.status == "PASS" for r in got)
