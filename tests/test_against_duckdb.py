"""Every job that has reference SQL returns the same rows as DuckDB at sf0.01.

A module pairs ``<name>_job`` with ``<NAME>_SQL``; the SQL is run by DuckDB
over the same Parquet tables, registered as views under their names.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows

MODULES = [
    "sparkgate.plans.consistency",
    "sparkgate.plans.integrity",
    "sparkgate.plans.audit",
    "sparkgate.plans.load_test",
    "sparkgate.plans.load_trends",
    "sparkgate.plans.declared_rules",
    "sparkgate.plans.api",
    "sparkgate.plans.hosts",
    "sparkgate.plans.logs",
    "sparkgate.plans.gate",
    "sparkgate.plans.loading",
    "sparkgate.plans.layout",
    "sparkgate.plans.root_causes",
    "sparkgate.plans.clean_load",
    "sparkgate.plans.posting",
    "sparkgate.plans.incidents",
    "sparkgate.plans.repairs",
    "sparkgate.plans.verdict_audit",
    "sparkgate.plans.log_patterns",
    "sparkgate.plans.audit_trail",
    "sparkgate.sources.tables",
    "sparkgate.streaming.load",
    "sparkgate.streaming.ingest",
    "sparkgate.sources.result_files",
]


def _pairs():
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, f"{name}_job"):
                    yield pytest.param(mod_name, name, id=name)


@pytest.mark.parametrize("mod_name,name", list(_pairs()))
def test_job_matches_sql(spark, sf001, mod_name, name):
    mod = importlib.import_module(mod_name)
    job = getattr(mod, f"{name}_job")
    sql = getattr(mod, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("mod_name,name", list(_pairs()))
def test_job_matches_sql_on_odd_rows(spark, data_root, mod_name, name):
    import os

    odd = os.path.join(data_root, "odd")
    mod = importlib.import_module(mod_name)
    job = getattr(mod, f"{name}_job")
    sql = getattr(mod, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, odd), sql, odd)
