"""Physical plans: filters reach the scan, one scan per table where promised,
and no Python evaluation, cartesian product or nested-loop join anywhere."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from sparkgate.plans import api, audit, consistency, gate, hosts, integrity, load_test, logs
from sparkgate.sources import result_files

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs that only build a plan (no writes or streams when called).
PLAN_JOBS = [
    fn
    for mod in (api, audit, consistency, gate, hosts, integrity, load_test, logs, result_files)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == mod.__name__
    and name not in ("validation_suite_job", "check_results_store_job", "samples_csv_ingest_job")
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_no_python_cartesian_or_nested_loop(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [b for b in BANNED if b in plan]


@pytest.mark.parametrize(
    "job,pushed",
    [
        (audit.customer_order_lookup_job, "EqualTo(customer_id,1000)"),
        (audit.orders_by_status_lookup_job, "EqualTo(order_status,PROCESSING)"),
        (audit.order_status_lookup_job, "EqualTo(id,1001)"),
        (audit.invoice_by_order_lookup_job, "EqualTo(order_id,1001)"),
        (consistency.completed_without_invoice_job, "EqualTo(order_status,COMPLETED)"),
    ],
    ids=lambda x: getattr(x, "__name__", str(x)),
)
def test_lookup_filters_reach_the_scan(spark, sf001, job, pushed):
    plan = plan_of(job(spark, sf001))
    assert pushed in plan


def test_dashboard_reads_orders_once_and_prunes_columns(spark, sf001):
    plan = plan_of(integrity.integrity_dashboard_job(spark, sf001))
    assert plan.count("shop_orders.parquet") == 1
    assert "ReadSchema: struct<customer_id:bigint,order_status:string,total:decimal(10,2)>" in plan
