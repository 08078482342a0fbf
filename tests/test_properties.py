"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import math

import pytest

from sparkgate.plans import api, consistency, gate, hosts, load_test, logs
from sparkgate.sources import result_files

JOBS = [
    consistency.completed_without_invoice_job,
    consistency.order_invoice_reconciliation_job,
    consistency.customer_integrity_profile_job,
    load_test.endpoint_report_job,
    load_test.top_errors_by_label_job,
    gate.stage_status_job,
    gate.gate_report_text_job,
    hosts.infra_health_stage_job,
    logs.stage_timeline_job,
    logs.expected_status_check_job,
    api.route_contract_check_job,
    result_files.latest_summary_per_run_job,
]


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 6)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_partition_count_does_not_change_results(spark, sf001, job):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, sf001))
        # Many small partitions, no broadcasts: every join shuffles and AQE
        # splits what it sees as skewed.
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        many = _rows(job(spark, sf001))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert one == many
