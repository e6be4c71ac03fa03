"""Plan checks: Python only reads the documents, once and in batches; no cartesian product of inputs."""

import os

import pytest

from gasaudit import InvoiceAudit

TABLES = [
    "lines", "capacity_results", "capacity_issues", "settlement_results", "settlement_summary",
    "fee_results", "fee_day_flags", "cash_results", "cash_day_flags", "audit_status",
]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return InvoiceAudit(spark, folder, materialize="none", parsed=InvoiceAudit(spark, folder).parsed)


def test_documents_are_read_once_in_batches(spark, data_dir):
    unread = InvoiceAudit(spark, os.path.join(data_dir, "sf0.001"), materialize="none")
    plan = unread.parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", TABLES)
def test_plan_has_no_python_udf_or_cartesian_product(run, name):
    plan = getattr(run, name)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def test_dispatch_filters_reach_the_scan(spark, run):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = run.allocation_deltas._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(p for p in plan.split("PushedFilters: ")[1:] if "balancing_country" in p).split("ReadSchema")[0]
    for part in ("EqualTo(country,BE)", "EqualTo(balancing_country,BE)", "GreaterThanOrEqual(gas_day,", "LessThanOrEqual(gas_day,"):
        assert part in pushed
