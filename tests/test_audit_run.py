"""The full audit run: nine result tables written per month, and a rerun changes nothing."""

import datetime as dt
import os
import tempfile

from gasaudit import InvoiceAudit
from gasaudit.plans.sink import read_result, run_invoice_audit

TABLES = {
    "capacity_results": "capacity_results",
    "capacity_flags": "capacity_issues",
    "settlement_daily": "settlement_results",
    "settlement_summary": "settlement_summary",
    "settlement_flags": "settlement_day_flags",
    "fee_results": "fee_results",
    "fee_flags": "fee_day_flags",
    "cash_results": "cash_results",
    "cash_flags": "cash_day_flags",
}


def _written(spark, out):
    counts = {}
    for name in TABLES:
        path = os.path.join(out, name)
        counts[name] = read_result(spark, path).count() if os.path.isdir(path) else 0
    return counts


def test_audit_writes_every_table_and_reruns_cleanly(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    ts = dt.datetime(2025, 1, 1)
    status = run_invoice_audit(spark, folder, out, run_ts=ts)
    assert {r.check for r in status.collect()} == {"capacity", "settlement", "trading_fee", "energy_in_cash"}
    first = _written(spark, out)
    run = InvoiceAudit(spark, folder, run_ts=ts)
    for name, prop in TABLES.items():
        assert first[name] == getattr(run, prop).count(), name
    run_invoice_audit(spark, folder, out, run_ts=ts)
    assert _written(spark, out) == first
    lines = spark.read.parquet(os.path.join(out, "invoice_lines"))
    assert lines.count() == run.lines.count()
