"""Audits brought up to date, and charges that no invoice has billed yet."""

import datetime as dt
import os
import tempfile

import pytest
from builders import SPOT_SERIES, day, dispatch_row, document, invoice_file, product, quantity, record, write_tables

from gasaudit import InvoiceAudit
from gasaudit.plans.catalog import NAMED_TABLES, save_named_tables
from gasaudit.plans.refresh import audit_refresh


def test_accrual_is_open_until_an_invoice_bills_it(spark):
    cash = record(1, "Entry at Interconnection Point", "Energy in Cash", [quantity("2024-01-02", 1, 0.03, 0.03)], billing_start="2024-01-01")
    doc = document([product("Transmission", [cash])])
    hub = {"contract_id": "C-9", "contract_type": "Trading"}
    root = write_tables(
        invoice_files=[invoice_file(f"{name}_6000000010.xml", doc) for name in ("INV", "INV_COPY")],
        dispatch=[
            dispatch_row(day("2024-01-02"), "BORDER_A", prelim=1000.0),
            dispatch_row(day("2024-01-02"), "BORDER_B", prelim=-500.0),
            dispatch_row(day("2024-01-02"), "KESTREL PLANT", prelim=250.0),
            {**dispatch_row(day("2024-02-03"), "HUBX", nomination=-2000.0), **hub},
            {**dispatch_row(day("2024-03-03"), "BORDER_A", prelim=1000.0), "country": "be"},
        ],
        # The day is published twice, and both prices count.
        prices=[{**SPOT_SERIES, "publication_date": day("2024-01-01"), "publisher_column_value": v} for v in (30.0, 50.0)],
        shipper_mapping=[{"contract_group_id": "C-9", "shipper_code": "SHPX0001", "node_id_delivery": "HUBX"}],
    )
    found = {(r.check_month, r.charge): tuple(r)[2:] for r in InvoiceAudit(spark, root).arrears_accrual.collect()}
    assert found == {
        ("2024-01", "energy_in_cash"): (pytest.approx(1750 * 0.0008 * 0.08), 30, 1, 0.0),
        ("2024-01", "trading_fee"): (0.0, None, 0, 0.0),
        ("2024-02", "energy_in_cash"): (0.0, 29, 0, 0.0),
        ("2024-02", "trading_fee"): (pytest.approx(0.0078), None, 0, pytest.approx(0.0078)),
    }


def database(spark, name):
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='run-')}'")
    return name, tempfile.mkdtemp(prefix="run-")


def saved_rows(spark, name):
    """The rows of each named table without the run time, and the run times of each month."""
    rows, times = {}, {}
    for table in NAMED_TABLES:
        df = spark.table(f"{name}.{table}")
        cols = sorted(c for c in df.columns if c != "run_timestamp")
        rows[table] = sorted(
            tuple(f"{v:.6g}" if isinstance(v, float) else str(v) for v in r) for r in df.select(*cols).collect()
        )
        for r in df.select("check_month", "run_timestamp").distinct().collect():
            times.setdefault((table, r.check_month), set()).add(r.run_timestamp)
    return rows, times


def test_refresh_equals_one_full_audit_and_keeps_other_months(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    (refreshed, root), (whole, other) = database(spark, "refreshed"), database(spark, "whole")
    changed = {(r.invoice_file, r.check): (r.old_status, r.new_status) for r in audit_refresh(spark, folder, dt.datetime(2024, 7, 1), refreshed, root).collect()}
    run = InvoiceAudit(spark, folder)
    save_named_tables(run, whole, other)
    status = {(r.invoice_file, r.check): r.status for r in run.audit_status.collect()}
    assert changed and all(old != new == status[key] for key, (old, new) in changed.items())
    late = {r.file_path for r in run.tables.invoice_files.filter("modified_at >= timestamp_ntz'2024-07-01 00:00:00'").collect()}
    assert {key for key in status if key[0] in late} == {key for key, (old, _) in changed.items() if old is None}
    (rows, times), (expected, _) = saved_rows(spark, refreshed), saved_rows(spark, whole)
    assert rows == expected
    assert all(len(stamps) == 1 for stamps in times.values()) and len(set.union(*times.values())) == 2
    assert times["capacity_results", "2024-11"] == {max(set.union(*times.values()))}


@pytest.mark.parametrize("cutoff, all_new", [(dt.datetime(2035, 1, 1), False), (dt.datetime(2001, 1, 1), True)])
def test_refresh_with_everything_before_or_after(spark, cutoff, all_new):
    tariff = record(1, "Exit at Interconnection Point - Firm", "BORDER_A", [quantity("2024-01-01", 744, 0.001, 1)], billing_start="2024-01-01")
    doc = document([product("Exit at Interconnection Point (Firm)", [tariff])])
    folder = write_tables(invoice_files=[invoice_file("INV_6000000011.xml", doc)])
    name, root = database(spark, "all_new" if all_new else "none_new")
    found = audit_refresh(spark, folder, cutoff, name, root).collect()
    assert len(found) == (4 if all_new else 0) and all(r.old_status is None for r in found)
