"""Hand-computed cases of late and repeated charges, mixed units and the worklist. All documents are made up."""

import datetime as dt

from builders import day, document, invoice_file, product, quantity, record, write_tables
from test_checks import RUN_TS, settlement_tables

from gasaudit import InvoiceAudit
from gasaudit.operators.fee import fee_unit_mix
from gasaudit.plans.findings import audit_findings


def capacity_invoice(name: str, *lines: tuple[str, str]) -> dict:
    """An invoice billing May 2024 with (gas day, rate type) lines."""
    records = [
        record(i, "Exit at Interconnection Point - Firm", "BORDER_A",
               [quantity(d, 10, 1, 5, "kWh/h", "EUR", "Exit", rate, "C-1")], billing_start="2024-05-01")
        for i, (d, rate) in enumerate(lines, 1)
    ]
    return invoice_file(name, document([product("Exit at Interconnection Point (Firm)", records)]))


def test_late_and_repeated_charges(spark):
    root = write_tables(invoice_files=[
        capacity_invoice("INV_6000000050_a.xml", ("2024-04-29", "LongTerm"), ("2024-04-30", "Season"), ("2024-02-01", "Season")),
        capacity_invoice("INV_6000000050_b.xml", ("2024-05-02", "LongTerm")),
        capacity_invoice("INV_6000000051.xml", ("2024-04-29", "LongTerm"), ("2024-05-02", "LongTerm"), ("2024-05-02", "LongTerm")),
    ])
    run = InvoiceAudit(spark, root)
    late = {(r.invoice_file[-5], r.seq, r.months_back, r.regular_season, r.check_month) for r in run.capacity_back_billing.collect()}
    assert late == {("a", 1, 1, False, "2024-05"), ("a", 2, 1, True, "2024-05"), ("a", 3, 3, False, "2024-05"), ("1", 1, 1, False, "2024-05")}
    # The re-sent copy "b" does not count, and 2 May is repeated within one invoice only.
    (repeated,) = run.repeat_billing.collect()
    assert repeated.gas_day == day("2024-04-29") and repeated.invoice_numbers == ["6000000050", "6000000051"]
    assert (repeated.lines, repeated.total_eur) == (2, 10.0)


def test_positions_of_several_units(spark):
    d, t = day("2024-01-10"), dt.datetime(2024, 1, 10, 6)
    mapped = spark.createDataFrame(
        [("2024-01", d, "S1", "kWh", -3_000_000.0), ("2024-01", d, "S2", "KWH ", 5.0), ("2024-01", d, None, "therm", 9.0)],
        "check_month string, gas_day date, shipper_code string, quantity_unit string, volume_kwh double",
    )
    latest = spark.createDataFrame(
        [("2024-01", "S1", t, "MWh", 1000.0), ("2024-01", "S2", t, "kWh", 1.0), ("2024-01", "S2", t, "MWh", None)],
        "check_month string, shippercode string, time timestamp_ntz, unit string, quantity double",
    )
    rows = {(r.shipper_code, r.unit, r.quantity, r.entries, r.net_kwh) for r in fee_unit_mix(mapped, latest).collect()}
    assert rows == {("S1", "kwh", -3_000_000.0, 1, -2_999_000.0), ("S1", "mwh", 1000.0, 1, -2_999_000.0)}


def test_worklist_is_numbered_per_invoice(spark):
    rows = audit_findings(InvoiceAudit(spark, settlement_tables(), run_ts=RUN_TS)).collect()
    assert sorted((r.position, r.check, r.gas_day, r.invoice_value, r.own_value) for r in rows) == [
        (1, "settlement", day("2024-01-02"), -500.0, -300.0), (2, "settlement", day("2024-01-05"), 0.0, 11.0)
    ]
