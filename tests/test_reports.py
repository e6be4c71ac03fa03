"""Evidence lists, amounts, named result tables and documents read from a folder."""

import datetime as dt
import os
import tempfile

import pytest
from builders import day, document, invoice_file, product, quantity, record, write_tables
from test_capacity import COUNTRIES, LOCATIONS, ROUTES, deal, longterm_invoice, longterm_run, profile

from gasaudit import InvoiceAudit
from gasaudit.config import DEFAULT_CONFIG
from gasaudit.operators import dispatch_quality
from gasaudit.operators.capacity import deal_metrics
from gasaudit.plans.amounts import audit_amounts
from gasaudit.plans.catalog import NAMED_TABLES, name_table, save_named_tables
from gasaudit.plans.sink import replace_months
from gasaudit.sources.folder import load_invoice_folder
from gasaudit.sources.own import shipper_map
from gasaudit.sources.tables import Tables


def stored_bytes(spark):
    top = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(place, name)) for place, _, names in os.walk(top) for name in names)


def test_amounts_split_into_compared_and_not(spark):
    run = longterm_run(spark, 0.0015, premium=300.0)
    found = {r.check: r for r in audit_amounts(run).collect()}
    assert set(found) == {"capacity", "settlement", "trading_fee", "energy_in_cash"}
    # Tariff 744 billed and supported; premium 300 billed against 372 in the books.
    assert (found["capacity"].invoice_eur, found["capacity"].own_eur) == (1044.0, 1116.0)
    assert (found["capacity"].overbilled_eur, found["capacity"].uncompared_eur) == (-72.0, 0.0)
    assert found["settlement"].status == "SKIPPED" and found["settlement"].invoice_eur == 0.0


def test_premiums_without_a_tariff_group_are_not_compared(spark):
    premium = record(
        1, "Auction Premium on Exit at Interconnection Point - Firm", "BORDER_A",
        [quantity("2024-01-01", 1000, 0, 55.5, "kWh/h", "EUR", "Exit", "LongTerm", "AUC-9", 1, 24)], billing_start="2024-01-01",
    )
    doc = document([product("Auction Premium Exit (Firm)", [premium])])
    root = write_tables(invoice_files=[invoice_file("INV_6000000003_202401.xml", doc)], locations=LOCATIONS, location_countries=COUNTRIES, routes=ROUTES)
    found = {r.check: r for r in audit_amounts(InvoiceAudit(spark, root)).collect()}
    assert (found["capacity"].invoice_eur, found["capacity"].uncompared_eur) == (0.0, 55.5)


def test_results_can_be_queried_by_name_also_without_rows(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS audit_test")
    root = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        counts = save_named_tables(longterm_run(spark, 0.001), "audit_test", root).collect()
        assert {r.table_name for r in counts} == set(NAMED_TABLES)
        by_name = {r.table_name: (r.check_month, r.rows, r.invoices) for r in counts}
        assert by_name["capacity_results"] == ("2024-01", 1, 1) and by_name["capacity_flags"] == ("2024-01", 1, 1)
        assert by_name["fee_flags"] == (None, 0, 0)
    assert spark.sql("SELECT note FROM audit_test.capacity_flags").first()[0] == "BOOK ONLY [Firm] (not invoiced)"
    assert "gas_day" in spark.table("audit_test.cash_flags").columns


def test_named_table_gets_new_columns_and_keeps_other_months(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/notes"
    spark.sql("CREATE DATABASE IF NOT EXISTS audit_test")
    for rows, columns in (([("a", "2024-01"), ("b", "2024-02")], "note string"), ([("c", 5, "2024-02")], "note string, n int")):
        df = spark.createDataFrame(rows, f"{columns}, check_month string")
        replace_months(spark, df, path, {r[-1] for r in rows})
        name_table(spark, "audit_test.notes", path)
    found = spark.sql("SELECT note, n, check_month FROM audit_test.notes ORDER BY note").collect()
    assert [tuple(r) for r in found] == [("a", None, "2024-01"), ("c", 5, "2024-02")]


def test_checks_agree_on_a_folder_and_on_the_table(spark):
    root, folder = longterm_run(spark, 0.001).tables.root, tempfile.mkdtemp(prefix="run-") + "/in [x] {1}"
    names = ["invoices/INV_6000000001_202401.xml", "invoices/sub é/50% off (1).XML", "self_bills/a b+c.xml", "invoices/scan.pdf"]
    texts = [longterm_invoice(), "<Invoice>\r\n é", "", "no invoice"]
    for name, text in zip(names, texts):
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    for place in (folder, f"file://{folder}/"):
        found = {r.file_path: r for r in load_invoice_folder(spark, place).collect()}
        assert {k: r.content for k, r in found.items()} == dict(list(zip(names, texts))[:3])
        assert found[names[1]].folder == "invoices" and found[names[1]].file_name == "50% off (1).XML"
        assert isinstance(found[names[1]].modified_at, dt.datetime)
    (row,) = InvoiceAudit(spark, Tables(spark, root, folder)).capacity_comparison.collect()
    assert row.invoice_file == names[0] and (row.invoice_kwh_h, row.own_eur) == (1000.0, 744.0)


def test_shipper_map_copies_the_hub_rows_and_counts_them(spark):
    hub = DEFAULT_CONFIG.hub_location
    rows = [
        ("C1", " shpx1 ", hub, day("2024-01-01"), None), ("C1", " shpx1 ", hub, day("2024-01-01"), None), ("C2", None, hub, None, None),
        ("C3", "SHPX1", hub, None, day("2024-02-01")), ("C4", "SHPX9", hub.lower(), None, None), ("C5", "SHPX9", "OTHER", None, None),
    ]
    mapping = spark.createDataFrame(rows, "contract_group_id string, shipper_code string, node_id_delivery string, valid_from date, valid_to date")
    found = sorted(map(tuple, shipper_map(mapping, DEFAULT_CONFIG).collect()), key=str)
    assert found == sorted([(r[0], r[1], r[3], r[4], 4, 2) for r in rows[:4]], key=str)


def test_deal_metrics_of_hand_computed_profiles(spark):
    deals = [
        deal(1, "COMM-CAP-ENTRY", "2024-01-01", "2024-01-31", reference="PRI-SEC-77-1"),
        deal(2, "COMM-CAP-EXIT", "2024-01-01", "2024-01-31", reference="PRI-8"), deal(3, "COMM-PHYS", "2024-01-01", "2024-01-31"),
    ]
    profiles = [
        profile(1, 5, "2024-02-10", "2024-02-11", 0.5, 4800.0), profile(2, 5, "2024-03-01", "2024-02-29", 2.0, -24.0),
        profile(2, 6, "2024-03-01", "2024-03-01", 2.0, None), profile(3, 5, "2024-03-01", "2024-03-01", 2.0, 24.0),
    ]
    tables = InvoiceAudit(spark, write_tables(deals=deals, profile_volumes=profiles)).tables
    found = {(r.deal_number, r.location_id): r for r in deal_metrics(tables.deals, tables.profile_volumes).collect()}
    assert set(found) == {(1, 5), (2, 5), (2, 6)}
    one = found[1, 5]
    assert (one.direction, one.allocation_id, one.billing_month) == ("Entry", "77", day("2024-02-01"))
    assert (one.capacity_kwh_h, one.book_eur) == (pytest.approx(100.0), pytest.approx(2400.0))
    assert (found[2, 5].direction, found[2, 5].allocation_id, found[2, 5].capacity_kwh_h, found[2, 5].book_eur) == ("Exit", None, None, -48.0)
    assert found[2, 6].capacity_kwh_h is None and found[2, 6].book_eur is None


def test_flow_records_are_dealt_to_tasks_by_their_number(spark, monkeypatch, capsys):
    monkeypatch.setattr(dispatch_quality, "ROWS_PER_TASK", 20, raising=False)
    flows = [{"country": "BE", "balancing_country": "BE", "gas_day": day("2024-01-01"), "gas_hour": i % 150, "location_id": "A",
              "quantity_unit": "kWh", "preliminary_allocation": 2.0} for i in range(400)]
    report = dispatch_quality.dispatch_quality_report(Tables(spark, write_tables(dispatch=flows)).dispatch, DEFAULT_CONFIG)
    assert [tuple(r)[:5] for r in report.collect()] == [("2024-01", "A", 400, 250, 500.0)]
    report.explain()
    assert "21), REPARTITION_BY_NUM" in capsys.readouterr().out
