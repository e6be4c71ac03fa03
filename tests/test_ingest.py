import datetime as dt

import pandas as pd
from builders import document, invoice_file, product, quantity, record, write_tables

from gasaudit import InvoiceAudit
from gasaudit.sources import invoices


def _run(spark, files):
    return InvoiceAudit(spark, write_tables(invoice_files=files), run_ts=dt.datetime(2025, 1, 1))


def test_catalog_numbers_and_extensions(spark):
    files = [
        invoice_file("INV_6000000001_202401.xml", "<Invoice/>"),
        invoice_file("INV_6000000002_202401.XML", None),
        invoice_file("INV_6000000003_202401.pdf", None),
        invoice_file("A12345B123456789012.xml", "<Invoice/>"),
        invoice_file("no digits.xml", "<Invoice/>"),
    ]
    rows = {r.file_name: r.invoice_number for r in _run(spark, files).catalog.collect()}
    assert rows == {
        "INV_6000000001_202401.xml": "6000000001",
        "INV_6000000002_202401.XML": "6000000002",
        "A12345B123456789012.xml": "1234567890",
        "no digits.xml": "no digits.xml",
    }


def test_rejects_and_readable_split_the_catalog(spark):
    good = document([product("Energy in Cash", [record(1, "Exit at Domestic Point", "Energy in Cash", [])])])
    files = [
        invoice_file("INV_6000000001.xml", good),
        invoice_file("INV_6000000002.xml", "   "),
        invoice_file("INV_6000000003.xml", None),
        invoice_file("INV_6000000004.xml", good[: len(good) // 2]),  # deliberately truncated, made up for the test
        invoice_file("INV_6000000005.pdf", None),
    ]
    run = _run(spark, files)
    rejects = {r.file_path: r.reason for r in run.rejects.collect()}
    assert rejects == {
        "invoices/INV_6000000002.xml": "no content",
        "invoices/INV_6000000003.xml": "no content",
        "invoices/INV_6000000004.xml": "malformed",
    }
    read = {r.invoice_file for r in run.lines.collect()}
    assert read == {"invoices/INV_6000000001.xml"}


def test_lines_are_flat_trimmed_typed_and_in_document_order(spark):
    doc = document(
        [
            product(
                "  Exit at Interconnection Point (Firm) ",
                [
                    record(
                        7,
                        "Exit at Interconnection Point - Firm",
                        "  BORDER_A  ",
                        [
                            quantity("2024-01-01T00:00:00+01:00", 1000, 8.76, "24.00", "kWh/h", "EUR/kWh/h/y",
                                     "Exit", "LongTerm", "AUC-101", 1, 24),
                            quantity("2024-01-02", "abc", None, None, formula=True),
                        ],
                        detail="Tariff",
                        billing_start="2024-01-01",
                    ),
                    record(None, "Exit at Interconnection Point - Firm", "BORDER_B", [], billing_start="bad"),
                ],
            ),
            product("Energy in Cash", [record(3, "Exit at Domestic Point", "Energy in Cash",
                                              [quantity("2024-01-05", 5, 0.03, 0.15, formula=False)])]),
        ]
    )
    run = _run(spark, [invoice_file("INV_6000000001.xml", doc)])
    rows = sorted(run.lines.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == [1, 2, 3, 4]
    first, second, empty, cash = rows
    assert first.product_name == "Exit at Interconnection Point (Firm)"
    assert first.line_name == "BORDER_A" and first.line_sequence == "7"
    assert first.gas_day == dt.date(2024, 1, 1) and first.billing_start == dt.date(2024, 1, 1)
    assert (first.qty, first.up, first.amount, first.qty_unit) == (1000.0, 8.76, 24.0, "kWh/h")
    assert (first.direction, first.service_rate_type, first.contract_ref) == ("Exit", "LongTerm", "AUC-101")
    assert (first.start_hour, first.end_hour, first.has_quantity, first.has_formula) == (1, 24, True, True)
    assert second.qty is None and second.up is None and second.amount is None
    assert not empty.has_quantity and empty.line_sequence is None and empty.billing_start is None
    assert cash.has_quantity and not cash.has_formula and cash.qty is None


def test_self_bill_dedupe_keeps_smallest_name(spark):
    files = [
        invoice_file("SB_8000000001 (1).xml", "<Invoice/>", "self_bills"),
        invoice_file("SB_8000000001.xml", "<Invoice/>", "self_bills"),
        invoice_file("sb_8000000001.xml", "<Invoice/>", "self_bills"),
        invoice_file("INV_8000000001.xml", "<Invoice/>", "invoices"),
    ]
    rows = _run(spark, files).self_bills.collect()
    assert [(r.invoice_number, r.file_name) for r in rows] == [("8000000001", "SB_8000000001 (1).xml")]


def test_settlement_period_starts_mid_month(spark):
    doc = document(
        [product("Allocation Settlement", [record(1, "Allocation", "Purchases", [], billing_start="2024-03-15")])]
    )
    run = _run(spark, [invoice_file("INV_6000000001.xml", doc)])
    (p,) = run.settlement_period.collect()
    assert (p.settle_start, p.settle_end, p.check_month) == (dt.date(2024, 3, 15), dt.date(2024, 3, 31), "2024-03")


def test_line_quality_counts_every_readable_document(spark):
    doc = document([product("Energy in Cash", [
        record(None, "Exit at Domestic Point", "Energy in Cash", [quantity("2024-01-05", 5, 0.03, None, formula=False)]),
        record(2, "Exit at Domestic Point", "Energy in Cash", []),
    ])])
    files = [invoice_file("INV_6000000001.xml", doc), invoice_file("INV_6000000002.xml", "<Invoice/>")]
    rows = {r.invoice_file: tuple(r)[1:] for r in _run(spark, files).line_quality.collect()}
    assert rows == {
        "invoices/INV_6000000001.xml": (2, 1, 1, 1, 1, 0, 2),
        "invoices/INV_6000000002.xml": (0, 0, 0, 0, 0, 0, 0),
    }


def test_quantities_at_any_depth_and_repeated_line_lists(spark):
    plain = quantity("2024-01-01", 10, 1.0, "1", "kWh", "EUR/kWh")
    wrapped = f"<Bundle><Part>{plain}</Part>{plain}</Bundle>"
    one = product("Energy in Cash", [record(1, "Exit at Domestic Point", "Energy in Cash", [plain, wrapped])])
    two = one.replace("</InvoiceLines>", "</InvoiceLines><InvoiceLines>" + record(2, "x", "y", []) + "</InvoiceLines>")
    rows = _run(spark, [invoice_file("INV_6000000001.xml", document([two]))]).lines.orderBy("seq").collect()
    assert [(r.seq, r.line_sequence, r.has_quantity) for r in rows] == [
        (1, "1", True), (2, "1", True), (3, "1", True), (4, "2", False),
    ]


def test_content_after_the_document_is_malformed(spark):
    good = document([product("Energy in Cash", [])])
    # Deliberately corrupted documents, made up for the test.
    bad = {"text": good + " rest", "root": good + "<Invoice/>", "tag": good + "<Invo"}
    files = [invoice_file(f"INV_{name}.xml", content) for name, content in bad.items()]
    assert {r.reason for r in _run(spark, files).rejects.collect()} == {"malformed"}
    assert _run(spark, files).rejects.count() == 3


def test_few_parsed_documents_are_held_at_once():
    text = document([product("P", [record(1, "G", "L", [quantity("2024-01-01", 1)])])])
    found = list(invoices.parsed_batches(iter([pd.Series([text] * 45), pd.Series([text, None])])))
    assert [len(f) for f in found] == [20, 20, 5, 2]
    assert [len(r) for f in found for r in f["rows"]] == [1] * 46 + [0]
