"""The distributed XML flattening against a plain Python walk of the same documents."""

import datetime as dt
import math
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from gasaudit import InvoiceAudit


def _text(el):
    if el is None or el.text is None:
        return None
    t = el.text.strip()
    return t or None


def _attr(el, name):
    if el is None:
        return None
    v = el.get(name)
    if v is None:
        return None
    v = v.strip()
    return v or None


def _day(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s[:10])
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _num(s):
    if s is None:
        return None
    try:
        v = float(s)
    except ValueError:
        return None
    return None if math.isinf(v) or math.isnan(v) else v


def _int(s):
    if s is None or not re.fullmatch(r"[+-]?\d+", s):
        return None
    return int(s)


def brute_force_lines(folder):
    files = pq.read_table(os.path.join(folder, "invoice_files.parquet")).to_pylist()
    out = []
    for f in files:
        if not f["file_name"].lower().endswith(".xml") or f["content"] is None or not f["content"].strip():
            continue
        try:
            root = ET.fromstring(f["content"])
        except ET.ParseError:
            continue
        seq = 0
        for prod in root.findall("./Products/CustomerProduct"):
            pname = _text(prod.find("ProductName"))
            for rec in prod.findall("./InvoiceLines/InvoiceLine"):
                base = (
                    _attr(rec, "InvoiceLineSequence"), pname, _text(rec.find("InvoiceLineGroup")),
                    _text(rec.find("InvoiceLine")), _text(rec.find("InvoiceLineDetail")),
                    _day(_text(rec.find("BillingStartDate"))),
                )
                quantities = rec.findall("BilledQuantity") or [None]
                for q in quantities:
                    seq += 1
                    if q is None:
                        out.append((f["file_path"], seq) + base + (None,) * 5 + (False, False) + (None,) * 5)
                        continue
                    info = q.find("AdditionalInformation")
                    pfi = q.find("PriceFormulaInformation")
                    qty_el = None if pfi is None else pfi.find("QTY")
                    up_el = None if pfi is None else pfi.find("UP")

                    def child(tag):
                        return None if info is None else _text(info.find(tag))

                    out.append(
                        (f["file_path"], seq) + base + (
                            _day(_text(q.find("EconomicStartDate"))), child("Direction"), child("ServiceRateType"),
                            child("ContractReference"), _int(child("ServiceStartGasHour")),
                        ) + (
                            _int(child("ServiceEndGasHour")), True, pfi is not None,
                            _num(_attr(qty_el, "QTY")), _attr(qty_el, "QTYUnit"), _num(_attr(up_el, "UP")),
                            _attr(up_el, "UPUnit"), _num(_text(q.find("BilledQuantityAmount"))),
                        )
                    )
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("table_set", ["odd", "sf0.01", "sf0.1"])
def test_invoice_lines_match_a_python_walk(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    cols = [
        "invoice_file", "seq", "line_sequence", "product_name", "category", "line_name", "detail", "billing_start",
        "gas_day", "direction", "service_rate_type", "contract_ref", "start_hour", "end_hour", "has_quantity",
        "has_formula", "qty", "qty_unit", "up", "up_unit", "amount",
    ]
    got = sorted(
        (tuple(r) for r in InvoiceAudit(spark, folder, materialize="none").lines.select(*cols).collect()),
        key=lambda r: (r[0], r[1]),
    )
    want = brute_force_lines(folder)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (g, w)


LINE_COLS = [
    "invoice_file", "seq", "line_sequence", "product_name", "category", "line_name", "detail", "billing_start",
    "gas_day", "direction", "service_rate_type", "contract_ref", "start_hour", "end_hour", "has_quantity",
    "has_formula", "qty", "qty_unit", "up", "up_unit", "amount",
]


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    import pandas as pd

    folder = os.path.join(data_dir, "odd")
    lines = pd.DataFrame(brute_force_lines(folder), columns=LINE_COLS)
    lines["folder"] = lines.invoice_file.str.split("/").str[0]
    return folder, lines, InvoiceAudit(spark, folder)


def _month(d):
    return None if d is None else d.replace(day=1)


def _month_end(d):
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def test_periods_match_brute_force(odd):
    _, lines, run = odd
    keyword = {"invoices": "allocation settlement", "self_bills": "allocation settl"}
    want_settle = {}
    for r in lines.sort_values(["invoice_file", "seq"]).itertuples():
        name = (r.product_name or "").lower()
        if (
            r.line_sequence is not None and r.billing_start is not None and keyword[r.folder] in name
            and "transm" not in name and "imbal" not in name and r.invoice_file not in want_settle
        ):
            want_settle[r.invoice_file] = (r.billing_start, _month_end(r.billing_start))
    got_settle = {p.invoice_file: (p.settle_start, p.settle_end) for p in run.settlement_period.collect()}
    assert got_settle == want_settle

    arrears = lines[
        (lines.folder == "invoices") & lines.line_sequence.notna() & lines.has_quantity & lines.gas_day.notna()
        & (((lines.line_name == "Variable Fee") & (lines.category == "HUBX Trading")) | (lines.line_name == "Energy in Cash"))
    ]
    first = arrears.groupby("invoice_file").gas_day.min().map(_month).to_dict()
    got_periods = {p.invoice_file: p.invoice_month for p in run.invoice_period.collect()}
    want = {f: first.get(f, got_periods.get(f)) for f in set(first) | set(got_periods)}
    got = {p.invoice_file: p.arrears_start for p in run.arrears_period.collect()}
    assert got == want


def test_daily_totals_match_brute_force(odd):
    import pandas as pd

    _, lines, run = odd
    keyword = {"invoices": "allocation settlement", "self_bills": "allocation settl"}
    name = lines.product_name.fillna("").str.lower()
    kw = lines.folder.map(keyword)
    match = pd.Series([k in n and "transm" not in n and "imbal" not in n for k, n in zip(kw, name)], index=lines.index)
    s = lines[
        match & lines.line_sequence.notna() & lines.has_quantity & lines.gas_day.notna() & lines.amount.notna()
        & lines.has_formula
    ].sort_values("seq")
    want = {}
    for (f, d), g in s.groupby(["invoice_file", "gas_day"]):
        want[(f, d)] = (
            pytest.approx(g.qty.fillna(0).sum()), g.up.fillna(0).iloc[0], pytest.approx(g.amount.sum())
        )
    got = {(r.invoice_file, r.gas_day): (r.qty_kwh, r.up, r.amount_eur) for r in run.settlement_daily_totals.collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k]


def test_tariff_groups_match_brute_force(odd):
    import pandas as pd

    _, lines, run = odd
    prefixes = (
        "Entry at Interconnection Point (Firm)", "Exit at Interconnection Point (Firm)",
        "Entry at Interconnection Point (Interruptible)", "Exit at Interconnection Point (Interruptible)",
    )
    groups = (
        "Entry at Interconnection Point - Firm", "Exit at Interconnection Point - Firm",
        "Entry at Interconnection Point - Interruptible", "Exit at Interconnection Point - Interruptible",
        "Auction Premium on Entry at Interconnection Point - Firm",
        "Auction Premium on Exit at Interconnection Point - Firm",
    )
    p = lines.product_name.fillna("")
    cap = lines[
        lines.has_quantity & (lines.folder == "invoices") & lines.category.isin(groups)
        & (p.map(lambda n: n.startswith(prefixes)) | p.str.contains("Auction") | p.str.contains("Premium"))
    ].copy()
    detail = cap.detail.fillna("").str.lower()
    cap = cap[~(detail.str.contains("auction") | detail.str.contains("premium"))]
    cap["capacity_type"] = [("Interruptible" if "Interruptible" in n else "Firm") for n in cap.product_name]
    cap["billing_month"] = cap.billing_start.map(_month)
    keys = ["invoice_file", "billing_month", "direction", "line_name", "service_rate_type", "capacity_type"]
    want = {}
    for k, g in cap.groupby(keys, dropna=False):
        k = tuple(None if (not isinstance(v, str) and pd.isna(v)) else v for v in k)
        days = g.gas_day.dropna().nunique()
        want[k] = (round(g.amount.fillna(0).sum(), 6), days, round(g.qty.sum() / days, 6) if days else None)
    got = {
        (r.invoice_file, r.billing_month, r.direction, r.location, r.service_rate_type, r.capacity_type): (
            round(r.tariff_eur, 6), r.num_days, None if r.invoice_kwh_h is None else round(r.invoice_kwh_h, 6)
        )
        for r in run.tariff_summary.collect()
    }
    assert got == want
