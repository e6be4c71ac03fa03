"""Hand-computed cases of the settlement, trading fee and energy-in-cash checks."""

import datetime as dt

import pytest
from builders import (
    day,
    days,
    dispatch_row,
    document,
    invoice_file,
    product,
    quantity,
    record,
    spot_rows,
    write_tables,
)

from gasaudit import InvoiceAudit

JANUARY = days("2024-01-01", 31)
RUN_TS = dt.datetime(2025, 1, 1)


def settlement_tables(final_values: bool = True, prices: list[dict] | None = None) -> str:
    bill = document([product("Allocation Settlement", [
        record(1, "Allocation", "Purchases", [quantity("2024-01-02", 500, 0.03, 15)], billing_start="2024-01-01"),
    ])])

    def f(v):
        return v if final_values else None

    rows = [
        dispatch_row(day("2024-01-02"), "KESTREL PLANT", prelim=1000.0, final=f(500.0)),
        dispatch_row(day("2024-01-02"), "ORION TERMINAL", prelim=0.0, final=f(200.0)),
        dispatch_row(day("2024-01-03"), "ORION TERMINAL", prelim=0.0, final=f(9.0)),
        dispatch_row(day("2024-01-04"), "ORION TERMINAL", prelim=0.0, final=f(10.0)),
        dispatch_row(day("2024-01-05"), "ORION TERMINAL", prelim=0.0, final=f(11.0)),
        # Other countries and sites do not count.
        {**dispatch_row(day("2024-01-02"), "ORION TERMINAL", prelim=0.0, final=5000.0), "country": "be"},
        dispatch_row(day("2024-01-02"), "BORDER_A", prelim=0.0, final=5000.0),
    ]
    return write_tables(
        invoice_files=[invoice_file("INV_6000000010_202403.xml", bill)],
        dispatch=rows,
        prices=spot_rows(JANUARY, 30.0) if prices is None else prices,
    )


def test_settlement_day_flags_and_dead_band(spark):
    run = InvoiceAudit(spark, settlement_tables(), run_ts=RUN_TS)
    grid = {r.gas_day: r for r in run.settlement_variances.collect()}
    assert len(grid) == 31
    d2 = grid[day("2024-01-02")]
    assert (d2.own_purchase_kwh, d2.own_sale_kwh) == (500.0, 200.0)
    assert d2.qty_diff_kwh == pytest.approx(200.0) and d2.eur_diff == pytest.approx(6.0)
    assert [grid[day(f"2024-01-0{i}")].own_sale_kwh for i in (3, 4, 5)] == [0.0, 10.0, 11.0]
    flags = {r.gas_day: r.flag for r in run.settlement_day_flags.collect()}
    assert flags == {
        day("2024-01-02"): "Dispatch sale, no self-bill entry",
        day("2024-01-05"): "Dispatch sale, no self-bill entry",
    }
    summary = {r.line: r for r in run.settlement_summary.collect()}
    assert summary["Purchases"].status == "OK"
    assert summary["Sales"].own_kwh == pytest.approx(221.0)
    assert summary["Sales"].status == "DIFF +6.63"
    assert summary["Price Check"].status == "OK" and summary["Price Check"].diff_eur is None
    assert {r.invoice_month for r in summary.values()} == {"April 2024"}
    status = {r.check: r.status for r in run.audit_status.collect()}
    assert status["settlement"] == "FLAGGED 2"


def test_settlement_price_coverage_lists_missing_and_repeated_days(spark):
    prices = [r for r in spot_rows(JANUARY, 30.0) if r["publication_date"] != day("2024-01-09")]
    prices += spot_rows([day("2024-01-20")], 31.0)
    run = InvoiceAudit(spark, settlement_tables(prices=prices), run_ts=RUN_TS)
    rows = {(r.gas_day, r.spot_rows, r.price_missing) for r in run.settlement_price_coverage.collect()}
    assert rows == {(day("2024-01-10"), 1, True), (day("2024-01-20"), 2, False)}


def test_settlement_without_final_allocations_awaits(spark):
    run = InvoiceAudit(spark, settlement_tables(final_values=False), run_ts=RUN_TS)
    (ready,) = run.final_allocation_ready.collect()
    assert ready.ready is False
    assert run.settlement_day_flags.count() == 0
    summary = {r.line: r for r in run.settlement_summary.collect()}
    assert summary["Purchases"].status == "AWAITING FINAL" and summary["Purchases"].own_eur is None
    status = {r.check: r.status for r in run.audit_status.collect()}
    assert status["settlement"] == "AWAITING FINAL"


def fee_tables() -> str:
    fee_lines = [
        record(1, "HUBX Trading", "Variable Fee",
               [quantity("2024-01-10", 2000, 0.00195, 3.90, "MWh", "EUR/MWh", "Entry")]),
        record(2, "HUBX Trading", "Variable Fee",
               [quantity("2024-01-10", 2000, 0.00195, 3.90, "MWh", "EUR/MWh", "Exit")]),
    ]
    doc = document([product("Hub Trading Services", fee_lines)])
    t = dt.datetime(2024, 1, 10, 6)
    trades = [
        {"location": "HUBX Hub (Zone H)", "counterparty": "CP", "shippercode": "SHPX", "time": t,
         "enqueued_time": dt.datetime(2024, 1, 9, 10), "unit": "kWh", "quantity": 500000.0},
        {"location": "HUBX Hub (Zone H)", "counterparty": "CP", "shippercode": "SHPX", "time": t,
         "enqueued_time": dt.datetime(2024, 1, 9, 12), "unit": "kWh", "quantity": 1000000.0},
        {"location": "HUBX Hub (Zone H)", "counterparty": "CP", "shippercode": "SHPY", "time": t,
         "enqueued_time": dt.datetime(2024, 1, 9, 12), "unit": "kWh", "quantity": 700000.0},
        # Another hub is ignored.
        {"location": "OTHER Hub", "counterparty": "CP", "shippercode": "SHPX", "time": t,
         "enqueued_time": dt.datetime(2024, 1, 9, 12), "unit": "kWh", "quantity": 9.0e9},
    ]
    return write_tables(
        invoice_files=[invoice_file("INV_6000000020_202402.xml", doc)],
        dispatch=[
            dispatch_row(day("2024-01-10"), "HUBX", "CG-1", "Trading", nomination=-3000000.0),
            dispatch_row(day("2024-01-10"), "HUBX", "CG-2", "Trading", nomination=123.0),
            dispatch_row(day("2024-01-10"), "HUBX", "CG-3", "Balance Trading", nomination=999.0),
        ],
        shipper_mapping=[
            {"contract_group_id": "CG-1", "shipper_code": "SHPX", "node_id_delivery": "HUBX"},
            {"contract_group_id": "CG-9", "shipper_code": "SHPZ", "node_id_delivery": "HUBX",
             "valid_to": day("2023-12-31")},
        ],
        hub_trades=trades,
    )


def test_trading_fee_verdict_and_double_charge(spark):
    run = InvoiceAudit(spark, fee_tables(), run_ts=RUN_TS)
    positions = {r.shipper_code: (r.net_kwh, r.position) for r in run.shipper_net_position.collect()}
    assert positions == {"SHPX": (-2000000.0, "NET SELL"), "SHPY": (700000.0, "NET BUY")}
    (exit_day,) = run.hub_exit_volume.collect()
    assert exit_day.own_exit_kwh == 2000000.0
    (v,) = run.fee_verdict.collect()
    assert v.verdict == "VERIFIED" and v.double_charge_confirmed is True
    assert v.invoice_qty == pytest.approx(2000.0) and v.own_qty == pytest.approx(2000.0)
    assert v.invoice_eur == pytest.approx(7.8) and v.own_eur == pytest.approx(7.8)
    assert v.days_flagged == 0
    unmapped = {r.contract_id: r.volume_kwh for r in run.unmapped_contracts.collect()}
    assert unmapped == {"CG-2": 123.0}
    status = {r.check: r.status for r in run.audit_status.collect()}
    assert status["trading_fee"] == "PASS"


def cash_tables(categories=("Entry at Interconnection Point", "Exit at Interconnection Point")) -> str:
    qty = {"Entry at Interconnection Point": (800, 24), "Exit at Interconnection Point": (500, 15),
           "Exit at Storage Point": (10, 0.3)}
    recs = [
        record(i + 1, cat, "Energy in Cash", [quantity("2024-01-15", qty[cat][0], 0.03, qty[cat][1])])
        for i, cat in enumerate(categories)
    ]
    doc = document([product("Energy in Cash", recs)])
    d = day("2024-01-15")
    return write_tables(
        invoice_files=[invoice_file("INV_6000000030_202402.xml", doc)],
        dispatch=[
            dispatch_row(d, "BORDER_A", prelim=1200000.0, hour=1),
            dispatch_row(d, "BORDER_A", prelim=-200000.0, hour=2),
            dispatch_row(d, "BORDER_B", prelim=-500000.0),
            dispatch_row(d, "HUBLINK-E", prelim=-7.0e7),
            dispatch_row(d, "BORDER_B", ctype="flow", prelim=-7.0e7),
        ],
        prices=spot_rows(JANUARY, 30.0),
    )


def test_energy_in_cash_quantities_and_flags(spark):
    run = InvoiceAudit(spark, cash_tables(), run_ts=RUN_TS)
    (flows,) = run.border_flows.collect()
    assert (flows.entry_ic_kwh, flows.exit_ic_kwh) == (1000000.0, -500000.0)
    rows = {(r.category, r.gas_day): r for r in run.cash_comparison.collect()}
    entry = rows[("Entry at Interconnection Point", day("2024-01-15"))]
    assert entry.own_qty == pytest.approx(800.0) and entry.price_match and entry.own_amount == pytest.approx(24.0)
    exit_ = rows[("Exit at Interconnection Point", day("2024-01-15"))]
    assert exit_.own_qty == pytest.approx(400.0) and exit_.qty_diff_pct == -20.0
    flags = [(r.category, r.gas_day, r.flag) for r in run.cash_day_flags.collect()]
    assert flags == [("Exit at Interconnection Point", day("2024-01-15"), "QTY")]
    summary = {r.category: r for r in run.cash_summary.collect()}
    assert set(summary) == {"Entry at Interconnection Point", "Exit at Interconnection Point"}
    # Own-only days carry no invoice price, so the monthly price match fails.
    assert summary["Entry at Interconnection Point"].price_match is False
    assert summary["Exit at Interconnection Point"].days_flagged == 1
    (verdict,) = run.cash_verdict.collect()
    assert verdict.verdict == "REVIEW REQUIRED" and verdict.days_flagged == 1


def test_energy_in_cash_without_known_category_is_not_compared(spark):
    run = InvoiceAudit(spark, cash_tables(("Exit at Storage Point",)), run_ts=RUN_TS)
    (row,) = run.cash_summary.collect()
    assert (row.category, row.verdict, row.invoice_qty, row.own_qty) == ("Exit at Storage Point", "No comparison", 10.0, None)
    assert run.cash_verdict.count() == 0
    status = {r.check: r.status for r in run.audit_status.collect()}
    assert status["energy_in_cash"] == "NO COMPARISON"
    assert status["capacity"] == "SKIPPED" and status["trading_fee"] == "SKIPPED (no fee lines)"


def test_clean_rerun_replaces_only_covered_months(spark, tmp_path):
    from gasaudit.plans.sink import read_result, replace_months

    path = str(tmp_path / "flags")
    schema = "note string, check_month string"
    first = spark.createDataFrame([("a", "2024-01"), ("b", "2024-02")], schema)
    months = spark.createDataFrame([("2024-01",), ("2024-02",)], "check_month string")
    replace_months(spark, first, path, months)
    replace_months(spark, first, path, months)
    assert sorted(tuple(r) for r in read_result(spark, path).select("note", "check_month").collect()) == [
        ("a", "2024-01"), ("b", "2024-02")
    ]
    none = spark.createDataFrame([], schema)
    replace_months(spark, none, path, {"2024-01"})
    assert [tuple(r) for r in read_result(spark, path).select("note", "check_month").collect()] == [("b", "2024-02")]


def test_bills_of_a_month_share_the_first_self_bill(spark):
    def settled(line, qty):
        lines = [record(1, "Allocation", line, [quantity("2024-01-02", qty, 0.03, qty * 0.03)], billing_start="2024-01-01")]
        return document([product("Allocation Settlement", lines)])

    bills = [invoice_file(f"INV_600000004{i}.xml", settled("Purchases", 500)) for i in (0, 1)]
    self_bills = [invoice_file(f"SB_7000000001_{c}.xml", settled("Sales", qty), "self_bills") for c, qty in (("b", 999), ("a", 200))]
    root = write_tables(
        invoice_files=bills + self_bills,
        dispatch=[dispatch_row(day("2024-01-02"), "KESTREL PLANT", prelim=1000.0, final=500.0),
                  dispatch_row(day("2024-01-02"), "ORION TERMINAL", prelim=0.0, final=200.0)],
        prices=spot_rows(JANUARY, 30.0),
    )
    run = InvoiceAudit(spark, root, run_ts=RUN_TS)
    names = [b["file_path"] for b in bills]
    matches = {r.invoice_file: r.self_bill_file for r in run.match_self_bill.collect()}
    assert matches == dict.fromkeys(names, "self_bills/SB_7000000001_a.xml")
    overview = {(r.invoice_file, r.line): (r.days, r.kwh, r.eur) for r in run.settlement_overview.collect()}
    assert overview == {(n, line): v for n in names for line, v in (("Purchases", (1, 500.0, 15.0)), ("Sales", (1, 200.0, 6.0)))}
    sold = {(r.invoice_file, r.gas_day): r.sb_qty_kwh for r in run.settlement_grid.collect() if r.sb_qty_kwh}
    assert sold == {(n, day("2024-01-02")): 200.0 for n in names}
    assert run.settlement_day_flags.count() == 0
    assert {r.status for r in run.settlement_summary.collect()} == {"OK"}
    assert sorted((r.invoice_file, r.gas_day) for r in run.day_spine.collect()) == [(n, d) for n in names for d in JANUARY]


def test_expired_overlapping_and_missing_mappings(spark):
    from gasaudit.operators.fee import map_contracts, mapping_anomalies

    d = day("2024-01-10")
    nominations = spark.createDataFrame(
        [("2024-01", d, c, "Trading", "kWh", v) for c, v in (("C1", 10.0), ("C2", 20.0), ("C3", 30.0), ("C4", 40.0))],
        "check_month string, gas_day date, contract_id string, contract_type string, quantity_unit string, volume_kwh double",
    )
    mapping = spark.createDataFrame(
        [("C1", "S1", d, d), ("C2", "S2", None, day("2024-01-09")), ("C3", "S3", None, None), ("C3", "S4", day("2024-01-01"), None)],
        "contract_group_id string, shipper_code string, valid_from date, valid_to date",
    )
    mapped = {(r.contract_id, r.shipper_code) for r in map_contracts(nominations, mapping).collect()}
    assert mapped == {("C1", "S1"), ("C3", "S3"), ("C3", "S4"), ("C4", None)}
    anomalies = {tuple(r)[1:] for r in mapping_anomalies(nominations, mapping).collect()}
    assert anomalies == {("C2", "expired", 1, 20.0), ("C3", "overlap", 1, 30.0), ("C4", "unmapped", 1, 40.0)}


def test_fee_days_are_flagged_above_the_tolerance(spark):
    from gasaudit.config import DEFAULT_CONFIG
    from gasaudit.operators.fee import fee_day_flags

    rows = [("i", "2024-01", d, 100.0, 100.0 + p, p, p, 0.002) for d, p in zip(JANUARY, (1.0, -1.01, 0.0, 25.0))]
    comparison = spark.createDataFrame(
        [*rows, ("i", "2024-01", JANUARY[9], 0.0, 5.0, 5.0, None, 0.002)],
        "invoice_file string, check_month string, gas_day date, exit_qty_mwh double, own_exit_mwh double, "
        "exit_diff_mwh double, exit_diff_pct double, rate_eur_mwh double",
    )
    flags = {(r.gas_day, r.flag, r.qty_diff) for r in fee_day_flags(comparison, DEFAULT_CONFIG).collect()}
    assert flags == {(JANUARY[1], "EXIT", -1.01), (JANUARY[3], "EXIT", 25.0)}


def test_arrears_charges_are_summed_and_dropped_lines_counted(spark):
    from gasaudit.operators.periods import arrears_dropped_lines, arrears_summary

    lines = spark.createDataFrame(
        [("i", "fee", "Hub", "Entry", JANUARY[4], 2.0, 3.0, 1.0), ("i", "fee", "Hub", "Entry", JANUARY[4], None, 1.0, 2.0),
         ("i", "cash", "Exit", None, day("2024-02-01"), 7.0, None, None)],
        "invoice_file string, kind string, category string, direction string, gas_day date, qty double, amount double, up double",
    )
    summary = {tuple(r) for r in arrears_summary(lines).collect()}
    assert summary == {("i", "fee", "Hub", "Entry", 1, 2.0, 4.0, 1.5), ("i", "cash", "Exit", None, 1, 7.0, 0.0, None)}
    period = spark.createDataFrame([("i", JANUARY[0], JANUARY[-1])], "invoice_file string, arrears_start date, arrears_end date")
    dropped = [tuple(r) for r in arrears_dropped_lines(lines, period).collect()]
    assert dropped == [("i", "cash", 1, 7.0, None, day("2024-02-01"), day("2024-02-01"))]


def test_domestic_flows_and_coverage_of_a_month(spark):
    from gasaudit.config import DEFAULT_CONFIG
    from gasaudit.operators.cash import cash_coverage, domestic_daily

    flows = spark.createDataFrame(
        [("2024-01", JANUARY[0], "KESTREL PLANT", -5.0), ("2024-01", JANUARY[0], "ORION TERMINAL", -7.0),
         ("2024-01", JANUARY[0], "BORDER_A", 100.0), ("2024-01", JANUARY[1], "ORION TERMINAL", None)],
        "check_month string, gas_day date, location_id string, preliminary_allocation double",
    )
    domestic = {r.gas_day: r.domestic_kwh for r in domestic_daily(flows, DEFAULT_CONFIG).collect()}
    assert domestic == {JANUARY[0]: -12.0, JANUARY[1]: None}
    grid = spark.createDataFrame(
        [("2024-01", JANUARY[0], 12.0, 3.0, -4.0, 0.03), ("2024-01", JANUARY[1], 0.0, 1.0, 0.0, 0.0), ("2024-01", JANUARY[2], 0.0, 0.0, -1.0, None)],
        "check_month string, gas_day date, domestic_kwh double, entry_ic_kwh double, exit_ic_kwh double, price_eur_kwh double",
    )
    assert [tuple(r) for r in cash_coverage(grid).collect()] == [("2024-01", 3, 1, 4.0, -5.0, 12.0)]
