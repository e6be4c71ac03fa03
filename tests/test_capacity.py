import datetime as dt

import pytest
from builders import day, days, document, invoice_file, product, quantity, record, write_tables

from pyspark.sql import functions as F

from gasaudit import InvoiceAudit
from gasaudit.functions import round_half_away
from gasaudit.operators import capacity
from gasaudit.operators.capacity import spread_join

LOCATIONS = [{"location_id": 1, "location_name": "Book A"}, {"location_id": 2, "location_name": "Book S"}]
COUNTRIES = [{"location_id": 1, "country_code": "BE"}, {"location_id": 2, "country_code": "BE"}]
ROUTES = [
    {"direction": "Exit", "location": "BORDER_A", "book_locations": ["Book A"], "route_type": "longterm"},
    {"direction": "Entry", "location": "BORDER_U", "book_locations": ["Book A"], "route_type": "longterm"},
    {"direction": "Entry", "location": "BORDER_S", "book_locations": ["Book S"], "route_type": "seasonal"},
]


def deal(number, instrument, start, end, side="Buy", service="Firm", status="Validated", reference="PRI-X-1"):
    return {
        "deal_number": number, "reference": reference, "instrument_type_name": instrument, "buy_sell_name": side,
        "service_type": service, "tran_status": status, "deal_start_date": day(start), "deal_end_date": day(end),
    }


def profile(number, location, start, end, price, volume):
    return {
        "deal_number": number, "location_id": location, "start_date": day(start), "end_date": day(end),
        "settlement_type_id": 1, "price": price, "calculated_profile_volume_kwh": volume,
    }


def longterm_invoice(premium: float | None = None) -> str:
    tariff = record(
        1, "Exit at Interconnection Point - Firm", "BORDER_A",
        [quantity(d, 1000, 8.76, "24.00", "kWh/h", "EUR/kWh/h/y", "Exit", "LongTerm", "AUC-101", 1, 24)
         for d in days("2024-01-01", 31)],
        detail="Tariff", billing_start="2024-01-01",
    )
    products = [product("Exit at Interconnection Point (Firm)", [tariff])]
    if premium is not None:
        auction = record(
            2, "Auction Premium on Exit at Interconnection Point - Firm", "BORDER_A",
            [quantity("2024-01-01", 1000, 0, premium, "kWh/h", "EUR", "Exit", "LongTerm", "AUC-101", 1, 24)],
            detail="Auction premium", billing_start="2024-01-01",
        )
        products.append(product("Auction Premium Exit (Firm)", [auction]))
    return document(products)


def longterm_run(spark, book_price: float, premium: float | None = None) -> InvoiceAudit:
    root = write_tables(
        invoice_files=[invoice_file("INV_6000000001_202401.xml", longterm_invoice(premium))],
        deals=[deal(100, "COMM-CAP-EXIT", "2023-10-01", "2024-09-30")],
        profile_volumes=[profile(100, 1, "2024-01-01", "2024-01-31", book_price, 744000.0)],
        locations=LOCATIONS, location_countries=COUNTRIES, routes=ROUTES,
    )
    return InvoiceAudit(spark, root, run_ts=dt.datetime(2025, 1, 1))


def test_clean_longterm_group_matches_book(spark):
    run = longterm_run(spark, 0.001)
    (row,) = run.capacity_comparison.collect()
    assert (row.invoice_kwh_h, row.book_kwh_h) == (1000.0, 1000.0)
    assert (row.invoice_eur, row.own_eur, row.gap_eur) == (744.0, 744.0, 0.0)
    assert (row.invoice_price, row.book_price, row.price_gap) == (8.76, 8.76, 0.0)
    assert run.capacity_flags.count() == 0
    (lt,) = run.longterm_position.collect()
    assert lt.matched and lt.book_kwh_h == pytest.approx(1000.0) and lt.book_eur == pytest.approx(744.0)


def test_book_location_serving_two_routes_is_reported_unbilled(spark):
    run = longterm_run(spark, 0.001)
    rows = run.unbilled_routes.collect()
    assert [(r.direction, r.location, r.capacity_type, r.type, r.note) for r in rows] == [
        ("Entry", "BORDER_U", "Firm", "LongTerm", "BOOK ONLY [Firm] (not invoiced)")
    ]
    assert rows[0].book_value == pytest.approx(1000.0) and rows[0].gas_day == dt.date(2024, 1, 1)
    issues = run.capacity_issues.collect()
    assert {r.check_month for r in issues} == {"2024-01"}


def test_premium_reprices_tariff_and_flags_premium_gap(spark):
    run = longterm_run(spark, 0.0015, premium=300.0)
    rows = {r.line_type: r for r in run.capacity_result_rows.collect()}
    tariff, prem = rows["Tariff"], rows["Auction Premium"]
    assert (tariff.own_eur, tariff.price_gap, tariff.book_price) == (744.0, 0.0, 8.76)
    assert (prem.invoice_eur, prem.own_eur, prem.gap_eur) == (300.0, 372.0, 72.0)
    flags = [r for r in run.capacity_flags.collect() if r.type == "AuctionPremium"]
    assert len(flags) == 1
    assert flags[0].note == "auction premium EUR mismatch [Firm]" and flags[0].gap_pct == 24.0
    (ap,) = run.attach_premium.collect()
    assert ap.premium_eur == 300.0


def test_seasonal_group_capacity_flag_without_price_flag(spark):
    lines = record(
        1, "Entry at Interconnection Point - Firm", "BORDER_S",
        [quantity(d, 500, 0.001, 12, "kWh/h", "EUR/kWh/h", "Entry", "Season", "DAY-1", 1, 24)
         for d in ("2024-02-12", "2024-02-13")],
        detail="Day Ahead", billing_start="2024-02-01",
    )
    doc = document([product("Entry at Interconnection Point (Firm)", [lines])])
    root = write_tables(
        invoice_files=[invoice_file("INV_6000000002_202402.xml", doc)],
        deals=[deal(200, "COMM-CAP-ENTRY", "2024-02-12", "2024-02-12"),
               deal(201, "COMM-CAP-ENTRY", "2024-02-13", "2024-02-13")],
        profile_volumes=[profile(200, 2, "2024-02-12", "2024-02-12", 0.001, 12240.0),
                         profile(201, 2, "2024-02-13", "2024-02-13", 0.001, 12240.0)],
        locations=LOCATIONS, location_countries=COUNTRIES, routes=ROUTES,
    )
    run = InvoiceAudit(spark, root, run_ts=dt.datetime(2025, 1, 1))
    (row,) = run.capacity_comparison.collect()
    assert (row.invoice_kwh_h, row.book_kwh_h, row.own_eur) == (500.0, 510.0, 24.48)
    assert row.invoice_price == pytest.approx(0.001) and row.price_gap_pct == 0.0
    flags = run.capacity_flags.collect()
    assert [(f.note, f.gap, f.gap_pct) for f in flags] == [("capacity rate mismatch [Firm]", 10.0, 2.0)]
    assert {r.pool for r in run.split_deals.collect()} == {"seasonal"}


def test_seasonal_window_and_correction_day(spark):
    def season_line(seq, d, month):
        return record(
            seq, "Entry at Interconnection Point - Firm", "BORDER_S",
            [quantity(d, 100, 0.001, 1, "kWh/h", "EUR/kWh/h", "Entry", "Season", None, 1, 24)],
            billing_start=month,
        )

    doc = document([product("Entry at Interconnection Point (Firm)", [
        season_line(1, "2024-01-05", "2024-02-01"),
        season_line(2, "2024-02-12", "2024-02-01"),
        season_line(3, "2024-03-08", "2024-03-01"),
    ])])
    root = write_tables(invoice_files=[invoice_file("INV_6000000003_202403.xml", doc)])
    run = InvoiceAudit(spark, root)
    (w,) = run.seasonal_window.collect()
    assert (w.window_start, w.window_end) == (dt.date(2024, 2, 12), dt.date(2024, 3, 8))
    assert w.correction_days == [dt.date(2024, 1, 5)] and w.scan_start == dt.date(2024, 1, 5)
    (p,) = run.invoice_period.collect()
    assert (p.invoice_month, p.first_month, p.month_end) == (dt.date(2024, 3, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 31))


def test_operator_formulas(spark):
    from gasaudit.config import DEFAULT_CONFIG
    from gasaudit.operators.capacity import annual_price_col, booking_tenor
    from gasaudit.operators.lines import service_volume

    hours = spark.createDataFrame(
        [(1, 24), (7, 12), (22, 3), (5, 4), (0, 5), (None, None)], "start_hour int, end_hour int"
    ).withColumn("qty", F.lit(10.0))
    got = [r.service_hours for r in service_volume(hours).collect()]
    assert got == [24, 6, 6, 24, 24, 24]

    deals = spark.createDataFrame(
        [(i, day("2024-01-01"), day("2024-01-01") + dt.timedelta(days=n)) for i, n in
         enumerate([360, 359, 85, 84, 27, 26])] + [(9, None, None)],
        "deal_number bigint, deal_start_date date, deal_end_date date",
    )
    tenors = [r.booking_type for r in booking_tenor(deals).orderBy("deal_number").collect()]
    assert tenors == ["Yearly", "Quarterly", "Quarterly", "Monthly", "Monthly", "Daily", "Daily"]

    prices = spark.createDataFrame([(0.001,), (1.0,), (0.009,), (0.01,), (None,)], "price double")
    annual = [r[0] for r in prices.select(annual_price_col(DEFAULT_CONFIG)).collect()]
    assert annual[:4] == pytest.approx([8.76, 8.76, 78.84, 0.0876]) and annual[4] is None


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got[:2] == [3.0, -3.0] and got[4] is None
    got2 = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got2[2] == 0.13


def season_invoice(name: str, season_day: str) -> dict:
    line = record(
        1, "Entry at Interconnection Point - Firm", "BORDER_S",
        [quantity(season_day, 500, 0.001, 12, "kWh/h", "EUR/kWh/h", "Entry", "Season", "DAY-1", 1, 24)],
        billing_start="2024-02-01",
    )
    return invoice_file(name, document([product("Entry at Interconnection Point (Firm)", [line])]))


def season_run(spark, *files: dict) -> InvoiceAudit:
    """A yearly deal with two prices for its February profile, and two daily deals."""
    root = write_tables(
        invoice_files=list(files),
        deals=[deal(200, "COMM-CAP-ENTRY", "2024-02-12", "2024-02-12"),
               deal(201, "COMM-CAP-ENTRY", "2024-02-13", "2024-02-13"),
               deal(300, "COMM-CAP-EXIT", "2023-10-01", "2024-09-30")],
        profile_volumes=[profile(200, 2, "2024-02-12", "2024-02-12", 0.001, 12240.0),
                         profile(201, 2, "2024-02-13", "2024-02-13", 0.001, 12240.0),
                         profile(300, 1, "2024-02-01", "2024-02-29", 0.001, 696000.0),
                         profile(300, 1, "2024-02-01", "2024-02-29", 0.002, 696000.0)],
        locations=LOCATIONS, location_countries=COUNTRIES, routes=ROUTES,
    )
    return InvoiceAudit(spark, root, run_ts=dt.datetime(2025, 1, 1))


def test_deal_rows_do_not_grow_with_the_invoices_of_a_month(spark):
    first, second = season_invoice("A_6000000004.xml", "2024-02-12"), season_invoice("B_6000000005.xml", "2024-02-13")
    assert season_run(spark, first).scope_top.count() == 3
    run = season_run(spark, first, second)
    assert run.scope_top.count() == 3

    def rows(df, *columns):
        return sorted((r.invoice_file[9], *[r[c] for c in columns]) for r in df.collect())

    # Each invoice still counts only the daily deals of its own seasonal days.
    assert rows(run.split_deals, "deal_number", "pool") == [
        ("A", 200, "seasonal"), ("A", 300, "longterm"), ("B", 201, "seasonal"), ("B", 300, "longterm")
    ]
    assert rows(run.seasonal_deal_sample, "rank", "deal_number") == [("A", 1, 200), ("B", 1, 201)]
    assert rows(run.route_deals, "deal_number", "location") == [("A", 200, "BORDER_S"), ("B", 201, "BORDER_S")]
    assert rows(run.seasonal_position, "matched", "book_kwh_h") == [("A", True, 510.0), ("B", True, 510.0)]
    assert len(rows(run.eligible_deals, "deal_number", "price")) == 8
    assert ("A", 300, 0.002) in (top := rows(run.top_price_profile, "deal_number", "price")) and len(top) == 6
    counts = {(r.invoice_file[9], r.billing_month): r[2:] for r in run.deal_counts.collect()}
    assert counts == {(i, m): (1, 0, 1) for i in "AB" for m in (None, dt.date(2024, 2, 1))}


def test_eligible_deals_keep_unpriced_resales_only_where_capacity_was_resold(spark):
    span = ("2023-10-01", "2024-09-30")
    exits = "COMM-CAP-EXIT"
    root = write_tables(
        invoice_files=[invoice_file("INV_6000000006.xml", longterm_invoice())],
        deals=[deal(1, exits, *span, side="Sell", reference="PRI-SEC-9"), deal(2, exits, *span, side="Sell", reference="X"),
               deal(3, exits, *span), deal(4, exits, *span, side="Sell", reference="PRI-SEC-9"),
               deal(5, exits, *span), deal(6, exits, *span, status="New")],
        profile_volumes=[profile(n, place, "2024-01-01", "2024-01-31", price, 744.0)
                         for n, place, price in ((1, 1, 0.0), (2, 1, 0.001), (3, 1, 0.0), (4, 2, 0.0), (5, 3, 0.001), (6, 1, 0.001))],
        locations=[*LOCATIONS, {"location_id": 3, "location_name": "Abroad"}],
        location_countries=[*COUNTRIES, {"location_id": 3, "country_code": "NL"}], routes=ROUTES,
    )
    assert sorted(r.deal_number for r in InvoiceAudit(spark, root).eligible_deals.collect()) == [1, 2]


def test_results_name_the_month_and_the_month_before(spark):
    records = [
        record(i, "Exit at Interconnection Point - Firm", "BORDER_A",
               [quantity(month, 1000, 8.76, 24, "kWh/h", "EUR/kWh/h/y", "Exit", "LongTerm", None, 1, 24)], billing_start=month)
        for i, month in enumerate(("2024-01-01", "2024-02-01"))
    ]
    doc = document([product("Exit at Interconnection Point (Firm)", records)])
    run = InvoiceAudit(spark, write_tables(invoice_files=[invoice_file("INV_6000000007.xml", doc)]))
    labels = {(r.billing_month.month, r.period_label, r.check_month) for r in run.capacity_results.collect()}
    assert labels == {(1, "Capacity M-1", "2024-02"), (2, "Capacity M", "2024-02")}
    counts = {r.billing_month.month: tuple(r)[3:] for r in run.capacity_line_counts.collect()}
    assert counts == {1: (1, 1, 0, 1, 0, 2, 0), 2: (1, 1, 0, 1, 0, 2, 0)}


def test_joins_with_large_results_are_spread_over_tasks(spark):
    few, many = (spark.range(0, 2000, 1, 1).select(F.lit(1).alias("k"), F.col("id").alias(c)) for c in ("a", "b"))
    joined = spread_join(few, many, ["k"], ("b",), rows_per_part=100_000)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4_000_000 and max(per_task) < 1_500_000


def test_joins_with_large_results_make_small_tasks_unasked(spark):
    few, many = (spark.range(0, 2000, 1, 1).select(F.lit(1).alias("k"), F.col("id").alias(c)) for c in ("a", "b"))
    per_task = [r["count"] for r in spread_join(few, many, ["k"], ("b",)).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4_000_000 and max(per_task) < 2_000_000


def test_eligible_profiles_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(capacity, "PROFILES_PER_TASK", 20, raising=False)
    deals = [deal(i, "COMM-CAP-EXIT", "2024-01-01", "2024-01-31") for i in range(400)]
    profiles = [profile(i, 1, "2024-01-01", "2024-01-31", 0.001, 24.0) for i in range(400)]
    root = write_tables(deals=deals, profile_volumes=profiles, locations=LOCATIONS, location_countries=COUNTRIES)
    per_task = [r["count"] for r in InvoiceAudit(spark, root).eligible_base.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 and max(per_task) < 80
