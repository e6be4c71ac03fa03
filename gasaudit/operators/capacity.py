"""Capacity: booked border capacity and auction premiums against the deal book.

Invoice side: the six capacity line groups, summed per billing month,
direction, location, rate type and capacity type. Own side: the validated
capacity deals of the country, split into a long-term pool (netted) and a
seasonal pool (not netted), reached through configured routes.

The deal book is worked through once per *scope*, the end of the invoice month,
so this work grows with the months audited and not with their invoices.
An invoice's own seasonal days meet the deal book only after it is summed
per location and start day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasaudit.config import (
    CAPACITY_INSTRUMENTS,
    CAPACITY_SERVICE_TYPES,
    VALIDATED,
    AuditConfig,
)
from gasaudit.functions import days_in_month, first_by_seq, month_key, round_half_away, safe_div

GROUP_KEYS = ["billing_month", "direction", "location", "service_rate_type", "capacity_type"]
AUCTION_ID = r"AUC-(\d+)"
PROFILES_PER_TASK = 100_000
INVOICES_PER_TASK = 500
PAIRS_PER_PART = 250_000


def _sorted_join(c: str, sep: str) -> F.Column:
    return F.array_join(F.array_sort(F.collect_set(F.col(c))), sep)


def group_key() -> F.Column:
    """Deterministic key of a capacity group whose parts may be null."""
    return F.to_json(F.struct(*GROUP_KEYS))


# ---------------------------------------------------------------- invoice side


def tariff_summary(classified: DataFrame) -> DataFrame:
    """Non-auction capacity lines per invoice, month, direction, location, rate type and capacity type."""
    agg = (
        classified.filter(~F.col("is_auction"))
        .groupBy("invoice_file", *GROUP_KEYS)
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("tariff_eur"),
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"),
            F.coalesce(F.sum("volume_kwh"), F.lit(0.0)).alias("total_volume_kwh"),
            F.countDistinct("gas_day").alias("num_days"),
            first_by_seq("up").alias("up"),
            first_by_seq("up_unit").alias("up_unit"),
            _sorted_join("detail", " | ").alias("details"),
            _sorted_join("contract_ref", ", ").alias("contracts"),
        )
    )
    return agg.select(
        "invoice_file", *GROUP_KEYS, "tariff_eur", "total_qty", "total_volume_kwh", "num_days",
        F.when(F.col("num_days") > 0, F.col("total_qty") / F.col("num_days")).alias("invoice_kwh_h"),
        "up", "up_unit", "details", "contracts",
    )


def auction_summary(classified: DataFrame) -> DataFrame:
    """Auction premiums per invoice, month, direction and location with their auction ids."""
    return (
        classified.filter(F.col("is_auction"))
        .groupBy("invoice_file", "billing_month", "direction", "location")
        .agg(
            F.sum("amount").alias("auction_eur"),
            _sorted_join("contract_ref", ", ").alias("contracts"),
            F.array_sort(
                F.array_distinct(F.flatten(F.collect_list(F.regexp_extract_all("contract_ref", F.lit(AUCTION_ID), 1))))
            ).alias("auction_ids"),
        )
    )


def capacity_line_counts(classified: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Line counts and long-term and seasonal group counts per invoice, month and capacity type."""
    keys = ["invoice_file", "billing_month", "capacity_type"]
    lines = classified.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_auction")).alias("tariff_lines"),
        F.count_if(F.col("is_auction")).alias("auction_lines"),
    )
    groups = tariffs.groupBy(*keys).agg(
        F.count_if(F.col("service_rate_type") == "LongTerm").alias("longterm_groups"),
        F.count_if(F.col("service_rate_type") == "Season").alias("seasonal_groups"),
    )
    per_invoice = classified.groupBy("invoice_file").agg(
        F.count_if(F.col("capacity_type") == "Firm").alias("firm_lines"),
        F.count_if(F.col("capacity_type") == "Interruptible").alias("interruptible_lines"),
    )
    cond = [lines[k].eqNullSafe(groups[k]) for k in keys]
    j = lines.join(groups, cond, "left").select(
        *[lines[k] for k in keys], "lines", "tariff_lines", "auction_lines",
        F.coalesce(groups["longterm_groups"], F.lit(0)).alias("longterm_groups"),
        F.coalesce(groups["seasonal_groups"], F.lit(0)).alias("seasonal_groups"),
    )
    return j.join(per_invoice, "invoice_file").select(
        *keys,
        *[F.col(c).cast("bigint").alias(c) for c in (
            "lines", "tariff_lines", "auction_lines", "longterm_groups", "seasonal_groups", "firm_lines", "interruptible_lines"
        )],
    )


def seasonal_window(classified: DataFrame, periods: DataFrame) -> DataFrame:
    """Seasonal window, correction days and scan start of each invoice with capacity months."""
    season_days = (
        classified.filter((F.col("service_rate_type") == "Season") & F.col("gas_day").isNotNull())
        .select("invoice_file", "gas_day")
        .distinct()
    )
    j = periods.select("invoice_file", "invoice_month", "first_month").join(season_days, "invoice_file", "left")
    lo = F.add_months("invoice_month", -1)
    hi = F.add_months("invoice_month", 1)
    d = F.col("gas_day")
    inside = d.between(lo, hi)
    agg = j.groupBy("invoice_file", "invoice_month", "first_month").agg(
        F.min(F.when(inside, d)).alias("in_min"),
        F.max(F.when(inside, d)).alias("in_max"),
        F.array_sort(F.collect_set(F.when(~inside, d))).alias("correction_days"),
        F.count(d).alias("n_days"),
    )
    window_start = F.coalesce("in_min", F.date_add(F.add_months("invoice_month", -1), 9))
    window_end = F.coalesce("in_max", F.date_add("invoice_month", 8))
    scan = F.when(
        F.col("n_days") > 0,
        F.least(F.col("first_month"), F.col("window_start"), F.array_min("correction_days")),
    ).otherwise(F.col("first_month"))
    return (
        agg.withColumn("window_start", window_start)
        .withColumn("window_end", window_end)
        .withColumn("scan_start", scan)
        .select("invoice_file", "window_start", "window_end", "correction_days", "scan_start")
    )


def invoice_scopes(windows: DataFrame, periods: DataFrame) -> DataFrame:
    """Each invoice with its months, its seasonal days and its deal-book scope, the month end."""
    months = periods.select("invoice_file", "invoice_month", F.col("month_end").alias("scope"), "billing_months")
    return windows.join(months, "invoice_file")


def scope_table(scoped_invoices: DataFrame) -> DataFrame:
    """One row per month end, with the earliest day that any of its invoices looks at."""
    return scoped_invoices.groupBy("scope").agg(F.min("scan_start").alias("scan_start"))


def in_season() -> F.Column:
    """Whether a deal row starts on one of the invoice's seasonal days: in its window or a correction day."""
    start = F.col("start_date")
    season = start.between(F.col("window_start"), F.col("window_end")) | F.array_contains("correction_days", start)
    return F.coalesce(season, F.lit(False))


def invoice_pool() -> F.Column:
    """The pool a deal row counts in for one invoice; daily bookings outside its seasonal days count in none."""
    return F.when((F.col("pool") == "longterm") | in_season(), F.col("pool"))


# -------------------------------------------------------------- deal book side


def booking_tenor(deals: DataFrame) -> DataFrame:
    """Booking tenor from the deal length in days: Yearly, Quarterly, Monthly or Daily."""
    days = F.datediff("deal_end_date", "deal_start_date")
    kind = (
        F.when(days >= 360, "Yearly").when(days >= 85, "Quarterly").when(days >= 27, "Monthly").otherwise("Daily")
    )
    return deals.select("deal_number", days.cast("int").alias("days"), kind.alias("booking_type"))


def _direction() -> F.Column:
    return F.when(F.col("instrument_type_name") == "COMM-CAP-ENTRY", "Entry").otherwise("Exit").alias("direction")


def _metric_columns() -> list[F.Column]:
    """Billing month, hourly capacity (volume over the profile's hours) and value of a profile row."""
    vol = F.col("volume_kwh")
    divisor = (F.datediff("end_date", "start_date") + 1) * 24
    return [
        F.trunc("start_date", "month").alias("billing_month"),
        safe_div(vol, divisor.cast("double")).alias("capacity_kwh_h"),
        (vol * F.col("price")).alias("book_eur"),
    ]


def annual_price_col(cfg: AuditConfig) -> F.Column:
    """EUR per kWh/h per year; prices ≥ the switch are taken as per MWh/h/h."""
    a = F.abs("price")
    return F.when(a >= cfg.price_unit_switch, a * 8.76).otherwise(a * 8760.0)


def deal_metrics(deals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Direction, allocation id, billing month, hourly capacity and value of capacity profiles."""
    d = deals.filter(F.col("instrument_type_name").isin(*CAPACITY_INSTRUMENTS)).select(
        "deal_number", "instrument_type_name", "reference"
    )
    j = profiles.join(d, "deal_number").withColumnRenamed("calculated_profile_volume_kwh", "volume_kwh")
    alloc = F.when(F.col("reference").like("PRI-%"), F.get(F.split("reference", "-"), 2))
    return j.select(
        "deal_number", "location_id", "start_date", "end_date", "price", "volume_kwh",
        _direction(), alloc.alias("allocation_id"), *_metric_columns(),
    )


def annualised_price(profiles: DataFrame, cfg: AuditConfig) -> DataFrame:
    return profiles.select("deal_number", "location_id", "start_date", "price", annual_price_col(cfg).alias("annual_price"))


def _capacity_deals(deals: DataFrame) -> DataFrame:
    return deals.filter(
        F.col("instrument_type_name").isin(*CAPACITY_INSTRUMENTS)
        & F.col("service_type").isin(*CAPACITY_SERVICE_TYPES)
        & (F.col("tran_status") == VALIDATED)
    )


def resale_locations(deals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Locations with a validated capacity resale at a positive price, conversions excluded."""
    d = _capacity_deals(deals).filter(
        (F.col("buy_sell_name") == "Sell") & F.coalesce(~F.lower("reference").contains("conversion"), F.lit(False))
    )
    p = profiles.filter((F.col("settlement_type_id") == 1) & (F.col("price") > 0))
    return p.join(d.select("deal_number"), "deal_number", "left_semi").select("location_id").distinct()


def eligible_base(
    deals: DataFrame, profiles: DataFrame, locations: DataFrame, countries: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Validated border capacity profiles of the country, before any invoice scope.

    Every filter here is the same for all invoices, so it runs once.
    """
    d = _capacity_deals(deals).select(
        "deal_number", "reference", "service_type", "instrument_type_name", "buy_sell_name"
    )
    tenor = booking_tenor(deals).select("deal_number", "booking_type")
    resale = resale_locations(deals, profiles).withColumn("_resale", F.lit(True))
    p = profiles.filter(F.col("settlement_type_id") == 1).withColumnRenamed("calculated_profile_volume_kwh", "volume_kwh")
    j = (
        p.join(d, "deal_number")
        .join(tenor, "deal_number")
        .join(locations, "location_id")
        .join(countries.filter(F.col("country_code") == cfg.country).select("location_id"), "location_id")
        .join(resale, "location_id", "left")
    )
    resale_sell = (
        (F.col("buy_sell_name") == "Sell") & F.col("reference").like("PRI_SEC_%") & F.col("_resale").isNotNull()
    )
    eligible = j.filter((F.col("price") != 0) | F.coalesce(resale_sell, F.lit(False))).drop("_resale")
    return dealt_evenly(eligible, profiles.count(), PROFILES_PER_TASK, "deal_number", "start_date")


def dealt_evenly(df: DataFrame, rows: int, rows_per_task: int, *keys: str) -> DataFrame:
    """``df`` in tasks that don't grow with it. Parquet packs a lot into few bytes, by which Spark would size them."""
    few = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(few, rows // rows_per_task + 1), *keys)


def scope_eligible(base: DataFrame, scopes: DataFrame) -> DataFrame:
    """Eligible profiles of each scope: start ≥ its earliest scan start and end ≤ month end.

    The range condition becomes an equi-join on the profile's start month:
    each scope is expanded to the months of its range (a handful), so no
    nested-loop join is planned. There is one scope per calendar month, so
    the table is broadcast: the profile rows are never shuffled by the
    dozen-valued month key, which would put a whole month in one task.
    """
    months = F.broadcast(scopes).select(
        "scope", "scan_start",
        F.explode(F.sequence(F.trunc("scan_start", "month"), F.trunc("scope", "month"), F.expr("interval 1 month"))).alias("_m"),
    )
    j = base.join(months, F.trunc(base["start_date"], "month") == months["_m"])
    return j.filter((F.col("start_date") >= F.col("scan_start")) & (F.col("end_date") <= F.col("scope"))).drop("_m", "scan_start")


ELIGIBLE_COLUMNS = (
    "deal_number", "reference", "service_type", "instrument_type_name", "buy_sell_name", "location_id",
    "location_name", "start_date", "end_date", "price", "volume_kwh",
)


def scope_top_price(eligible: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Highest-priced eligible row per scope, deal and profile start, with metrics and pool.

    A grouped maximum keeps one row per key and is combined map-side; the other
    columns settle ties in price, so every run chooses alike. All
    candidates share their start, so the scan start of a single invoice can't
    change the choice. The pool is 'longterm' for any tenor but Daily.
    """
    cols = [c for c in ELIGIBLE_COLUMNS if c not in ("deal_number", "start_date")] + ["booking_type"]
    top = eligible.groupBy("scope", "deal_number", "start_date").agg(
        F.max(F.struct("price", *[c for c in cols if c != "price"])).alias("t")
    )
    flat = top.select("scope", "deal_number", "start_date", *[F.col(f"t.{c}").alias(c) for c in cols])
    pool = F.when(F.col("booking_type") != "Daily", "longterm").otherwise("seasonal")
    return flat.select("*", _direction(), *_metric_columns(), annual_price_col(cfg).alias("annual_price"), pool.alias("pool"))


def location_positions(top: DataFrame) -> DataFrame:
    """Sums per scope, pool, book location, billing month, service type and, for seasonal rows, start day.

    These partial sums combine across a route's book locations and an invoice's
    seasonal days into both the netted long-term position and the unnetted seasonal one.
    """
    cap = F.col("capacity_kwh_h")
    day = F.when(F.col("pool") == "seasonal", F.col("start_date")).alias("start_date")
    return top.groupBy("scope", "pool", "location_name", "billing_month", "service_type", day).agg(
        F.sum(cap).alias("net_cap"),
        F.sum(F.abs(cap) * F.col("annual_price")).alias("weighted_price"),
        F.sum(F.abs(cap)).alias("abs_cap"),
        F.sum(F.abs("book_eur")).alias("abs_eur"),
        F.sum(F.abs("volume_kwh")).alias("abs_volume"),
    )


def route_locations(routes: DataFrame) -> DataFrame:
    """One row per configured route and book location."""
    return routes.dropDuplicates(["direction", "location"]).select(
        "direction", "location", "route_type", F.explode(F.array_distinct("book_locations")).alias("location_name")
    )


def _pool_of_rate() -> F.Column:
    return F.when(F.col("service_rate_type") == "LongTerm", "longterm").otherwise("seasonal")


def group_positions(tariffs: DataFrame, scoped: DataFrame, routes: DataFrame, loc_pos: DataFrame) -> DataFrame:
    """Book position behind each tariff group: long-term netted, seasonal not netted."""
    g = tariffs.join(scoped.select(*INVOICE_BOUNDS), "invoice_file").withColumn("pool", _pool_of_rate())
    r = route_locations(routes)
    j = (
        g.join(r, ["direction", "location"])
        .join(
            loc_pos.withColumnRenamed("service_type", "capacity_type"),
            ["scope", "pool", "location_name", "billing_month", "capacity_type"],
        )
        .filter(invoice_pool().isNotNull())
        .groupBy("invoice_file", *GROUP_KEYS)
        .agg(
            F.sum("net_cap").alias("net_cap"),
            F.sum("weighted_price").alias("weighted_price"),
            F.sum("abs_cap").alias("abs_cap"),
            F.sum("abs_eur").alias("abs_eur"),
            F.sum("abs_volume").alias("abs_volume"),
            F.size(F.collect_set("start_date")).alias("n_starts"),
        )
        .withColumn("gkey", group_key())
        .drop(*GROUP_KEYS)
    )
    return tariffs.withColumn("gkey", group_key()).join(j, ["invoice_file", "gkey"], "left")


def longterm_position(positions: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Netted long-term capacity and its weighted annual price for each long-term group."""
    s = F.col("net_cap")
    matched = F.coalesce(s != 0, F.lit(False))
    kwh_h = F.when(matched, F.abs(s))
    price = F.when(matched, safe_div(F.col("weighted_price"), F.col("abs_cap")))
    eur = kwh_h * price * days_in_month("billing_month") / F.lit(cfg.days_per_year)
    return positions.filter(F.col("service_rate_type") == "LongTerm").select(
        "invoice_file", *GROUP_KEYS, matched.alias("matched"),
        kwh_h.alias("book_kwh_h"), price.alias("book_price"), eur.alias("book_eur"),
    )


def seasonal_position(positions: DataFrame) -> DataFrame:
    """Unnetted seasonal capacity per distinct start day, value and unit price for each seasonal group."""
    d = F.coalesce(F.col("n_starts"), F.lit(0))
    matched = d > 0
    return positions.filter(
        F.col("service_rate_type").isNull() | (F.col("service_rate_type") != "LongTerm")
    ).select(
        "invoice_file", *GROUP_KEYS, matched.alias("matched"),
        F.when(matched, F.col("abs_cap") / d).alias("book_kwh_h"),
        F.when(matched, F.when(F.col("abs_volume") != 0, safe_div(F.col("abs_eur"), F.col("abs_volume")))).alias("book_price"),
        F.when(matched, F.col("abs_eur")).alias("book_eur"),
    )


def _premium_groups(tariffs: DataFrame, auctions: DataFrame) -> tuple[DataFrame, DataFrame, F.Column]:
    """Tariff groups, auction premiums, and when they belong together: same invoice, month, direction and an auction id."""
    g = tariffs.withColumn("gkey", group_key()).withColumn(
        "ids", F.array_distinct(F.regexp_extract_all("contracts", F.lit(AUCTION_ID), 1))
    )
    a = auctions.select(
        F.col("invoice_file").alias("a_file"), F.col("billing_month").alias("a_month"), F.col("direction").alias("a_dir"),
        "auction_eur", "auction_ids",
    )
    same = (g["invoice_file"] == a["a_file"]) & (g["billing_month"] == a["a_month"]) & (g["direction"] == a["a_dir"])
    return g, a, same & F.arrays_overlap(g["ids"], a["auction_ids"])


def attach_premium(tariffs: DataFrame, auctions: DataFrame) -> DataFrame:
    """Auction premiums of the same invoice, month and direction that share an auction id with a group."""
    g, a, belong = _premium_groups(tariffs, auctions)
    sums = g.join(a, belong).groupBy("invoice_file", "gkey").agg(F.sum("auction_eur").alias("premium_eur"))
    return (
        g.join(sums, ["invoice_file", "gkey"], "left")
        .select("invoice_file", *GROUP_KEYS, F.coalesce("premium_eur", F.lit(0.0)).alias("premium_eur"))
    )


def unattached_premiums(tariffs: DataFrame, auctions: DataFrame) -> DataFrame:
    """Auction premiums (``invoice_file``, ``auction_eur``) that belong to no tariff group."""
    g, a, belong = _premium_groups(tariffs, auctions)
    return a.join(g, belong, "left_anti").select(F.col("a_file").alias("invoice_file"), "auction_eur")


RESULT_COLUMNS = (
    "invoice_file", "billing_month", "direction", "location", "service_rate_type", "capacity_type", "line_type",
    "detail", "invoice_kwh_h", "book_kwh_h", "invoice_eur", "own_eur", "gap_eur", "invoice_price", "book_price",
    "price_gap", "price_gap_pct", "price_unit", "tariff", "tariff_unit",
)


def comparison_inputs(tariffs: DataFrame, positions: DataFrame, premiums: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Tariff groups with their position and premium, unrounded."""
    pos = longterm_position(positions, cfg).unionByName(seasonal_position(positions)).withColumn("gkey", group_key())
    prem = premiums.withColumn("gkey", group_key())
    t = tariffs.withColumn("gkey", group_key())
    j = (
        t.join(pos.select("invoice_file", "gkey", "book_kwh_h", "book_price", "book_eur"), ["invoice_file", "gkey"], "left")
        .join(prem.select("invoice_file", "gkey", "premium_eur"), ["invoice_file", "gkey"], "left")
    )
    longterm = F.col("service_rate_type") == "LongTerm"
    lt = F.coalesce(longterm, F.lit(False))
    inv_price = F.when(lt, F.col("up")).otherwise(safe_div(F.col("tariff_eur"), F.col("total_volume_kwh")))
    dim = days_in_month("billing_month")
    repriced = F.col("invoice_kwh_h") * F.col("invoice_price") * dim / F.lit(cfg.days_per_year)
    premium_lt = lt & (F.coalesce(F.col("premium_eur"), F.lit(0.0)) > 0)
    base = F.when(lt, repriced).otherwise(F.col("total_volume_kwh") * F.col("invoice_price"))
    return (
        j.withColumn("invoice_price", inv_price)
        .withColumn("position_eur", F.col("book_eur"))
        .withColumn("own_eur", F.when(premium_lt, repriced).otherwise(F.col("book_eur")))
        .withColumn("book_price", F.when(premium_lt, F.col("invoice_price")).otherwise(F.col("book_price")))
        .withColumn("premium_base", base)
        .withColumn("price_unit", F.when(lt, F.col("up_unit")).otherwise(F.lit("EUR/kWh")))
    )


def capacity_comparison(inputs: DataFrame) -> DataFrame:
    """Tariff rows: invoiced versus book capacity, EUR and price, rounded half away from zero."""
    gap = F.col("book_price") - F.col("invoice_price")
    return inputs.select(
        "invoice_file", *GROUP_KEYS,
        F.lit("Tariff").alias("line_type"),
        F.col("details").alias("detail"),
        round_half_away("invoice_kwh_h", 2).alias("invoice_kwh_h"),
        round_half_away("book_kwh_h", 2).alias("book_kwh_h"),
        round_half_away("tariff_eur", 2).alias("invoice_eur"),
        round_half_away("own_eur", 2).alias("own_eur"),
        round_half_away(F.col("own_eur") - F.col("tariff_eur"), 2).alias("gap_eur"),
        round_half_away("invoice_price", 9).alias("invoice_price"),
        round_half_away("book_price", 9).alias("book_price"),
        round_half_away(gap, 9).alias("price_gap"),
        round_half_away(safe_div(gap * 100.0, F.col("invoice_price")), 3).alias("price_gap_pct"),
        "price_unit",
        round_half_away("up", 9).alias("tariff"),
        F.col("up_unit").alias("tariff_unit"),
    )


def premium_rows(inputs: DataFrame) -> DataFrame:
    """Auction premium rows: invoiced premium versus book value above the base tariff."""
    own = F.col("position_eur") - F.col("premium_base")
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    return inputs.filter(F.col("premium_eur") > 0).select(
        "invoice_file", *GROUP_KEYS,
        F.lit("Auction Premium").alias("line_type"),
        F.lit("Auction Premium").alias("detail"),
        null_d.alias("invoice_kwh_h"),
        null_d.alias("book_kwh_h"),
        round_half_away("premium_eur", 2).alias("invoice_eur"),
        round_half_away(own, 2).alias("own_eur"),
        round_half_away(own - F.col("premium_eur"), 2).alias("gap_eur"),
        null_d.alias("invoice_price"),
        null_d.alias("book_price"),
        null_d.alias("price_gap"),
        null_d.alias("price_gap_pct"),
        null_s.alias("price_unit"),
        null_d.alias("tariff"),
        null_s.alias("tariff_unit"),
    )


def capacity_result_rows(inputs: DataFrame) -> DataFrame:
    return capacity_comparison(inputs).unionByName(premium_rows(inputs)).select(*RESULT_COLUMNS)


ISSUE_COLUMNS = (
    "invoice_file", "type", "capacity_type", "gas_day", "direction", "location", "invoice_value", "book_value",
    "gap", "gap_pct", "unit", "note",
)


def capacity_flags(results: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Capacity, price and premium differences above tolerance, and groups without a book match."""
    tol = cfg.capacity_tolerance_pct
    t = F.col("capacity_type")
    tariff = F.col("line_type") == "Tariff"
    inv_c, book_c = F.col("invoice_kwh_h"), F.col("book_kwh_h")
    cap_gap = round_half_away(book_c - inv_c, 2)
    cap_pct = round_half_away(safe_div(cap_gap * 100.0, inv_c), 3)
    prem_pct = round_half_away(safe_div(F.col("gap_eur") * 100.0, F.col("invoice_eur")), 3)
    null_d = F.lit(None).cast("double")

    def issue(cond, typ, inv, book, gap, pct, unit, note):
        return F.when(
            F.coalesce(cond, F.lit(False)),
            F.struct(
                typ.alias("type"), inv.alias("invoice_value"), book.alias("book_value"), gap.alias("gap"),
                pct.alias("gap_pct"), unit.alias("unit"), note.alias("note"),
            ),
        )

    rate = F.col("service_rate_type")
    issues = F.array(
        issue(tariff & book_c.isNull(), rate, inv_c, null_d, null_d, null_d, F.lit("kWh/h"),
              F.concat(F.lit("NO BOOK MATCH ["), t, F.lit("]"))),
        issue(tariff & book_c.isNotNull() & (book_c != inv_c) & (F.abs(cap_pct) > tol), rate, inv_c, book_c, cap_gap,
              cap_pct, F.lit("kWh/h"), F.concat(F.lit("capacity rate mismatch ["), t, F.lit("]"))),
        issue(tariff & book_c.isNotNull() & (F.abs(F.col("price_gap_pct")) > tol), rate, F.col("invoice_price"),
              F.col("book_price"), F.col("price_gap"), F.col("price_gap_pct"), F.col("price_unit"),
              F.concat(F.lit("price mismatch ["), t, F.lit("]"))),
        issue(~tariff & F.col("gap_eur").isNotNull() & (F.col("invoice_eur") != 0) & (F.abs(prem_pct) > tol),
              F.lit("AuctionPremium"), F.col("invoice_eur"), F.col("own_eur"), F.col("gap_eur"), prem_pct,
              F.lit("EUR"), F.concat(F.lit("auction premium EUR mismatch ["), t, F.lit("]"))),
    )
    return results.select(
        "invoice_file", "capacity_type", F.col("billing_month").alias("gas_day"), "direction", "location",
        F.inline(F.filter(issues, lambda x: x.isNotNull())),
    ).select(*ISSUE_COLUMNS)


def unbilled_routes(
    scoped: DataFrame, routes: DataFrame, loc_pos: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Routes and capacity types with book capacity but no invoiced group in a billed month.

    Starts from the book side (positions that exist) and keeps the invoice
    months that bill them, so only equi-joins are planned.
    """
    r = route_locations(routes).withColumn("pool", F.col("route_type"))
    per_route = (
        r.join(loc_pos, ["pool", "location_name"])
        .groupBy(
            "scope", "pool", "direction", "location", "billing_month", F.col("service_type").alias("capacity_type"), "start_date"
        )
        .agg(F.sum("net_cap").alias("net_cap"), F.sum("abs_cap").alias("abs_cap"))
    )
    months = scoped.select(*INVOICE_BOUNDS, "invoice_month", F.explode("billing_months").alias("billing_month"))
    group = ["invoice_file", "billing_month", "direction", "location", "capacity_type"]
    billed = tariffs.select(*group).distinct()
    longterm = F.col("pool") == "longterm"
    book = F.when(longterm, F.abs("net_cap")).otherwise(safe_div(F.col("abs_cap"), F.col("n_starts")))
    j = (
        months.join(per_route, ["scope", "billing_month"])
        .filter(F.when(longterm, F.col("billing_month") == F.col("invoice_month")).otherwise(in_season()))
        .join(billed, group, "left_anti")
        .groupBy(*group, "pool")
        .agg(
            F.sum("net_cap").alias("net_cap"),
            F.sum("abs_cap").alias("abs_cap"),
            F.size(F.collect_set("start_date")).alias("n_starts"),
        )
        .withColumn("book", book)
        .filter(F.col("book") > 0)
    )
    null_d = F.lit(None).cast("double")
    return j.select(
        "invoice_file",
        F.when(longterm, "LongTerm").otherwise("Season").alias("type"),
        "capacity_type",
        F.col("billing_month").alias("gas_day"),
        "direction",
        "location",
        null_d.alias("invoice_value"),
        F.col("book").alias("book_value"),
        null_d.alias("gap"),
        null_d.alias("gap_pct"),
        F.lit("kWh/h").alias("unit"),
        F.concat(F.lit("BOOK ONLY ["), F.col("capacity_type"), F.lit("] (not invoiced)")).alias("note"),
    )


def capacity_issues(flags: DataFrame, unbilled: DataFrame, periods: DataFrame) -> DataFrame:
    """All capacity issues of every invoice, with the invoice month as check month."""
    return (
        flags.unionByName(unbilled)
        .join(periods.select("invoice_file", month_key("invoice_month").alias("check_month")), "invoice_file")
        .select(*ISSUE_COLUMNS, "check_month")
    )


def stamp_results(results: DataFrame, periods: DataFrame, run_ts) -> DataFrame:
    """Check month, period label and run time on capacity result rows."""
    p = periods.select("invoice_file", "invoice_month")
    label = F.when(F.col("billing_month") == F.col("invoice_month"), "Capacity M").otherwise("Capacity M-1")
    return results.join(p, "invoice_file").select(
        "*",
        month_key("invoice_month").alias("check_month"),
        label.alias("period_label"),
        F.lit(run_ts).cast("timestamp_ntz").alias("run_timestamp"),
    ).drop("invoice_month")


#: What the deal book needs to know of an invoice.
INVOICE_BOUNDS = ("invoice_file", "scope", "scan_start", "window_start", "window_end", "correction_days")


def per_invoice(scoped_frame: DataFrame, scoped: DataFrame, salt_by: tuple[str, ...] = (), rows_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """A per-scope frame's rows from each invoice's scan start on, with the invoice's seasonal days.

    Invoices of one month share a scope, so ``scope`` is a hot join key. With ``salt_by`` a
    scope runs in as many tasks as its result asks for (see ``spread_join``).
    """
    invoices = scoped.select(*INVOICE_BOUNDS)
    joined = spread_join(invoices, scoped_frame, ["scope"], salt_by, rows_per_part) if salt_by else invoices.join(scoped_frame, "scope")
    return joined.filter(F.col("start_date") >= F.col("scan_start")).drop("scope")


def spread_join(few: DataFrame, many: DataFrame, keys: list[str], salt_by: tuple[str, ...], rows_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """Inner join on keys that many rows of both sides share.

    The result may be thousands of times larger than its inputs, so tasks are planned by the rows they make, not by
    the bytes they read: both sides are split by a hash of their own columns (deterministic, so a recomputed task gives
    the same rows), ``many`` by ``salt_by``, and each part joins two pieces that give about ``rows_per_part`` rows. Pieces
    are about as long on both sides where the sides allow it. A row's copies then stay few beside the rows it makes.
    The number of pieces is broadcast, so there must not be many different keys.
    """
    sizes = many.groupBy(*keys).agg(F.count("*").alias("_many")).join(few.groupBy(*keys).agg(F.count("*").alias("_few")), keys)

    def pieces(rows: str, others: str) -> F.Column:
        return F.floor(F.col(rows) / F.greatest(rows_per_part / F.col(others), F.lit(rows_per_part**0.5))) + 1

    parts = sizes.select(*keys, pieces("_many", "_few").alias("_m"), pieces("_few", "_many").alias("_f"))

    def copied(df: DataFrame, own: str, other: str, columns: Iterable[str]) -> DataFrame:
        last = F.col(other) - 1
        return df.join(F.broadcast(parts), keys).withColumns(
            {own: F.pmod(F.xxhash64(*columns), own), other: F.explode(F.sequence(F.lit(0).cast("long"), last))}
        )

    # Given their number, partitions of few bytes stay apart. Several parts for each even out what the hash deals to it.
    n_parts = parts.agg(F.sum(F.col("_m") * F.col("_f"))).first()[0] or 1
    shuffled = int(few.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffled, n_parts // 4)
    few = copied(few.repartition(shuffled, *few.columns), "_f", "_m", few.columns).repartition(tasks, *keys, "_m", "_f")
    many = copied(many, "_m", "_f", salt_by).repartition(tasks, *keys, "_m", "_f")
    return few.join(many, [*keys, "_m", "_f"]).drop("_m", "_f")


def deal_counts(top: DataFrame, scoped: DataFrame) -> DataFrame:
    """Long-term Firm, long-term Interruptible and seasonal rows per billing month and overall.

    Rows are counted per scope and start day first; only these counts meet the invoices.
    """
    per_day = top.groupBy("scope", "billing_month", "start_date", "pool", "service_type").agg(F.count(F.lit(1)).alias("n"))
    rows = per_invoice(per_day, scoped).withColumn("pool", invoice_pool()).filter(F.col("pool").isNotNull())
    longterm = F.col("pool") == "longterm"

    def total(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")

    return (
        rows.rollup("invoice_file", "billing_month")
        .agg(
            total(longterm & (F.col("service_type") == "Firm")).alias("longterm_firm"),
            total(longterm & (F.col("service_type") == "Interruptible")).alias("longterm_interruptible"),
            total(~longterm).alias("seasonal"),
            F.grouping("invoice_file").alias("_all"),
        )
        .filter(F.col("_all") == 0)
        .drop("_all")
    )


def seasonal_deal_sample(top: DataFrame, scoped: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` seasonal rows per invoice by profile start, direction and location name.

    The first ``k`` of each start day are enough to choose from, so only they meet the invoices. As these few are
    brought to the invoices, a task sorts the rows of its own invoices, not those of a whole month.
    """
    order = ["start_date", "direction", "location_name", "deal_number", "location_id"]
    of_day = Window.partitionBy("scope", "start_date").orderBy(*order[1:])
    of_invoice = Window.partitionBy("invoice_file").orderBy(*order)
    first = (
        top.filter(F.col("pool") == "seasonal")
        .select("scope", *order, "capacity_kwh_h", "price", F.row_number().over(of_day).alias("rank"))
        .filter(F.col("rank") <= k)
        .drop("rank")
    )
    return (
        per_invoice(F.broadcast(first), dealt_evenly(scoped, scoped.count(), INVOICES_PER_TASK, "invoice_file"))
        .filter(in_season())
        .withColumn("rank", F.row_number().over(of_invoice))
        .filter(F.col("rank") <= k)
        .select("invoice_file", "rank", "start_date", "direction", "location_name", "deal_number", "capacity_kwh_h", "price")
    )


def route_deals(
    tariffs: DataFrame, scoped: DataFrame, routes: DataFrame, top: DataFrame, rows_per_part: int = PAIRS_PER_PART
) -> DataFrame:
    """Each invoiced group matched through its route to the deal rows of the right pool, month and type.

    One location and month may hold most deal rows, so they are spread over parts of ``rows_per_part`` result rows.
    """
    g = tariffs.join(scoped.select(*INVOICE_BOUNDS), "invoice_file").withColumn("pool", _pool_of_rate())
    r = route_locations(routes)
    t = top.select(
        "scope", "pool", "location_name", "billing_month", F.col("service_type").alias("capacity_type"),
        "deal_number", "start_date", "capacity_kwh_h", "annual_price", "volume_kwh", "book_eur",
    )
    keys = ["scope", "pool", "location_name", "billing_month", "capacity_type"]
    return (
        spread_join(g.join(r, ["direction", "location"]), t, keys, ("deal_number", "start_date"), rows_per_part)
        .filter(invoice_pool().isNotNull())
        .select(
            "invoice_file", *GROUP_KEYS, "deal_number", "start_date", "location_name", "capacity_kwh_h",
            "annual_price", "volume_kwh", "book_eur",
        )
    )


# Reference SQL (DuckDB) of the deal-book operators with the default settings,
# used by the tests to check the Spark jobs over the same input tables.
BOOKING_TENOR_SQL = """
SELECT deal_number,
       CAST(datediff('day', deal_start_date, deal_end_date) AS INTEGER) AS days,
       CASE WHEN datediff('day', deal_start_date, deal_end_date) >= 360 THEN 'Yearly'
            WHEN datediff('day', deal_start_date, deal_end_date) >= 85 THEN 'Quarterly'
            WHEN datediff('day', deal_start_date, deal_end_date) >= 27 THEN 'Monthly'
            ELSE 'Daily' END AS booking_type
FROM deals
"""

DEAL_METRICS_SQL = """
SELECT p.deal_number, p.location_id, p.start_date, p.end_date, p.price,
       p.calculated_profile_volume_kwh AS volume_kwh,
       CASE WHEN d.instrument_type_name = 'COMM-CAP-ENTRY' THEN 'Entry' ELSE 'Exit' END AS direction,
       CASE WHEN d.reference LIKE 'PRI-%' AND len(string_split(d.reference, '-')) >= 3
            THEN string_split(d.reference, '-')[3] END AS allocation_id,
       CAST(date_trunc('month', p.start_date) AS DATE) AS billing_month,
       p.calculated_profile_volume_kwh
         / NULLIF(CAST((datediff('day', p.start_date, p.end_date) + 1) * 24 AS DOUBLE), 0) AS capacity_kwh_h,
       p.calculated_profile_volume_kwh * p.price AS book_eur
FROM profile_volumes p
JOIN deals d ON p.deal_number = d.deal_number
WHERE d.instrument_type_name IN ('COMM-CAP-ENTRY', 'COMM-CAP-EXIT')
"""

ANNUALISED_PRICE_SQL = """
SELECT deal_number, location_id, start_date, price,
       CASE WHEN abs(price) >= 0.01 THEN abs(price) * 8.76 ELSE abs(price) * 8760.0 END AS annual_price
FROM profile_volumes
"""

RESALE_LOCATIONS_SQL = """
SELECT DISTINCT p.location_id
FROM profile_volumes p
JOIN deals d ON p.deal_number = d.deal_number
WHERE p.settlement_type_id = 1 AND p.price > 0
  AND d.instrument_type_name IN ('COMM-CAP-ENTRY', 'COMM-CAP-EXIT')
  AND d.buy_sell_name = 'Sell'
  AND d.service_type IN ('Firm', 'Interruptible')
  AND d.tran_status = 'Validated'
  AND NOT contains(lower(d.reference), 'conversion')
"""
