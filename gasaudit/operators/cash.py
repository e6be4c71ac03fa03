"""Energy in cash: a share of transported gas, charged in money at spot price.

Own side: 0.08 % of border entry, border exit and domestic offtake per day,
priced at the spot index. Invoice side: the 'Energy in Cash' lines of the
arrears month, compared per known category and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.config import CASH_CATEGORIES, AuditConfig
from gasaudit.functions import first_by_seq, round_half_away, safe_div
from gasaudit.operators.periods import days_between

LINE_TYPE = "Energy in Cash"


def domestic_daily(scope: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Preliminary allocation at the domestic sites per month and gas day.

    ``scope`` holds flows with their check month, hourly or already summed per day.
    """
    return (
        scope.filter(F.col("location_id").isin(*cfg.domestic_sites))
        .groupBy("check_month", "gas_day")
        .agg(F.sum("preliminary_allocation").alias("domestic_kwh"))
    )


def border_flows(scope: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Flow contracts at border points: net per day and location, then entry and exit sides.

    ``scope`` holds flows with their check month, hourly or already summed per day.
    """
    excluded = (*cfg.domestic_sites, *cfg.hub_internal_locations)
    per_location = (
        scope.filter((F.col("contract_type") == "Flow") & ~F.col("location_id").isin(*excluded))
        .groupBy("check_month", "gas_day", "location_id")
        .agg(F.sum("preliminary_allocation").alias("loc_kwh"))
    )
    loc = F.col("loc_kwh")
    return per_location.groupBy("check_month", "gas_day").agg(
        F.sum(F.when(loc > 0, loc)).alias("entry_ic_kwh"),
        F.sum(F.when(loc < 0, loc)).alias("exit_ic_kwh"),
    )


def cash_grid(months: DataFrame, domestic: DataFrame, borders: DataFrame, spot: DataFrame) -> DataFrame:
    """Every day of each arrears month with domestic, entry, exit and spot price.

    Volumes are zero-filled; the price stays null. A day with several spot
    rows appears once per row.
    """
    days = months.select("check_month", days_between("month_start", "month_end").alias("gas_day"))
    grid = (
        days.join(domestic, ["check_month", "gas_day"], "left")
        .join(borders, ["check_month", "gas_day"], "left")
        .join(spot.select("gas_day", "price_eur_kwh"), "gas_day", "left")
    )
    return grid.select(
        "check_month",
        "gas_day",
        F.coalesce("domestic_kwh", F.lit(0.0)).alias("domestic_kwh"),
        F.coalesce("entry_ic_kwh", F.lit(0.0)).alias("entry_ic_kwh"),
        F.coalesce("exit_ic_kwh", F.lit(0.0)).alias("exit_ic_kwh"),
        "price_eur_kwh",
    )


def cash_quantities(grid: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Own energy-in-cash quantity of each invoice category per grid row."""
    factor = F.lit(cfg.cash_factor)
    entries = F.array(
        *[
            F.struct(F.lit(cat).alias("category"), (F.abs(F.col(src)) * factor).alias("own_qty"))
            for cat, src in CASH_CATEGORIES
        ]
    )
    return grid.select(
        "check_month", "gas_day", F.inline(entries), F.col("price_eur_kwh").alias("own_price")
    ).select("check_month", "gas_day", "category", "own_qty", "own_price")


def cash_coverage(grid: DataFrame) -> DataFrame:
    """Days covered, days with a positive price and own flow totals per arrears month."""
    return grid.groupBy("check_month").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("price_eur_kwh") > 0).alias("days_with_price"),
        F.sum("entry_ic_kwh").alias("entry_kwh"),
        F.sum("exit_ic_kwh").alias("exit_kwh"),
        F.sum("domestic_kwh").alias("domestic_kwh"),
    )


def cash_comparison(lines: DataFrame, arrears: DataFrame, quantities: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Daily invoiced energy in cash versus own quantity and spot price, per known category.

    Only categories that the invoice bills are compared; the own side of the
    invoice's month is joined to them, then fully outer-joined per day.
    """
    known = [c for c, _ in CASH_CATEGORIES]
    cash = lines.filter((F.col("kind") == "cash") & F.col("category").isin(*known))
    invoiced = cash.groupBy("invoice_file", "category", "gas_day").agg(
        F.sum("qty").alias("inv_qty"),
        first_by_seq("up").alias("inv_up"),
        F.sum("amount").alias("inv_amount"),
    )
    billed = (
        cash.select("invoice_file", "category")
        .distinct()
        .join(arrears.select("invoice_file", "check_month"), "invoice_file")
    )
    # Own quantities: one row per month, day, category and spot row, bounded by the calendar.
    own = billed.join(F.broadcast(quantities), ["check_month", "category"])
    keys = ["invoice_file", "category", "gas_day"]
    j = invoiced.join(own, keys, "full").join(
        arrears.select("invoice_file", F.col("check_month").alias("_cm")), "invoice_file", "left"
    )
    qty_diff = F.col("own_qty") - F.col("inv_qty")
    pct = F.when(F.col("inv_qty") != 0, round_half_away(safe_div(qty_diff * 100.0, F.col("inv_qty")), 2))
    match = F.coalesce(F.abs(F.col("inv_up") - F.col("own_price")) < cfg.cash_price_tolerance, F.lit(False))
    own_amount = F.col("own_qty") * F.col("own_price")
    return j.select(
        "invoice_file",
        F.coalesce("check_month", "_cm").alias("check_month"),
        "category",
        "gas_day",
        "inv_qty",
        "inv_up",
        "inv_amount",
        "own_qty",
        "own_price",
        qty_diff.alias("qty_diff"),
        pct.alias("qty_diff_pct"),
        match.alias("price_match"),
        own_amount.alias("own_amount"),
        (own_amount - F.col("inv_amount")).alias("amount_diff"),
    )


def cash_day_flags(comparison: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Exposed days with a quantity difference above the tolerance, a price mismatch, or both."""
    inv, own = F.col("inv_qty"), F.col("own_qty")
    exposed = ~((F.abs(F.coalesce(own, F.lit(0.0))) < cfg.cash_exposure_kwh) & inv.isNull())
    qty_flag = inv.isNotNull() & (
        ((inv != 0) & (F.abs(F.col("qty_diff_pct")) > cfg.cash_daily_tolerance_pct)) | ((inv == 0) & (own != 0))
    )
    qty_flag = F.coalesce(qty_flag, F.lit(False))
    price_flag = ~F.col("price_match")
    flag = F.concat_ws(" ", F.when(qty_flag, F.lit("QTY")), F.when(price_flag, F.lit("PRICE")))
    return comparison.withColumn("flag", F.when(exposed, flag)).filter(F.col("flag") != "")


def _verdict(invoice_eur: F.Column, eur_diff: F.Column, price_match: F.Column, cfg: AuditConfig) -> F.Column:
    ok = (
        (invoice_eur != 0)
        & (F.abs(safe_div(eur_diff * 100.0, invoice_eur)) < cfg.cash_monthly_tolerance_pct)
        & price_match
    )
    return F.when(F.coalesce(ok, F.lit(False)), "VERIFIED").otherwise("REVIEW REQUIRED")


def cash_summary(comparison: DataFrame, flags: DataFrame, lines: DataFrame, arrears: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per invoice and category: totals, differences, flagged days and verdict.

    An invoice whose cash lines name no known category gets its invoice
    totals per category with verdict 'No comparison'.
    """
    flagged = flags.groupBy("invoice_file", "category").agg(F.count(F.lit(1)).alias("days_flagged"))
    agg = comparison.groupBy("invoice_file", "check_month", "category").agg(
        F.sum("inv_qty").alias("invoice_qty"),
        F.sum("own_qty").alias("own_qty"),
        F.sum("inv_amount").alias("invoice_eur"),
        F.sum("own_amount").alias("own_eur"),
        F.bool_and("price_match").alias("price_match"),
    )
    compared = agg.join(flagged, ["invoice_file", "category"], "left").select(
        "invoice_file",
        "check_month",
        "category",
        F.lit(LINE_TYPE).alias("line_type"),
        "invoice_qty",
        "own_qty",
        F.when(F.col("invoice_qty") != 0, safe_div((F.col("own_qty") - F.col("invoice_qty")) * 100.0, F.col("invoice_qty"))).alias("qty_diff_pct"),
        "invoice_eur",
        "own_eur",
        (F.col("own_eur") - F.col("invoice_eur")).alias("eur_diff"),
        F.coalesce("days_flagged", F.lit(0)).cast("bigint").alias("days_flagged"),
        "price_match",
        _verdict(F.col("invoice_eur"), F.col("own_eur") - F.col("invoice_eur"), F.col("price_match"), cfg).alias("verdict"),
    )
    known = [c for c, _ in CASH_CATEGORIES]
    cash = lines.filter(F.col("kind") == "cash")
    with_known = cash.filter(F.col("category").isin(*known)).select("invoice_file").distinct()
    fallback = (
        cash.join(with_known, "invoice_file", "left_anti")
        .groupBy("invoice_file", "category")
        .agg(F.sum("qty").alias("invoice_qty"), F.sum("amount").alias("invoice_eur"))
        .join(arrears.select("invoice_file", "check_month"), "invoice_file")
        .select(
            "invoice_file",
            "check_month",
            "category",
            F.lit(LINE_TYPE).alias("line_type"),
            "invoice_qty",
            F.lit(None).cast("double").alias("own_qty"),
            F.lit(None).cast("double").alias("qty_diff_pct"),
            "invoice_eur",
            F.lit(None).cast("double").alias("own_eur"),
            F.lit(None).cast("double").alias("eur_diff"),
            F.lit(None).cast("bigint").alias("days_flagged"),
            F.lit(None).cast("boolean").alias("price_match"),
            F.lit("No comparison").alias("verdict"),
        )
    )
    return compared.unionByName(fallback)


def cash_verdict(summary: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Overall energy-in-cash verdict per invoice over its compared categories."""
    agg = (
        summary.filter(F.col("verdict") != "No comparison")
        .groupBy("invoice_file", "check_month")
        .agg(
            F.sum("invoice_eur").alias("invoice_eur"),
            F.sum("own_eur").alias("own_eur"),
            F.sum("days_flagged").alias("days_flagged"),
            F.bool_and("price_match").alias("price_match"),
        )
    )
    diff = F.col("own_eur") - F.col("invoice_eur")
    return agg.select(
        "invoice_file",
        "check_month",
        "invoice_eur",
        "own_eur",
        diff.alias("eur_diff"),
        F.col("days_flagged").cast("bigint").alias("days_flagged"),
        "price_match",
        _verdict(F.col("invoice_eur"), diff, F.col("price_match"), cfg).alias("verdict"),
    )
