"""Allocation settlement: the money that settles final against preliminary allocation.

Own side: final minus preliminary allocation at the end-user sites, split
into purchases and sales and priced at spot. Invoice side: the bill's
purchases and the matching self-bill's sales of the settlement month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.config import SETTLEMENT_FLAGS, AuditConfig
from gasaudit.functions import round_half_away
from gasaudit.operators.periods import days_between


def match_self_bill(periods: DataFrame, self_bills: DataFrame) -> DataFrame:
    """Pair each bill with the first self-bill (by file name) of the same settlement month."""
    bills = periods.filter(F.col("folder") == "invoices").select(
        "invoice_file", F.trunc("settle_start", "month").alias("settle_month")
    )
    sb = (
        self_bills.join(
            periods.filter(F.col("folder") == "self_bills").select(
                F.col("invoice_file").alias("file_path"), "settle_start"
            ),
            "file_path",
        )
        .groupBy(F.trunc("settle_start", "month").alias("settle_month"))
        .agg(F.min(F.struct("file_name", "file_path")).alias("f"))
        .select("settle_month", F.col("f.file_path").alias("self_bill_file"))
    )
    return bills.join(sb, "settle_month", "left").select("invoice_file", "settle_month", "self_bill_file")


def settlement_daily_totals(lines: DataFrame) -> DataFrame:
    """Billed kWh and EUR per document and gas day, with the first unit price."""
    return lines.groupBy("invoice_file", "gas_day").agg(
        F.sum("qty_kwh").alias("qty_kwh"),
        F.min_by("up_eur_kwh", "seq").alias("up"),
        F.sum("amount_eur").alias("amount_eur"),
    )


def settlement_overview(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Days, kWh and EUR of each bill's purchases and its matched self-bill's sales."""
    per_doc = lines.groupBy("invoice_file").agg(
        F.countDistinct("gas_day").alias("days"),
        F.sum("qty_kwh").alias("kwh"),
        F.sum("amount_eur").alias("eur"),
    )
    purchases = matches.join(per_doc, "invoice_file").select(
        "invoice_file", F.lit("Purchases").alias("line"), "days", "kwh", "eur"
    )
    sales = matches.join(per_doc.withColumnRenamed("invoice_file", "self_bill_file"), "self_bill_file").select(
        "invoice_file", F.lit("Sales").alias("line"), "days", "kwh", "eur"
    )
    return purchases.unionByName(sales)


def allocation_deltas(daily_flows: DataFrame, periods: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Final minus preliminary allocation per bill, gas day and end-user site.

    ``daily_flows`` are the country's flows already summed per day (or
    hourly rows of the country; the sums are the same). They are reduced to
    (gas day, site) sums, a table bounded by the calendar and the site list,
    and only then joined to the bills' days, so many bills of one month
    reuse one aggregate.
    """
    daily = (
        daily_flows.filter(F.col("location_id").isin(*cfg.end_user_sites))
        .groupBy("gas_day", "location_id")
        .agg(F.sum("preliminary_allocation").alias("prelim_kwh"), F.sum("final_allocation").alias("final_kwh"))
    )
    days = periods.filter(F.col("folder") == "invoices").select(
        "invoice_file", days_between("settle_start", "settle_end").alias("gas_day")
    )
    raw = F.coalesce("final_kwh", F.lit(0.0)) - F.coalesce("prelim_kwh", F.lit(0.0))
    # One row per gas day and end-user site: bounded by the calendar and the site list.
    return days.join(F.broadcast(daily), "gas_day").select(
        "invoice_file",
        "gas_day",
        "location_id",
        "prelim_kwh",
        "final_kwh",
        F.when(F.abs(raw) < cfg.dead_band_kwh, F.lit(0.0)).otherwise(raw).alias("delta_kwh"),
    )


def final_allocation_ready(periods: DataFrame, deltas: DataFrame) -> DataFrame:
    """Whether any final allocation exists (not null, not 0) in each bill's period."""
    ready = deltas.groupBy("invoice_file").agg(
        F.bool_or(F.coalesce(F.col("final_kwh") != 0, F.lit(False))).alias("ready")
    )
    return (
        periods.filter(F.col("folder") == "invoices")
        .select("invoice_file")
        .join(ready, "invoice_file", "left")
        .select("invoice_file", F.coalesce("ready", F.lit(False)).alias("ready"))
    )


def purchase_sale_split(periods: DataFrame, deltas: DataFrame) -> DataFrame:
    """Own purchases (negative site deltas) and sales (positive ones) on every day of the period."""
    d = F.col("delta_kwh")
    split = deltas.groupBy("invoice_file", "gas_day").agg(
        F.abs(F.sum(F.when(d < 0, d))).alias("purchase_kwh"),
        F.sum(F.when(d > 0, d)).alias("sale_kwh"),
    )
    days = periods.filter(F.col("folder") == "invoices").select(
        "invoice_file", days_between("settle_start", "settle_end").alias("gas_day")
    )
    return days.join(split, ["invoice_file", "gas_day"], "left").select(
        "invoice_file",
        "gas_day",
        F.coalesce("purchase_kwh", F.lit(0.0)).alias("purchase_kwh"),
        F.coalesce("sale_kwh", F.lit(0.0)).alias("sale_kwh"),
    )


def settlement_grid(
    periods: DataFrame, daily_totals: DataFrame, matches: DataFrame, spot: DataFrame, split: DataFrame
) -> DataFrame:
    """Bill, self-bill, spot price and own purchases and sales on every day of each bill's period."""
    days = periods.filter(F.col("folder") == "invoices").select(
        "invoice_file", days_between("settle_start", "settle_end").alias("gas_day")
    )
    bill = daily_totals.select(
        "invoice_file", "gas_day",
        F.col("qty_kwh").alias("bill_qty_kwh"), F.col("up").alias("bill_up"), F.col("amount_eur").alias("bill_eur"),
    )
    # One self-bill per settlement month and one row per gas day: bounded by the calendar, however many bills there are.
    chosen = F.broadcast(matches.select(F.col("self_bill_file").alias("invoice_file")).distinct())
    sb = daily_totals.join(chosen, "invoice_file", "left_semi").select(
        F.col("invoice_file").alias("self_bill_file"), "gas_day",
        F.col("qty_kwh").alias("sb_qty_kwh"), F.col("up").alias("sb_up"), F.col("amount_eur").alias("sb_eur"),
    )
    # The spot series has about one row per calendar day, whatever the number of invoices.
    prices = F.broadcast(
        spot.select("gas_day", F.col("price_eur_kwh").alias("spot_eur_kwh"), F.lit(True).alias("_priced"))
    )
    j = (
        days.join(matches.select("invoice_file", "self_bill_file"), "invoice_file", "left")
        .join(bill, ["invoice_file", "gas_day"], "left")
        .join(F.broadcast(sb), ["self_bill_file", "gas_day"], "left")
        .join(prices, "gas_day", "left")
        .join(split, ["invoice_file", "gas_day"], "left")
    )

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0)).alias(c)

    return j.select(
        "invoice_file",
        "gas_day",
        z("bill_qty_kwh"), z("bill_up"), z("bill_eur"),
        z("sb_qty_kwh"), z("sb_up"), z("sb_eur"),
        z("spot_eur_kwh"),
        (F.col("_priced").isNull() | F.col("spot_eur_kwh").isNull()).alias("price_missing"),
        F.coalesce("purchase_kwh", F.lit(0.0)).alias("own_purchase_kwh"),
        F.coalesce("sale_kwh", F.lit(0.0)).alias("own_sale_kwh"),
    )


def settlement_price_coverage(grid: DataFrame) -> DataFrame:
    """Settlement days whose spot price is missing or published more than once.

    A missing price counts as 0 and a repeated one repeats the day, and both
    change the daily flags without showing why; this lists such days.
    """
    return (
        grid.groupBy("invoice_file", "gas_day")
        .agg(F.count(F.lit(1)).alias("spot_rows"), F.bool_or("price_missing").alias("price_missing"))
        .filter((F.col("spot_rows") > 1) | F.col("price_missing"))
    )


def settlement_variances(grid: DataFrame) -> DataFrame:
    """Daily price differences to spot and own-minus-invoiced quantity and EUR differences."""
    spot = F.col("spot_eur_kwh")
    bill_pd = F.when(F.col("bill_qty_kwh") > 0, round_half_away(F.col("bill_up") - spot, 6))
    sb_pd = F.when(F.col("sb_qty_kwh") > 0, round_half_away(F.col("sb_up") - spot, 6))
    p_eur = F.col("own_purchase_kwh") * spot
    s_eur = F.col("own_sale_kwh") * spot
    qty = (F.col("own_sale_kwh") - F.col("own_purchase_kwh")) - (F.col("sb_qty_kwh") - F.col("bill_qty_kwh"))
    eur = (s_eur - p_eur) - (F.col("sb_eur") - F.col("bill_eur"))
    return grid.select(
        "*",
        bill_pd.alias("bill_price_diff"),
        sb_pd.alias("sb_price_diff"),
        p_eur.alias("own_purchase_eur"),
        s_eur.alias("own_sale_eur"),
        qty.alias("qty_diff_kwh"),
        eur.alias("eur_diff"),
    )


def settlement_flag(cfg: AuditConfig) -> F.Column:
    """Flag of a settlement day: the first failing rule wins; without final allocations only price rules apply."""
    ready = F.col("ready")
    sale, purchase = F.col("own_sale_kwh"), F.col("own_purchase_kwh")
    sbq, billq = F.col("sb_qty_kwh"), F.col("bill_qty_kwh")
    tol_p = cfg.settlement_price_tolerance
    rules = [
        ready & (sale > cfg.dead_band_kwh) & (sbq == 0),
        ready & (sbq > 0) & (sale == 0),
        ready & (purchase > cfg.dead_band_kwh) & (billq == 0),
        ready & (billq > 0) & (purchase == 0),
        F.abs(F.col("sb_price_diff")) > tol_p,
        F.abs(F.col("bill_price_diff")) > tol_p,
        ready & (F.abs(F.col("qty_diff_kwh")) > cfg.settlement_qty_tolerance_kwh),
        ready & (F.abs(F.col("eur_diff")) > cfg.settlement_eur_tolerance),
    ]
    expr = None
    for cond, label in zip(rules, SETTLEMENT_FLAGS):
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def flagged_grid(variances: DataFrame, ready: DataFrame, periods: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Variances with the day's flag (null when none) and the settlement check month."""
    return (
        variances.join(ready, "invoice_file", "left")
        .join(periods.select("invoice_file", "check_month"), "invoice_file", "left")
        .withColumn("ready", F.coalesce("ready", F.lit(False)))
        .withColumn("flag", settlement_flag(cfg))
        .drop("ready")
    )


def settlement_summary(variances: DataFrame, ready: DataFrame, periods: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Four lines per bill: purchases, sales, net and the price check."""
    tol_p = cfg.settlement_price_tolerance
    sums = variances.groupBy("invoice_file").agg(
        F.sum("bill_qty_kwh").alias("p_inv_kwh"),
        F.sum("bill_eur").alias("p_inv_eur"),
        F.sum("own_purchase_kwh").alias("p_own_kwh"),
        F.sum("own_purchase_eur").alias("p_own_eur"),
        F.sum("sb_qty_kwh").alias("s_inv_kwh"),
        F.sum("sb_eur").alias("s_inv_eur"),
        F.sum("own_sale_kwh").alias("s_own_kwh"),
        F.sum("own_sale_eur").alias("s_own_eur"),
        F.bool_or(
            F.coalesce(
                (F.abs(F.col("bill_price_diff")) > tol_p) | (F.abs(F.col("sb_price_diff")) > tol_p), F.lit(False)
            )
        ).alias("price_bad"),
    )
    c = F.col
    null = F.lit(None).cast("double")

    def line(name, inv_kwh, inv_eur, own_kwh, own_eur, price_line):
        return F.struct(
            F.lit(name).alias("line"), inv_kwh.alias("invoice_kwh"), inv_eur.alias("invoice_eur"),
            own_kwh.alias("own_kwh"), own_eur.alias("own_eur"), F.lit(price_line).alias("price_line"),
        )

    lines = F.array(
        line("Purchases", c("p_inv_kwh"), c("p_inv_eur"), c("p_own_kwh"), c("p_own_eur"), False),
        line("Sales", c("s_inv_kwh"), c("s_inv_eur"), c("s_own_kwh"), c("s_own_eur"), False),
        line("Net", c("s_inv_kwh") - c("p_inv_kwh"), c("s_inv_eur") - c("p_inv_eur"),
             c("s_own_kwh") - c("p_own_kwh"), c("s_own_eur") - c("p_own_eur"), False),
        line("Price Check", null, null, null, null, True),
    )
    bills = periods.filter(F.col("folder") == "invoices").select("invoice_file", "settle_start", "check_month")
    j = bills.join(sums, "invoice_file").join(ready, "invoice_file", "left").select(
        "invoice_file", "settle_start", "check_month", F.coalesce("ready", F.lit(False)).alias("ready"),
        "price_bad", F.inline(lines),
    )
    rdy = F.col("ready")
    own_kwh = F.when(rdy, F.col("own_kwh"))
    own_eur = F.when(rdy, F.col("own_eur"))
    diff = own_eur - F.col("invoice_eur")
    money_status = (
        F.when(~rdy, "AWAITING FINAL")
        .when(F.abs(diff) < cfg.settlement_eur_tolerance, "OK")
        .otherwise(F.concat(F.lit("DIFF "), F.format_string("%+,.2f", diff)))
    )
    status = F.when(F.col("price_line"), F.when(F.col("price_bad"), "MISMATCH").otherwise("OK")).otherwise(money_status)
    return j.select(
        "invoice_file",
        "line",
        "invoice_kwh",
        "invoice_eur",
        own_kwh.alias("own_kwh"),
        own_eur.alias("own_eur"),
        diff.alias("diff_eur"),
        status.alias("status"),
        F.date_format(F.add_months(F.trunc("settle_start", "month"), 3), "MMMM yyyy").alias("invoice_month"),
        "check_month",
    )
