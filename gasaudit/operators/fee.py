"""Hub trading fee: a per-MWh fee billed on both entry and exit of hub trades.

Own side: each shipper's net daily hub position from mapped nominations and
the latest trade versions; the exit volume is the total of net sellers.
Invoice side: the 'Variable Fee' lines of the arrears month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasaudit.config import AuditConfig
from gasaudit.functions import first_by_seq, round_half_away, safe_div, sum_or_zero
from gasaudit.operators.periods import days_between

LINE_TYPE = "Variable Trading Fee"


def fee_daily(lines: DataFrame) -> DataFrame:
    """Daily entry and exit fee quantities and amounts side by side."""
    fee = lines.filter((F.col("kind") == "fee") & F.col("direction").isin("Entry", "Exit"))
    entry = F.col("direction") == "Entry"
    exit_ = F.col("direction") == "Exit"
    daily = fee.groupBy("invoice_file", "gas_day").agg(
        F.sum(F.when(entry, F.col("qty"))).alias("entry_qty_mwh"),
        first_by_seq("up", where=entry).alias("up_eur_mwh"),
        F.sum(F.when(entry, F.col("amount"))).alias("entry_amount_eur"),
        F.sum(F.when(exit_, F.col("qty"))).alias("exit_qty_mwh"),
        F.sum(F.when(exit_, F.col("amount"))).alias("exit_amount_eur"),
        F.count_if(entry).alias("_n_entry"),
        F.count_if(exit_).alias("_n_exit"),
    )
    return daily.select(
        "invoice_file",
        "gas_day",
        "entry_qty_mwh",
        "up_eur_mwh",
        "entry_amount_eur",
        "exit_qty_mwh",
        "exit_amount_eur",
        (F.col("entry_amount_eur") + F.col("exit_amount_eur")).alias("total_amount_eur"),
        ((F.col("_n_entry") > 0) != (F.col("_n_exit") > 0)).alias("one_sided"),
    )


def fee_monthly(daily: DataFrame, arrears: DataFrame) -> DataFrame:
    """Monthly fee totals with the rate of the earliest day (null when that day has none)."""
    agg = daily.groupBy("invoice_file").agg(
        F.min_by("up_eur_mwh", "gas_day").alias("rate_eur_mwh"),
        sum_or_zero("entry_qty_mwh").alias("entry_qty_mwh"),
        sum_or_zero("exit_qty_mwh").alias("exit_qty_mwh"),
        sum_or_zero("entry_amount_eur").alias("entry_amount_eur"),
        sum_or_zero("exit_amount_eur").alias("exit_amount_eur"),
        sum_or_zero("total_amount_eur").alias("total_amount_eur"),
    )
    return agg.join(arrears.select("invoice_file", "check_month"), "invoice_file").select(
        "invoice_file", "check_month", "rate_eur_mwh", "entry_qty_mwh", "exit_qty_mwh",
        "entry_amount_eur", "exit_amount_eur", "total_amount_eur",
    )


def fee_months(daily: DataFrame, arrears: DataFrame) -> DataFrame:
    """Arrears months of invoices that bill a trading fee (one row per month)."""
    inv = daily.select("invoice_file").distinct()
    return (
        arrears.join(inv, "invoice_file", "left_semi")
        .select(F.col("arrears_start").alias("month_start"), "check_month")
        .distinct()
        .withColumn("month_end", F.last_day("month_start"))
    )


def hub_nominations(scope: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Hub nominations per day, contract, type and unit, without optimisation or balancing contracts.

    ``scope`` holds flows with their check month, hourly or already summed per
    day; a daily nomination is null only when every hourly one is.
    """
    ctype = F.lower("contract_type")
    return (
        scope.filter(
            (F.col("location_id") == cfg.hub_location)
            & F.col("nomination").isNotNull()
            & F.col("contract_type").isNotNull()
            & ~ctype.contains("optimize")
            & ~ctype.contains("balance")
        )
        .groupBy("check_month", "gas_day", "contract_id", "contract_type", "quantity_unit")
        .agg(F.sum("nomination").alias("volume_kwh"))
    )


def _valid_on_day() -> F.Column:
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("gas_day"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("gas_day"))
    )


def map_contracts(nominations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Shipper codes on hub nominations: unmapped contracts kept once, mapped rows only when date-valid.

    The validity test runs after the join, not in its condition, so a contract
    whose mappings are all out of date drops out (and is reported by the
    mapping anomaly report instead).
    """
    m = mapping.select(
        F.col("contract_group_id").alias("contract_id"), "shipper_code", "valid_from", "valid_to", F.lit(True).alias("_mapped")
    )
    j = nominations.join(m, "contract_id", "left")
    return j.filter(F.col("_mapped").isNull() | _valid_on_day()).select(
        "check_month", "gas_day", "contract_id", "contract_type", "quantity_unit", "volume_kwh",
        "shipper_code", "valid_from", "valid_to",
    )


def unmapped_contracts(mapped: DataFrame) -> DataFrame:
    """Hub contracts whose volume is excluded because no shipper code applies."""
    return (
        mapped.filter(F.col("shipper_code").isNull())
        .groupBy("check_month", "contract_id")
        .agg(F.sum("volume_kwh").alias("volume_kwh"))
    )


def mapping_anomalies(nominations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Contracts that lost volume (unmapped, expired) or repeated it (overlapping mappings)."""
    m = mapping.select(F.col("contract_group_id").alias("contract_id"), "valid_from", "valid_to", F.lit(1).alias("_row"))
    keys = ["check_month", "gas_day", "contract_id", "contract_type", "quantity_unit"]
    per_row = (
        nominations.join(m, "contract_id", "left")
        .groupBy(*keys)
        .agg(
            F.count("_row").alias("m"),
            F.count_if(F.col("_row").isNotNull() & _valid_on_day()).alias("v"),
            F.max("volume_kwh").alias("volume_kwh"),
        )
    )
    kind = (
        F.when(F.col("m") == 0, "unmapped")
        .when(F.col("v") == 0, "expired")
        .when(F.col("v") > 1, "overlap")
    )
    return (
        per_row.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .groupBy("check_month", "contract_id", "kind")
        .agg(F.countDistinct("gas_day").alias("days"), F.sum("volume_kwh").alias("volume_kwh"))
    )


def latest_trade_version(trades: DataFrame, months: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Latest enqueued version of each trade hour per counterparty and shipper in each fee month.

    A grouped maximum keeps one version per hour and is combined map-side,
    so a hot shipper's many versions never gather in one task. Of versions
    enqueued at the same time the largest unit and quantity count, so every
    run chooses alike.
    """
    m = F.broadcast(months.select("month_start", "check_month"))
    hub = trades.filter(F.col("location") == cfg.trade_location)
    scoped = hub.join(m, F.trunc(F.to_date("time"), "month") == m["month_start"])
    latest = scoped.groupBy("check_month", "counterparty", "shippercode", "time").agg(
        F.max(F.struct("enqueued_time", "unit", "quantity")).alias("v")
    )
    return latest.select(
        "check_month", "counterparty", "shippercode", "time",
        F.col("v.enqueued_time").alias("enqueued_time"),
        F.col("v.unit").alias("unit"),
        F.col("v.quantity").alias("quantity"),
    )


def hub_trade_daily(latest: DataFrame) -> DataFrame:
    """Latest trade quantities per calendar day, shipper and unit (no unit conversion)."""
    return (
        latest.withColumn("gas_day", F.to_date("time"))
        .groupBy("check_month", "gas_day", "shippercode", "unit")
        .agg(sum_or_zero("quantity").alias("trade_kwh"))
    )


def hub_volumes(mapped: DataFrame, trade_daily: DataFrame) -> DataFrame:
    """Mapped nomination volumes per day and shipper stacked with daily trade volumes."""
    nominated = (
        mapped.filter(F.col("shipper_code").isNotNull())
        .groupBy("check_month", "gas_day", "shipper_code")
        .agg(F.sum("volume_kwh").alias("signed_kwh"))
        .select("check_month", F.lit("nomination").alias("source"), "gas_day", "shipper_code", "signed_kwh")
    )
    traded = trade_daily.select(
        "check_month", F.lit("trade").alias("source"), "gas_day",
        F.col("shippercode").alias("shipper_code"), F.col("trade_kwh").alias("signed_kwh"),
    )
    return nominated.unionByName(traded)


def shipper_net_position(volumes: DataFrame) -> DataFrame:
    """Net daily hub position of each shipper, labelled buyer, seller or flat."""
    net = F.col("net_kwh")
    return (
        volumes.groupBy("check_month", "gas_day", "shipper_code")
        .agg(F.sum("signed_kwh").alias("net_kwh"))
        .withColumn("position", F.when(net > 0, "NET BUY").when(net < 0, "NET SELL").otherwise("FLAT"))
    )


def fee_unit_mix(mapped: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily hub positions that add up quantities of several units, with the quantity in each unit.

    Units are compared without surrounding spaces and letter case; a missing unit counts as one of its own.
    """
    position = ["check_month", "gas_day", "shipper_code"]
    nominated = mapped.filter(F.col("shipper_code").isNotNull()).select(
        *position, F.col("quantity_unit").alias("unit"), F.col("volume_kwh").alias("quantity")
    )
    traded = latest.select(
        "check_month", F.to_date("time").alias("gas_day"), F.col("shippercode").alias("shipper_code"), "unit", "quantity"
    )
    per_unit = (
        nominated.unionByName(traded)
        .filter(F.col("quantity").isNotNull())
        .groupBy(*position, F.lower(F.trim("unit")).alias("unit"))
        .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("entries"))
    )
    whole = Window.partitionBy(*position)
    return (
        per_unit.withColumns({"net_kwh": F.sum("quantity").over(whole), "_units": F.count(F.lit(1)).over(whole)})
        .filter(F.col("_units") > 1)
        .drop("_units")
    )


def hub_exit_volume(positions: DataFrame) -> DataFrame:
    """Own hub exit per day: the total of the net selling positions."""
    return (
        positions.filter(F.col("net_kwh") < 0)
        .groupBy("check_month", "gas_day")
        .agg(F.abs(F.sum("net_kwh")).alias("own_exit_kwh"))
    )


def fee_comparison(daily: DataFrame, monthly: DataFrame, arrears: DataFrame, exits: DataFrame) -> DataFrame:
    """Daily invoiced exit volume and cost versus own net selling volume on every day of the month."""
    invoices = arrears.join(daily.select("invoice_file").distinct(), "invoice_file", "left_semi")
    days = invoices.select("invoice_file", "check_month", days_between("arrears_start", "arrears_end").alias("gas_day"))
    j = (
        days.join(daily, ["invoice_file", "gas_day"], "left")
        # Own exit volume: one row per month and day, bounded by the calendar.
        .join(F.broadcast(exits), ["check_month", "gas_day"], "left")
        .join(monthly.select("invoice_file", "rate_eur_mwh"), "invoice_file", "left")
    )

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    own_mwh = z("own_exit_kwh") / 1000.0
    diff = own_mwh - z("exit_qty_mwh")
    pct = F.when(z("exit_qty_mwh") != 0, round_half_away(safe_div(diff * 100.0, z("exit_qty_mwh")), 2))
    cost = own_mwh * F.col("rate_eur_mwh")
    return j.select(
        "invoice_file",
        "check_month",
        "gas_day",
        z("entry_qty_mwh").alias("entry_qty_mwh"),
        z("exit_qty_mwh").alias("exit_qty_mwh"),
        z("exit_amount_eur").alias("exit_amount_eur"),
        z("total_amount_eur").alias("total_amount_eur"),
        own_mwh.alias("own_exit_mwh"),
        diff.alias("exit_diff_mwh"),
        pct.alias("exit_diff_pct"),
        "rate_eur_mwh",
        cost.alias("own_exit_cost_eur"),
        (cost - z("exit_amount_eur")).alias("cost_diff_eur"),
    )


def fee_day_flags(comparison: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Days whose own exit volume differs from the invoiced exit by more than the tolerance."""
    return comparison.filter(F.abs("exit_diff_pct") > cfg.fee_tolerance_pct).select(
        "invoice_file",
        "check_month",
        "gas_day",
        F.lit(cfg.fee_category).alias("category"),
        F.lit(LINE_TYPE).alias("line_type"),
        F.col("exit_qty_mwh").alias("inv_qty"),
        F.col("own_exit_mwh").alias("own_qty"),
        F.col("exit_diff_mwh").alias("qty_diff"),
        F.col("exit_diff_pct").alias("qty_diff_pct"),
        F.col("rate_eur_mwh").alias("inv_up"),
        F.col("rate_eur_mwh").alias("own_price"),
        F.lit(True).alias("price_match"),
        F.lit("EXIT").alias("flag"),
    )


def fee_verdict(comparison: DataFrame, flags: DataFrame, volumes: DataFrame, monthly: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Monthly fee verdict, double-charge confirmation and totals per invoice.

    A month without any hub position rows is 'SKIPPED' with null measures.
    """
    flagged = flags.groupBy("invoice_file").agg(F.count(F.lit(1)).alias("days_flagged"))
    has_positions = volumes.select("check_month").distinct().withColumn("_has", F.lit(True))
    exit_q = F.col("exit_qty_mwh")
    agg = comparison.groupBy("invoice_file").agg(
        F.sum(exit_q).alias("invoice_qty"),
        F.sum("own_exit_mwh").alias("own_qty"),
        F.sum("total_amount_eur").alias("invoice_eur"),
        (F.sum("own_exit_cost_eur") * 2.0).alias("own_eur"),
        F.bool_and(F.abs(F.col("entry_qty_mwh") - exit_q) < cfg.fee_double_charge_mwh).alias("double_charge_confirmed"),
        F.coalesce(F.sum(F.when(exit_q == 0, F.col("own_exit_mwh"))), F.lit(0.0)).alias("unbilled_volume"),
    )
    base = (
        monthly.select("invoice_file", "check_month")
        .join(agg, "invoice_file", "left")
        .join(flagged, "invoice_file", "left")
        .join(has_positions, "check_month", "left")
    )
    active = F.coalesce(F.col("_has"), F.lit(False))
    inv, own = F.col("invoice_qty"), F.col("own_qty")
    pct = F.when(inv == 0, F.lit(0.0)).otherwise(safe_div((own - inv) * 100.0, inv))

    def on(c: F.Column, kind: str) -> F.Column:
        return F.when(active, c).otherwise(F.lit(None).cast(kind))

    verdict = F.when(~active, "SKIPPED").when(F.abs(pct) < cfg.fee_tolerance_pct, "VERIFIED").otherwise("REVIEW REQUIRED")
    return base.select(
        "invoice_file",
        "check_month",
        F.lit(cfg.fee_category).alias("category"),
        F.lit(LINE_TYPE).alias("line_type"),
        on(inv, "double").alias("invoice_qty"),
        on(own, "double").alias("own_qty"),
        on(pct, "double").alias("qty_diff_pct"),
        on(F.col("invoice_eur"), "double").alias("invoice_eur"),
        on(F.col("own_eur"), "double").alias("own_eur"),
        on(F.col("own_eur") - F.col("invoice_eur"), "double").alias("eur_diff"),
        on(F.coalesce(F.col("days_flagged"), F.lit(0)).cast("bigint"), "bigint").alias("days_flagged"),
        on(F.lit(True), "boolean").alias("price_match"),
        on(F.col("double_charge_confirmed"), "boolean").alias("double_charge_confirmed"),
        on(F.col("unbilled_volume"), "double").alias("unbilled_volume"),
        verdict.alias("verdict"),
    )
