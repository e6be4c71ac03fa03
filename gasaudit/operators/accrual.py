"""Charges that are due but not billed yet, for the month-end closing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.config import AuditConfig
from gasaudit.functions import month_key, sum_or_zero


def cash_accrual(quantities: DataFrame) -> DataFrame:
    """Energy in cash expected per month, and the days that no spot price values."""
    priced = F.when(F.col("own_price").isNotNull(), F.col("gas_day"))
    return quantities.groupBy("check_month").agg(
        sum_or_zero(F.col("own_qty") * F.col("own_price")).alias("expected_eur"),
        (F.countDistinct("gas_day") - F.countDistinct(priced)).alias("unpriced_days"),
    )


def fee_accrual(months: DataFrame, exits: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Trading fee expected per month: entry and exit each bill the own net exit volume."""
    mwh = sum_or_zero("own_exit_kwh") / 1000.0
    return (
        months.select("check_month")
        .join(exits, "check_month", "left")
        .groupBy("check_month")
        .agg((2.0 * cfg.fee_rate_eur_mwh * mwh).alias("expected_eur"))
        .withColumn("unpriced_days", F.lit(None).cast("long"))
    )


def arrears_accrual(
    months: DataFrame, quantities: DataFrame, exits: DataFrame, lines: DataFrame, catalog: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Expected trading fee and energy in cash per month, open where no invoice has billed them.

    ``quantities`` and ``exits`` cover all ``months``; ``lines`` are the arrears lines of the invoices
    in ``catalog``. Re-sent copies of an invoice count once.
    """
    cash, fee = F.lit("energy_in_cash"), F.lit("trading_fee")
    expected = cash_accrual(quantities).withColumn("charge", cash).unionByName(fee_accrual(months, exits, cfg).withColumn("charge", fee))
    billed = (
        lines.select("invoice_file", month_key("gas_day").alias("check_month"), F.when(F.col("kind") == "cash", cash).otherwise(fee).alias("charge"))
        .distinct()
        .join(catalog.select(F.col("file_path").alias("invoice_file"), "invoice_number"), "invoice_file")
        .groupBy("check_month", "charge")
        .agg(F.countDistinct("invoice_number").alias("invoices"))
    )
    count = F.coalesce("invoices", F.lit(0).cast("long"))
    return expected.join(billed, ["check_month", "charge"], "left").select(
        "check_month", "charge", "expected_eur", "unpriced_days", count.alias("invoices"),
        F.when(count == 0, F.col("expected_eur")).otherwise(0.0).alias("open_eur"),
    )
