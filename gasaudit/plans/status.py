"""One status per invoice and check, and the monthly overview of those statuses."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.functions import month_key

if TYPE_CHECKING:
    from gasaudit.plans.audit import InvoiceAudit

CHECKS = ("capacity", "settlement", "trading_fee", "energy_in_cash")


def _count_by_invoice(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("invoice_file").agg(F.count(F.lit(1)).alias(name))


def audit_status(run: InvoiceAudit) -> DataFrame:
    """Capacity, settlement, trading fee and energy-in-cash status of every readable invoice."""
    invoices = run.parsed.filter((F.col("reason").isNull()) & (F.col("folder") == "invoices")).select(
        F.col("file_path").alias("invoice_file")
    )
    cap_p = run.invoice_period.select("invoice_file", F.lit(True).alias("has_cap"))
    issues = _count_by_invoice(run.capacity_issues, "n_issues")
    settle = run.settlement_period.filter(F.col("folder") == "invoices").select(
        "invoice_file", F.lit(True).alias("has_settle")
    )
    flags = _count_by_invoice(run.settlement_day_flags, "n_settle_flags")
    fee_v = run.fee_verdict.select("invoice_file", F.col("verdict").alias("fee_verdict"), F.col("days_flagged").alias("fee_days"))
    cash_lines = run.arrears_lines.filter(F.col("kind") == "cash").select("invoice_file").distinct().withColumn("has_cash", F.lit(True))
    fallback = (
        run.cash_summary.filter(F.col("verdict") == "No comparison")
        .select("invoice_file")
        .distinct()
        .withColumn("no_comparison", F.lit(True))
    )
    cash_v = run.cash_verdict.select("invoice_file", F.col("verdict").alias("cash_verdict"), F.col("days_flagged").alias("cash_days"))
    j = invoices
    for t in (cap_p, issues, settle, run.final_allocation_ready, flags, fee_v, cash_lines, fallback, cash_v):
        j = j.join(t, "invoice_file", "left")

    def n(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").cast("string")

    capacity = (
        F.when(F.col("has_cap").isNull(), "SKIPPED")
        .when(F.coalesce(F.col("n_issues"), F.lit(0)) == 0, "PASS")
        .otherwise(F.concat(F.lit("ISSUES "), n("n_issues")))
    )
    settlement = (
        F.when(F.col("has_settle").isNull(), "SKIPPED")
        .when(~F.coalesce(F.col("ready"), F.lit(False)), "AWAITING FINAL")
        .when(F.coalesce(F.col("n_settle_flags"), F.lit(0)) == 0, "PASS")
        .otherwise(F.concat(F.lit("FLAGGED "), n("n_settle_flags")))
    )
    trading_fee = (
        F.when(F.col("fee_verdict").isNull(), "SKIPPED (no fee lines)")
        .when(F.col("fee_verdict") == "SKIPPED", "SKIPPED (no positions)")
        .when(F.col("fee_verdict") == "VERIFIED", "PASS")
        .otherwise(F.concat(F.lit("REVIEW "), n("fee_days")))
    )
    energy = (
        F.when(F.col("has_cash").isNull(), "SKIPPED")
        .when(F.col("no_comparison").isNotNull(), "NO COMPARISON")
        .when(F.col("cash_verdict") == "VERIFIED", "PASS")
        .otherwise(F.concat(F.lit("REVIEW "), n("cash_days")))
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check"), expr.alias("status"))
            for name, expr in zip(CHECKS, (capacity, settlement, trading_fee, energy))
        ]
    )
    return j.select("invoice_file", F.inline(rows))


def audit_month_overview(run: InvoiceAudit) -> DataFrame:
    """Invoices passed, flagged, skipped or awaiting data per check and check month."""
    months = (
        run.invoice_period.select("invoice_file", F.lit("capacity").alias("check"), month_key("invoice_month").alias("check_month"))
        .unionByName(
            run.settlement_period.filter(F.col("folder") == "invoices").select(
                "invoice_file", F.lit("settlement").alias("check"), "check_month"
            )
        )
        .unionByName(run.arrears_period.select("invoice_file", F.lit("trading_fee").alias("check"), "check_month"))
        .unionByName(run.arrears_period.select("invoice_file", F.lit("energy_in_cash").alias("check"), "check_month"))
    )
    s = F.col("status")
    skipped = s.startswith("SKIPPED") | (s == "NO COMPARISON")
    return (
        run.audit_status.join(months, ["invoice_file", "check"], "left")
        .groupBy("check", "check_month")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(s == "PASS").alias("passed"),
            F.count_if(~skipped & (s != "PASS") & (s != "AWAITING FINAL")).alias("flagged"),
            F.count_if(skipped).alias("skipped"),
            F.count_if(s == "AWAITING FINAL").alias("awaiting"),
        )
    )
