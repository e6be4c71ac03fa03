"""How much money each check covers: billed, supported by own records, and not comparable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasaudit.operators.capacity import unattached_premiums
from gasaudit.plans.audit import InvoiceAudit


def audit_amounts(run: InvoiceAudit) -> DataFrame:
    """One row per invoice and check with its status and amounts in EUR.

    Each check lists its charges with an invoiced and an own amount. Where there is an own amount, both count as
    ``invoice_eur`` and ``own_eur``, and their difference as ``overbilled_eur``; the rest is ``uncompared_eur``.
    """
    c = F.col

    def items(df: DataFrame, check: str, invoiced: Column, own: Column) -> DataFrame:
        return df.select("invoice_file", F.lit(check).alias("check"), F.coalesce(invoiced, F.lit(0.0)).alias("invoiced"), own.alias("own"))

    unknown = F.lit(None).cast("double")
    premiums = unattached_premiums(run.tariff_summary, run.auction_summary)
    net = run.settlement_summary.filter(c("line") == "Net")
    fees = run.fee_monthly.join(run.fee_verdict.select("invoice_file", "own_eur"), "invoice_file", "left")
    cash = run.arrears_lines.filter(c("kind") == "cash").groupBy("invoice_file", "category").agg(F.sum("amount").alias("billed"))
    cash = cash.join(run.cash_summary.select("invoice_file", "category", "own_eur"), ["invoice_file", "category"], "left")
    charges = (
        items(run.capacity_result_rows, "capacity", c("invoice_eur"), c("own_eur"))
        .unionByName(items(premiums, "capacity", c("auction_eur"), unknown))
        .unionByName(items(net, "settlement", -c("invoice_eur"), -c("own_eur")))  # purchases count as cost
        .unionByName(items(fees, "trading_fee", c("total_amount_eur"), c("own_eur")))
        .unionByName(items(cash, "energy_in_cash", c("billed"), c("own_eur")))
    )
    compared = c("own").isNotNull()
    sums = charges.groupBy("invoice_file", "check").agg(
        F.sum(F.when(compared, c("invoiced"))).alias("invoice_eur"),
        F.sum("own").alias("own_eur"),
        F.sum(F.when(~compared, c("invoiced"))).alias("uncompared_eur"),
    )
    billed, own, rest = (F.coalesce(c(x), F.lit(0.0)) for x in ("invoice_eur", "own_eur", "uncompared_eur"))
    return run.audit_status.join(sums, ["invoice_file", "check"], "left").select(
        "invoice_file", "check", "status", billed.alias("invoice_eur"), own.alias("own_eur"),
        (billed - own).alias("overbilled_eur"), rest.alias("uncompared_eur"),
    )
