"""The findings of all checks as one worklist per invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasaudit.plans.audit import InvoiceAudit

#: Checks in the order of the worklist.
CHECK_ORDER = ("capacity", "settlement", "trading_fee", "energy_in_cash")


def audit_findings(run: InvoiceAudit) -> DataFrame:
    """Every flag of every check, numbered per invoice in reading order.

    Fee flags of invoices whose fee could not be compared are left out.
    """
    c = F.col
    none = F.lit(None).cast("string")

    def findings(df: DataFrame, check: str, kind: Column, finding: str, invoice: Column, own: Column, place: bool = False) -> DataFrame:
        return df.select(
            "invoice_file", F.lit(check).alias("check"), "check_month", kind.alias("type"),
            (c("direction") if place else none).alias("direction"), (c("location") if place else none).alias("location"),
            "gas_day", c(finding).alias("finding"), invoice.alias("invoice_value"), own.alias("own_value"),
        )

    skipped = run.fee_verdict.filter(c("verdict") == "SKIPPED").select("invoice_file")
    fee_flags = run.fee_day_flags.join(skipped, "invoice_file", "left_anti")
    found = (
        findings(run.capacity_issues, "capacity", c("type"), "note", c("invoice_value"), c("book_value"), place=True)
        .unionByName(
            findings(run.settlement_day_flags, "settlement", none, "flag",
                     c("sb_qty_kwh") - c("bill_qty_kwh"), c("own_sale_kwh") - c("own_purchase_kwh"))
        )
        .unionByName(findings(fee_flags, "trading_fee", c("category"), "flag", c("inv_qty"), c("own_qty")))
        .unionByName(findings(run.cash_day_flags, "energy_in_cash", c("category"), "flag", c("inv_qty"), c("own_qty")))
    )
    rank = F.array_position(F.array(*[F.lit(x) for x in CHECK_ORDER]), c("check"))
    order = Window.partitionBy("invoice_file").orderBy(rank, "type", "direction", "location", "gas_day", "finding")
    return found.select("invoice_file", F.row_number().over(order).cast("bigint").alias("position"), *found.columns[1:])
