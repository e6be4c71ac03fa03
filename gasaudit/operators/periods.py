"""Per-invoice periods as data: one row per invoice instead of run globals.

Each check joins its facts to these small tables, so one run audits every
invoice at once and the number of Spark jobs does not grow with invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.functions import month_key


def invoice_period(capacity: DataFrame) -> DataFrame:
    """Billed capacity months of each invoice: M (latest), its end and the earliest month."""
    month = F.trunc("billing_start", "month")
    return (
        capacity.filter((F.col("folder") == "invoices") & F.col("billing_start").isNotNull())
        .groupBy("invoice_file")
        .agg(
            F.max(month).alias("invoice_month"),
            F.min(month).alias("first_month"),
            F.array_sort(F.collect_set(month)).alias("billing_months"),
        )
        .select(
            "invoice_file",
            "invoice_month",
            F.last_day("invoice_month").alias("month_end"),
            "first_month",
            "billing_months",
        )
    )


def arrears_period(arrears: DataFrame, periods: DataFrame) -> DataFrame:
    """Month billed in arrears: month of the earliest fee or cash gas day, else M."""
    first = arrears.groupBy("invoice_file").agg(F.min("gas_day").alias("first_day"))
    start = F.coalesce(F.trunc("first_day", "month"), F.col("invoice_month"))
    return (
        first.join(periods.select("invoice_file", "invoice_month"), "invoice_file", "full")
        .select("invoice_file", start.alias("arrears_start"))
        .select(
            "invoice_file",
            "arrears_start",
            F.last_day("arrears_start").alias("arrears_end"),
            month_key("arrears_start").alias("check_month"),
        )
    )


def settlement_period(candidates: DataFrame) -> DataFrame:
    """Settlement period of each document: first record's billing start to that month's end."""
    return (
        candidates.groupBy("invoice_file", "folder")
        .agg(F.min_by("billing_start", "seq").alias("settle_start"))
        .select(
            "invoice_file",
            "folder",
            "settle_start",
            F.last_day("settle_start").alias("settle_end"),
            month_key("settle_start").alias("check_month"),
        )
    )


def days_between(start: str, end: str) -> F.Column:
    """Every calendar day from ``start`` to ``end``, both included."""
    return F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 day")))


def day_spine(settlement: DataFrame, arrears: DataFrame) -> DataFrame:
    """Every day of each bill's settlement period and each invoice's arrears month."""
    settle = settlement.filter(F.col("folder") == "invoices").select(
        "invoice_file", F.lit("settlement").alias("period"), days_between("settle_start", "settle_end").alias("gas_day")
    )
    arr = arrears.select(
        "invoice_file", F.lit("arrears").alias("period"), days_between("arrears_start", "arrears_end").alias("gas_day")
    )
    return settle.unionByName(arr)


def arrears_lines(candidates: DataFrame, arrears: DataFrame) -> DataFrame:
    """Fee and cash lines that fall in their invoice's arrears month."""
    j = candidates.join(arrears.select("invoice_file", "arrears_start", "arrears_end"), "invoice_file")
    return j.filter(F.col("gas_day").between(F.col("arrears_start"), F.col("arrears_end"))).select(
        "invoice_file", "seq", "kind", "category", "direction", "gas_day", "qty", "qty_unit", "up", "amount"
    )


def arrears_dropped_lines(candidates: DataFrame, arrears: DataFrame) -> DataFrame:
    """Fee and cash lines billed outside the arrears month, counted per invoice and kind."""
    j = candidates.join(arrears.select("invoice_file", "arrears_start", "arrears_end"), "invoice_file")
    return (
        j.filter(~F.col("gas_day").between(F.col("arrears_start"), F.col("arrears_end")))
        .groupBy("invoice_file", "kind")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").alias("qty"),
            F.sum("amount").alias("amount"),
            F.min("gas_day").alias("first_day"),
            F.max("gas_day").alias("last_day"),
        )
    )


def arrears_summary(lines: DataFrame) -> DataFrame:
    """Arrears charges per invoice: fee by direction, cash by category and direction."""
    return lines.groupBy("invoice_file", "kind", "category", "direction").agg(
        F.countDistinct("gas_day").alias("days"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.avg("up").alias("avg_up"),
    )
