"""Charges billed late or twice, which a check of one invoice against its own month can't show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.functions import month_key

#: What makes two billed quantities the same charge.
CHARGE = ("product_name", "category", "line_name", "detail", "direction", "service_rate_type", "contract_ref", "gas_day")


def capacity_back_billing(capacity: DataFrame, periods: DataFrame) -> DataFrame:
    """Capacity lines whose gas day lies before the earliest month that their invoice bills.

    ``regular_season`` marks seasonal lines of the month before the invoice month, where seasonal
    capacity is normally billed.
    """
    day_month = F.trunc("gas_day", "month")
    regular = (F.col("service_rate_type") == "Season") & (day_month == F.add_months("invoice_month", -1))
    return (
        capacity.filter(F.col("folder") == "invoices")
        .join(periods.select("invoice_file", "invoice_month", "first_month"), "invoice_file")
        .filter(F.col("gas_day") < F.col("first_month"))
        .select(
            "invoice_file", "seq", month_key("invoice_month").alias("check_month"), "first_month", "gas_day",
            F.months_between("first_month", day_month).cast("int").alias("months_back"),
            F.coalesce(regular, F.lit(False)).alias("regular_season"),
            "capacity_type", "direction", "location", "service_rate_type", "contract_ref", "qty", "amount",
        )
    )


def repeat_billing(lines: DataFrame, catalog: DataFrame, readable: DataFrame) -> DataFrame:
    """Charges billed for the same gas day under more than one invoice number.

    Re-sent copies are one invoice: of each number only the first readable file by name counts.
    """
    counted = (
        catalog.filter(F.col("folder") == "invoices")
        .join(readable.select("file_path"), "file_path", "left_semi")
        .groupBy("invoice_number")
        .agg(F.min(F.struct("file_name", "file_path")).alias("first"))
        .select("invoice_number", F.col("first.file_path").alias("invoice_file"))
    )
    billed = lines.filter((F.col("folder") == "invoices") & F.col("has_quantity") & F.col("gas_day").isNotNull())
    return (
        billed.join(counted, "invoice_file")
        .groupBy(*CHARGE)
        .agg(
            F.array_sort(F.collect_set("invoice_number")).alias("invoice_numbers"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_eur"),
        )
        .filter(F.size("invoice_numbers") > 1)
    )
