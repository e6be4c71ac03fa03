"""Views of the flat invoice line table: capacity, settlement and arrears lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.config import (
    AUCTION_PRODUCT_WORDS,
    CAPACITY_GROUPS,
    CAPACITY_PRODUCT_PREFIXES,
    AuditConfig,
)

CAPACITY_LINE_COLUMNS = (
    "invoice_file", "seq", "capacity_type", "category", "location", "detail", "billing_start",
    "gas_day", "direction", "service_rate_type", "contract_ref", "amount", "qty", "up", "up_unit",
    "start_hour", "end_hour",
)


def capacity_lines(lines: DataFrame) -> DataFrame:
    """Border capacity and auction premium billed quantities, typed Firm or Interruptible.

    Keeps ``folder`` as an extra column so that later steps can restrict to
    invoices; the public view drops it.
    """
    name = F.col("product_name")
    keep = F.lit(False)
    for prefix in CAPACITY_PRODUCT_PREFIXES:
        keep = keep | name.startswith(prefix)
    for word in AUCTION_PRODUCT_WORDS:
        keep = keep | name.contains(word)
    return lines.filter(F.col("has_quantity") & F.coalesce(keep, F.lit(False))).select(
        "invoice_file",
        "folder",
        "seq",
        F.when(name.contains("Interruptible"), "Interruptible").otherwise("Firm").alias("capacity_type"),
        "category",
        F.col("line_name").alias("location"),
        "detail",
        "billing_start",
        "gas_day",
        "direction",
        "service_rate_type",
        "contract_ref",
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        "qty",
        "up",
        "up_unit",
        "start_hour",
        "end_hour",
    )


def service_volume(capacity: DataFrame) -> DataFrame:
    """Service hours from the gas hours and booked volume = hourly capacity × hours.

    Hours are end − start + 1 when both are positive, else 24; a result of 0
    or less gains 24 (a service that wraps past midnight).
    """
    s = F.coalesce("start_hour", F.lit(0))
    e = F.coalesce("end_hour", F.lit(0))
    raw = F.when((s > 0) & (e > 0), e - s + 1).otherwise(F.lit(24))
    hours = F.when(raw <= 0, raw + 24).otherwise(raw).cast("int")
    volume = F.when(F.col("qty").isNull() | (F.col("qty") == 0), F.lit(0.0)).otherwise(F.col("qty") * hours)
    return capacity.withColumns({"service_hours": hours, "volume_kwh": volume})


def classify_capacity(capacity: DataFrame) -> DataFrame:
    """The six billed capacity groups of invoices, with billing month and auction mark."""
    detail = F.lower("detail")
    auction = F.coalesce(detail.contains("auction") | detail.contains("premium"), F.lit(False))
    return (
        service_volume(capacity)
        .filter((F.col("folder") == "invoices") & F.col("category").isin(*CAPACITY_GROUPS))
        .select(
            "invoice_file",
            "seq",
            F.trunc("billing_start", "month").alias("billing_month"),
            auction.alias("is_auction"),
            "capacity_type",
            "category",
            "direction",
            "location",
            "detail",
            "gas_day",
            "service_rate_type",
            "contract_ref",
            "amount",
            "qty",
            "up",
            "up_unit",
            "volume_kwh",
        )
    )


def _settlement_match(cfg: AuditConfig) -> F.Column:
    name = F.lower("product_name")
    keyword = F.when(F.col("folder") == "invoices", F.lit(cfg.bill_keyword.lower())).when(
        F.col("folder") == "self_bills", F.lit(cfg.self_bill_keyword.lower())
    )
    return F.coalesce(
        F.contains(name, keyword) & ~name.contains("transm") & ~name.contains("imbal"),
        F.lit(False),
    )


def settlement_lines(lines: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Allocation settlement billed quantities of bills and self-bills."""
    return lines.filter(
        F.col("line_sequence").isNotNull()
        & F.col("has_quantity")
        & _settlement_match(cfg)
        & F.col("gas_day").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("has_formula")
    ).select(
        "invoice_file",
        "folder",
        "seq",
        "gas_day",
        F.coalesce("qty", F.lit(0.0)).alias("qty_kwh"),
        F.coalesce("up", F.lit(0.0)).alias("up_eur_kwh"),
        F.col("amount").alias("amount_eur"),
    )


def settlement_candidates(lines: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Settlement records that can open a settlement period (quantity not required)."""
    return lines.filter(
        F.col("line_sequence").isNotNull() & F.col("billing_start").isNotNull() & _settlement_match(cfg)
    )


def arrears_candidates(lines: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Trading fee and energy-in-cash lines of invoices, before the month cut.

    ``kind`` is 'fee' for the hub trading fee and 'cash' for energy in cash.
    """
    fee = (F.col("line_name") == "Variable Fee") & (F.col("category") == cfg.fee_category)
    cash = F.col("line_name") == "Energy in Cash"
    return lines.filter(
        (F.col("folder") == "invoices")
        & F.col("line_sequence").isNotNull()
        & F.col("has_quantity")
        & F.col("gas_day").isNotNull()
        & F.coalesce(fee | cash, F.lit(False))
    ).withColumn("kind", F.when(fee, "fee").otherwise("cash"))
