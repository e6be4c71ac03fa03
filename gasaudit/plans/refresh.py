"""Bring saved results up to date after new invoices, late allocations and re-issued trades arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.functions import month_key
from gasaudit.plans.audit import InvoiceAudit
from gasaudit.plans.catalog import save_named_tables
from gasaudit.plans.sink import MONTH, month_set
from gasaudit.sources import invoices, own
from gasaudit.sources.tables import Tables


def affected_months(run: InvoiceAudit, arrived: Tables) -> dict[str, set[str]]:
    """The check months of each check that the newly ``arrived`` rows can change; ``run`` covers all rows.

    A new self-bill can take the place of another one with its number, so the months of both count.
    """
    files = invoices.invoice_catalog(arrived.invoice_files)
    bills = files.filter(F.col("folder") == "invoices").select(F.col("file_path").alias("invoice_file"))
    numbers = files.filter(F.col("folder") == "self_bills").select("invoice_number")
    replaced = (
        run.catalog.filter(F.col("folder") == "self_bills")
        .join(numbers, "invoice_number", "left_semi")
        .select(F.col("file_path").alias("invoice_file"))
    )

    def months(periods: DataFrame, documents: DataFrame) -> set[str]:
        return month_set(periods.join(documents, "invoice_file", "left_semi").select(MONTH))

    capacity = months(run.invoice_period.withColumn(MONTH, month_key("invoice_month")), bills)
    arrears = months(run.arrears_period, bills)
    flows = month_set(own.country_dispatch(arrived.dispatch, run.cfg).select(month_key("gas_day").alias(MONTH)))
    hub = arrived.hub_trades.filter(F.col("location") == run.cfg.trade_location)
    return {
        "capacity": capacity,
        "back_billing": capacity,
        "settlement": flows | months(run.settlement_period, bills.unionByName(replaced)),
        "trading_fee": flows | arrears | month_set(hub.select(month_key("time").alias(MONTH))),
        "energy_in_cash": flows | arrears,
    }


def audit_refresh(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime, database: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Audit what had arrived before ``cutoff``, then all rows, and list each check whose status changed.

    The named result tables first hold the earlier audit. Then only the check months that new rows can change
    are replaced; others stay as they were saved, run time included. Documents are parsed once for both audits.
    ``old_status`` is null for invoices that had not arrived.
    """
    run = InvoiceAudit(spark, tables_dir)
    before = Tables(spark, tables_dir, before=cutoff)
    parsed = run.parsed.join(before.invoice_files.select("file_path"), "file_path", "left_semi")
    # Run times are whole seconds, and the months replaced must bear the later one.
    earlier = InvoiceAudit(spark, before, run_ts=run.run_ts - dt.timedelta(seconds=1), parsed=parsed)
    save_named_tables(earlier, database, out_root)
    save_named_tables(run, database, out_root, within=affected_months(run, Tables(spark, tables_dir, since=cutoff)))
    old = earlier.audit_status.withColumnRenamed("status", "old_status")
    new = run.audit_status.withColumnRenamed("status", "new_status")
    return (
        new.join(old, ["invoice_file", "check"], "left")
        .filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
        .select("invoice_file", "check", "old_status", "new_status")
    )
