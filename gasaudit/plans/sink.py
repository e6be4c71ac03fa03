"""Result tables replaced month by month, and the full audit run that writes them.

Each result table is a Parquet folder partitioned by ``check_month``. A run
replaces exactly the months it covers: months with rows through Spark's
dynamic partition overwrite, months without rows through a static
overwrite of that month with an empty frame. Months the run does not cover
stay as they are, and rerunning after a stop rewrites the same months, so
a rerun never leaves duplicated or stale rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.functions import month_key
from gasaudit.plans.audit import InvoiceAudit
from gasaudit.plans.storage import dataset_key, durable_root, shared_root

MONTH = "check_month"


def results_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    root = f"{durable_root(spark)}/audit_results"
    return root if tables_dir is None else f"{root}/{dataset_key(tables_dir)}"


def month_set(months: DataFrame) -> set[str]:
    """The check months of a period table. Bounded by the calendar, so collecting them is cheap."""
    return {r[0] for r in months.select(MONTH).distinct().collect() if r[0] is not None}


def saved_months(spark: SparkSession, path: str) -> set[str] | None:
    """Months that have rows in a result table; None when there is no table yet."""
    try:
        return month_set(read_result(spark, path))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_months(spark: SparkSession, df: DataFrame, path: str, months: DataFrame | set[str]) -> DataFrame:
    """Replace the rows of the covered ``months`` in the table at ``path`` with the rows of ``df``.

    ``months`` is a frame with ``check_month`` or a set of month labels. Months that ``df`` has
    rows for are replaced by Spark's dynamic partition overwrite; covered months that had rows and
    have none now are cleared. A table without any rows is created with its schema. ``df`` is
    evaluated once; the evaluated rows are returned.
    """
    covered = months if isinstance(months, set) else month_set(months)
    shared_root(spark)
    kept = df.checkpoint(eager=True)
    rows = kept.filter(F.col(MONTH).isNotNull())
    before, present = saved_months(spark, path), month_set(rows)
    if present:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(path)
        )
    empty = spark.createDataFrame([], rows.drop(MONTH).schema)
    cleared = (covered - present) & (before or set())
    if before is None and not present:
        cleared = {min(covered, default="none")}
    for month in sorted(cleared):
        empty.write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")
    return kept


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a result table; files written with more columns widen the schema."""
    df = spark.read.option("mergeSchema", "true").option("basePath", path).parquet(path)
    return df.withColumn(MONTH, F.col(MONTH).cast("string"))


#: The tables of each check: name, and the run's property that holds its rows.
CHECK_TABLES = {
    "capacity": {"capacity_results": "capacity_results", "capacity_flags": "capacity_issues"},
    "back_billing": {"capacity_back_billing": "capacity_back_billing"},
    "settlement": {
        "settlement_daily": "settlement_results",
        "settlement_summary": "settlement_summary",
        "settlement_flags": "settlement_day_flags",
    },
    "trading_fee": {
        "fee_results": "fee_results",
        "fee_flags": "fee_day_flags",
        "fee_unmapped_contracts": "unmapped_contracts",
    },
    "energy_in_cash": {"cash_results": "cash_results", "cash_flags": "cash_day_flags"},
}


def check_months(run: InvoiceAudit, check: str) -> set[str]:
    """The months that a check covers for the run's invoices."""
    if check in ("capacity", "back_billing"):
        return month_set(run.invoice_period.select(month_key("invoice_month").alias(MONTH)))
    if check == "settlement":
        return month_set(run.settlement_period.filter(F.col("folder") == "invoices").select(MONTH))
    return month_set(run.arrears_period.select(MONTH))


def save_check(
    run: InvoiceAudit, check: str, out_root: str, only: str | None = None, within: set[str] | None = None
) -> dict[str, DataFrame]:
    """Replace the check's months in its tables (or in ``only`` one); returns each table's rows of this run.

    Every saved row carries the run's time. With ``within``, months outside that set are neither saved nor returned.
    """
    months, saved = check_months(run, check), {}
    if within is not None:
        months &= within
    for name, source in CHECK_TABLES[check].items():
        if only in (None, name):
            df = getattr(run, source)
            if within is not None:
                df = df.filter(F.col(MONTH).isin(sorted(within)))
            stamped = df.withColumn("run_timestamp", F.lit(run.run_ts).cast("timestamp_ntz"))
            saved[name] = replace_months(run.spark, stamped, f"{out_root.rstrip('/')}/{name}", months).select(df.columns)
    return saved


def save_lines(run: InvoiceAudit, out_root: str) -> DataFrame:
    """Write the line table and the quarantined files; returns the lines."""
    for name, df in (("invoice_lines", run.lines), ("invoice_file_rejects", run.rejects)):
        df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}")
    return run.lines


def run_invoice_audit(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Audit every invoice file with all four checks and write the result tables.

    The documents are parsed once; readable lines and quarantined files are
    written as whole tables, and the result tables are replaced per check
    month. Returns the status of every invoice and check.
    """
    run = InvoiceAudit(spark, tables_dir, run_ts=run_ts)
    save_lines(run, out_root)
    for check in CHECK_TABLES:
        save_check(run, check, out_root)
    return run.audit_status
