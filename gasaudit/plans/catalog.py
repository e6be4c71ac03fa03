"""Result tables by name, for dashboards and people who write SQL.

The rows lie in the result folders, which ``replace_months`` keeps month by month. A catalog
table over each folder makes them queryable. A session without a lasting catalog finds the folders of
earlier ones and names them again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.plans.audit import InvoiceAudit
from gasaudit.plans.sink import CHECK_TABLES, MONTH, month_set, read_result, results_root, save_check

#: The tables that users see, in the order of the checks.
NAMED_TABLES = (
    "capacity_results", "capacity_flags", "settlement_daily", "settlement_summary", "settlement_flags", "fee_results",
    "fee_flags", "cash_results", "cash_flags",
)


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the result table at ``path`` queryable as ``name``, with all columns and months it has by now."""
    columns = {f.name: f.dataType.simpleString() for f in read_result(spark, path).schema if f.name != MONTH}
    if spark.catalog.tableExists(name):
        known = set(spark.table(name).columns)
        new = ", ".join(f"`{c}` {kind}" for c, kind in columns.items() if c not in known)
        if new:
            spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS ({new})")
    else:
        declared = ", ".join(f"`{c}` {kind}" for c, kind in columns.items())
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {quoted(name)} ({declared}, {MONTH} string) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{location}'"
        )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def save_named_tables(
    run: InvoiceAudit, database: str | None = None, out_root: str | None = None, within: dict[str, set[str]] | None = None
) -> DataFrame:
    """Save the results of all checks as named tables, and say what this run put into each.

    Tables are created where they don't exist, also without rows; columns that are new are added; the run's
    check months (of each check those ``within`` its set, if given) are replaced and others stay. Returns ``table_name``, ``check_month``, ``rows`` and
    ``invoices``, counted in the saved tables; a table for which the run has no rows has a null month.
    """
    root = (out_root or f"{results_root(run.spark)}/named").rstrip("/")
    saved = {}
    for check in CHECK_TABLES:
        saved |= save_check(run, check, root, within=None if within is None else within[check])
    counts = []
    for name in NAMED_TABLES:
        full = f"{database}.{name}" if database else name
        name_table(run.spark, full, f"{root}/{name}")
        months = sorted(month_set(saved[name]))
        rows = run.spark.table(full).filter(F.col(MONTH).isin(months))
        sizes = F.count("*").alias("rows"), F.countDistinct("invoice_file").alias("invoices")
        found = rows.groupBy(MONTH).agg(*sizes) if months else rows.agg(F.max(MONTH).alias(MONTH), *sizes)
        counts.append(found.select(F.lit(name).alias("table_name"), MONTH, "rows", "invoices"))
    return reduce(DataFrame.unionByName, counts)
