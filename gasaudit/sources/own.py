"""The shipper's own records: dispatch, spot prices and the shipper mapping.

Hourly dispatch is the largest table. Every check filters it on literal
columns that reach the Parquet scan and reduces it to daily grain before
any join to invoices, so the invoice side never meets hourly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.config import AuditConfig


DISPATCH_KEYS = (
    "country", "balancing_country", "gas_day", "location_id", "contract_id", "contract_type", "quantity_unit",
)


def dispatch_daily_rollup(dispatch: DataFrame) -> DataFrame:
    """Hourly dispatch rolled up to gas days per country, location, contract, type and unit.

    Sums stay null when every hourly value is null. The grouping is combined
    map-side, so a contract holding a large share of all rows is reduced in
    every task before the shuffle.
    """
    return dispatch.groupBy(*DISPATCH_KEYS).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("nomination").alias("nomination"),
        F.sum("preliminary_allocation").alias("preliminary_allocation"),
        F.sum("final_allocation").alias("final_allocation"),
    )


def month_table(periods: DataFrame, start: str, check_month: str = "check_month") -> DataFrame:
    """Distinct months of a period table: month start, month end and label.

    Bounded by the calendar (one row per month), so it is safe to broadcast.
    """
    return (
        periods.select(F.col(start).alias("month_start"), F.col(check_month).alias("check_month"))
        .distinct()
        .withColumn("month_end", F.last_day("month_start"))
    )


def country_dispatch(dispatch: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Dispatch rows whose country and balancing country are the configured one (exact)."""
    return dispatch.filter((F.col("country") == cfg.country) & (F.col("balancing_country") == cfg.country))


def between_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Rows from the first to the last of the given months.

    The two days are looked up first and stand in the filter as values, so they reach the
    Parquet scan and years of history outside them are skipped. Without months there are no rows.
    """
    first, last = months.agg(F.min("month_start"), F.last_day(F.max("month_start"))).first()
    return rows.filter(F.col("gas_day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def dispatch_scope(dispatch: DataFrame, months: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Country dispatch rows inside the given months, labelled with check_month.

    The month table is bounded by the calendar and broadcast, so the hourly
    side is filtered in place without a shuffle.
    """
    m = F.broadcast(months.select("month_start", "check_month"))
    scoped = between_months(country_dispatch(dispatch, cfg), months).join(m, F.trunc(F.col("gas_day"), "month") == m["month_start"])
    return scoped.select(
        "check_month", "country", "balancing_country", "gas_day", "gas_hour", "location_id", "contract_id",
        "contract_type", "quantity_unit", "nomination", "preliminary_allocation", "final_allocation", "loaded_at",
    )


OWN_DAILY_KEYS = ("gas_day", "location_id", "contract_id", "contract_type", "quantity_unit")


def flows_per_day(rows: DataFrame) -> DataFrame:
    """Allocations and nominations summed per gas day, location, contract, contract type and unit."""
    return rows.groupBy(*OWN_DAILY_KEYS).agg(
        F.sum("preliminary_allocation").alias("preliminary_allocation"),
        F.sum("final_allocation").alias("final_allocation"),
        F.sum("nomination").alias("nomination"),
    )


def country_daily(dispatch: DataFrame, months: DataFrame, cfg: AuditConfig) -> DataFrame:
    """One pass over hourly dispatch for every check: the country's flows per day.

    Keeps the months any check reads (``months`` has ``month_start``, bounded
    by the calendar and broadcast) and sums preliminary and final allocation
    and nomination per gas day, location, contract, contract type and unit.
    A daily sum is null only when all its hourly values are, so each check
    gets the same totals as from the hourly rows, and the largest table is
    read once instead of once per check.
    """
    m = F.broadcast(months.select("month_start").distinct())
    scoped = between_months(country_dispatch(dispatch, cfg), months).join(m, F.trunc(F.col("gas_day"), "month") == m["month_start"])
    return flows_per_day(scoped)


def with_months(daily: DataFrame, months: DataFrame) -> DataFrame:
    """Daily own flows inside the given months, labelled with their check month (broadcast month table)."""
    m = F.broadcast(months.select("month_start", "check_month"))
    return daily.join(m, F.trunc(F.col("gas_day"), "month") == m["month_start"]).drop("month_start")


def spot_prices(prices: DataFrame, cfg: AuditConfig) -> DataFrame:
    """The configured daily spot series on gas days (publication + 1) in EUR/kWh."""
    return prices.filter(
        (F.col("keys") == cfg.spot_keys)
        & (F.col("publisher_column_name") == cfg.spot_column)
        & (F.col("data_package") == cfg.spot_package)
    ).select(
        F.date_add("publication_date", 1).alias("gas_day"),
        (F.col("publisher_column_value") / F.lit(1000.0)).alias("price_eur_kwh"),
        "publication_date",
    )


def shipper_map(mapping: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Contract-to-shipper rows of the hub delivery node, with row and shipper counts.

    The counts are grouped by the delivery node and joined back on it; after
    the node filter that aggregate has one row, so broadcasting it is safe.
    """
    rows = mapping.filter(F.col("node_id_delivery") == cfg.hub_location).select(
        "node_id_delivery", "contract_group_id", "shipper_code", "valid_from", "valid_to"
    )
    counts = rows.groupBy("node_id_delivery").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("shipper_code").alias("n_shippers")
    )
    return rows.join(F.broadcast(counts), "node_id_delivery").select(
        "contract_group_id", "shipper_code", "valid_from", "valid_to", "n_rows", "n_shippers"
    )


# Reference SQL (DuckDB) of the own-side sources with the default settings,
# used by the tests to check the Spark jobs over the same input tables.
DISPATCH_DAILY_ROLLUP_SQL = """
SELECT country, balancing_country, gas_day, location_id, contract_id, contract_type, quantity_unit,
       count(*) AS hours,
       sum(nomination) AS nomination,
       sum(preliminary_allocation) AS preliminary_allocation,
       sum(final_allocation) AS final_allocation
FROM dispatch
GROUP BY country, balancing_country, gas_day, location_id, contract_id, contract_type, quantity_unit
"""

SPOT_PRICES_SQL = """
SELECT CAST(publication_date + INTERVAL 1 DAY AS DATE) AS gas_day,
       publisher_column_value / 1000.0 AS price_eur_kwh,
       publication_date
FROM prices
WHERE keys = 'HUBX,Day' AND publisher_column_name = 'Index' AND data_package = 'SpotIndexPackage'
"""

SHIPPER_MAP_SQL = """
SELECT contract_group_id, shipper_code, valid_from, valid_to,
       (SELECT count(*) FROM shipper_mapping WHERE node_id_delivery = 'HUBX') AS n_rows,
       (SELECT count(DISTINCT shipper_code) FROM shipper_mapping WHERE node_id_delivery = 'HUBX') AS n_shippers
FROM shipper_mapping
WHERE node_id_delivery = 'HUBX'
"""
