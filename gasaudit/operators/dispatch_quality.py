"""Errors in the own flow records that shift a check although the invoice is right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.config import AuditConfig
from gasaudit.functions import month_key, sum_or_zero
from gasaudit.operators.capacity import dealt_evenly

ROWS_PER_TASK = 1_500_000


def dispatch_quality_report(dispatch: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Flow records per month and location that the checks count twice, leave out or misread.

    The country is found whatever its letter case and surrounding spaces. A row loaded several times counts
    again in every check (``repeated_``); a row whose country is spelt differently is left out (``misspelt_``).
    To find repeats, a task holds its different rows in memory, so rows are dealt to tasks first, not counted where they
    are read. Equal rows meet in one task, which keeps one of them and their number.
    """
    exact = cfg.country

    def country(c: str) -> F.Column:
        return F.upper(F.trim(c)) == exact.upper()

    copies, preliminary = F.col("copies"), F.coalesce("preliminary_allocation", F.lit(0.0))
    misspelt = (F.col("country") != exact) | (F.col("balancing_country") != exact)

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    rows = dispatch.filter(country("country") & country("balancing_country"))
    return (
        dealt_evenly(rows, dispatch.count(), ROWS_PER_TASK, *dispatch.columns)
        .groupBy(*dispatch.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(month_key("gas_day").alias("check_month"), "location_id")
        .agg(
            F.sum(copies).alias("rows"),
            F.sum(copies - 1).alias("repeated_rows"),
            F.sum(preliminary * (copies - 1)).alias("repeated_kwh"),
            rows_where(misspelt).alias("misspelt_rows"),
            sum_or_zero(F.when(misspelt, preliminary * copies)).alias("misspelt_kwh"),
            rows_where(F.col("nomination").isNull()).alias("no_nomination"),
            rows_where(F.col("preliminary_allocation").isNull()).alias("no_preliminary"),
            rows_where(F.col("final_allocation").isNull()).alias("no_final"),
            rows_where(~F.col("quantity_unit").eqNullSafe("kWh")).alias("other_unit_rows"),
        )
    )


# The same report in DuckDB SQL with the default settings, for the tests.
DISPATCH_QUALITY_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY country, balancing_country, gas_day, gas_hour, location_id, contract_id,
                                 contract_type, quantity_unit, nomination, preliminary_allocation, final_allocation,
                                 loaded_at) > 1 AS repeated,
           country <> 'BE' OR balancing_country <> 'BE' AS misspelt
    FROM dispatch
    WHERE upper(trim(country)) = 'BE' AND upper(trim(balancing_country)) = 'BE'
)
SELECT strftime(gas_day, '%Y-%m') AS check_month, location_id,
       count(*) AS rows,
       count(*) FILTER (repeated) AS repeated_rows,
       coalesce(sum(preliminary_allocation) FILTER (repeated), 0) AS repeated_kwh,
       count(*) FILTER (misspelt) AS misspelt_rows,
       coalesce(sum(preliminary_allocation) FILTER (misspelt), 0) AS misspelt_kwh,
       count(*) FILTER (nomination IS NULL) AS no_nomination,
       count(*) FILTER (preliminary_allocation IS NULL) AS no_preliminary,
       count(*) FILTER (final_allocation IS NULL) AS no_final,
       count(*) FILTER (quantity_unit IS DISTINCT FROM 'kWh') AS other_unit_rows
FROM numbered
GROUP BY ALL
"""
