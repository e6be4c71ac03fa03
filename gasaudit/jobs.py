"""Named jobs of the audit: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one ``<name>.parquet`` per input table.
Every job builds an :class:`InvoiceAudit` over the whole folder and returns
one of its tables with a fixed column order, so a data team can run any
intermediate step on its own for inspection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.operators import capacity as cap
from gasaudit.operators import lines as line_ops
from gasaudit.operators import dispatch_quality, periods
from gasaudit.plans import amounts, catalog, findings, refresh, report
from gasaudit.plans.audit import InvoiceAudit
from gasaudit.plans.sink import read_result, results_root, run_invoice_audit, save_check, save_lines
from gasaudit.plans.storage import dataset_key, durable_root
from gasaudit.sources import own


def audit(spark: SparkSession, tables_dir: str) -> InvoiceAudit:
    """A fresh audit run over every invoice file of ``tables_dir``."""
    return InvoiceAudit(spark, tables_dir)


def table_job(table: str, purpose: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that returns one table of a fresh audit run."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return getattr(audit(spark, tables_dir), table)

    job.__doc__ = purpose
    return job


def saved(spark: SparkSession, tables_dir: str, check: str, table: str, alone: bool = False) -> DataFrame:
    """Run a check, replace its months in all its tables (``alone``: in one) and return that table's rows."""
    return save_check(audit(spark, tables_dir), check, results_root(spark, tables_dir), table if alone else None)[table]


# ------------------------------------------------------------------ documents


invoice_file_catalog = table_job(
    "catalog", "XML files of the invoice and self-bill folders with their invoice numbers."
)


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable document flattened to one row per billed quantity; also written as the line table."""
    return save_lines(audit(spark, tables_dir), results_root(spark, tables_dir))


invoice_file_rejects = table_job("rejects", "Catalogued files without content or with malformed XML, with the reason.")
dedupe_self_bills = table_job("self_bills", "One self-bill file per invoice number, the first by file name.")


def resent_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent copies: files sharing an invoice number in one folder, with the copy kept."""
    from gasaudit.sources.invoices import resent_invoice_files as resent

    return resent(audit(spark, tables_dir).catalog)


line_quality_report = table_job("line_quality", "Per document, the billed data the checks cannot use.")


def capacity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Border capacity and auction premium lines typed Firm or Interruptible."""
    return audit(spark, tables_dir).capacity_lines.select(*line_ops.CAPACITY_LINE_COLUMNS)


def service_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service hours and booked volume of each capacity line."""
    return line_ops.service_volume(audit(spark, tables_dir).capacity_lines).select(
        "invoice_file", "seq", "service_hours", "volume_kwh"
    )


settlement_lines = table_job("settlement_lines", "Allocation settlement billed quantities of bills and self-bills.")
classify_capacity = table_job("classified", "The six billed capacity groups with billing month and auction mark.")


# -------------------------------------------------------------------- periods


invoice_period = table_job(
    "invoice_period", "Invoice month M, its end and the earliest billed capacity month per invoice."
)
arrears_period = table_job("arrears_period", "Month billed in arrears for trading fee and energy in cash per invoice.")
settlement_period = table_job("settlement_period", "Allocation settlement period of each bill and self-bill.")
day_spine = table_job("day_spine", "Every day of each invoice's settlement period and arrears month.")
arrears_lines = table_job("arrears_lines", "Trading fee and energy-in-cash lines of each invoice's arrears month.")


def arrears_dropped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee and cash lines billed outside the arrears month, counted per invoice and kind."""
    run = audit(spark, tables_dir)
    return periods.arrears_dropped_lines(run.arrears_candidates, run.arrears_period)


def arrears_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee by direction and energy in cash by category and direction, per invoice."""
    return periods.arrears_summary(audit(spark, tables_dir).arrears_lines)


# ------------------------------------------------------------------- own side


def dispatch_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly dispatch rolled up to gas days."""
    return own.dispatch_daily_rollup(audit(spark, tables_dir).tables.dispatch)


dispatch_scope = table_job("dispatch_scope", "Country dispatch rows inside the arrears months that invoices bill.")
spot_prices = table_job("spot", "Configured spot index series on gas days in EUR/kWh.")
shipper_map = table_job("shipper_map", "Contract-to-shipper mapping of the hub delivery node.")


# ------------------------------------------------------------- energy in cash


domestic_daily = table_job(
    "domestic_daily", "Preliminary allocation at the domestic sites per arrears month and gas day."
)
border_flows = table_job(
    "border_flows", "Border flow allocations netted per day and location, then totalled as entry and exit."
)
cash_grid = table_job(
    "cash_grid", "Every day of each arrears month with domestic, entry and exit flows and the spot price."
)
cash_quantities = table_job(
    "cash_quantities", "Own energy-in-cash quantity of each invoice category per day (0.08 % of the flow)."
)
cash_coverage = table_job("cash_coverage", "Days, priced days and own flow totals per arrears month.")
cash_comparison = table_job(
    "cash_comparison", "Daily invoiced energy in cash against own quantity and spot price, per billed category."
)


def cash_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposed energy-in-cash days with a quantity difference above 1 %, a price mismatch, or both."""
    return saved(spark, tables_dir, "energy_in_cash", "cash_flags", alone=True)


cash_summary = table_job("cash_summary", "Energy-in-cash totals, differences and verdict per invoice and category.")
cash_verdict = table_job("cash_verdict", "Overall energy-in-cash verdict per invoice.")


def energy_in_cash_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy-in-cash results of every invoice, stamped with the run time."""
    return saved(spark, tables_dir, "energy_in_cash", "cash_results")


# ---------------------------------------------------------------- trading fee


fee_daily = table_job("fee_daily", "Daily trading fee entry and exit quantities and amounts side by side.")
fee_monthly = table_job("fee_monthly", "Monthly trading fee totals per invoice with the first day's rate.")
hub_nominations = table_job("hub_nominations", "Hub nominations per day, contract, type and unit in the fee months.")
map_contracts = table_job("map_contracts", "Hub nominations with the shipper codes valid on their gas day.")
unmapped_contracts = table_job(
    "unmapped_contracts", "Hub contracts whose volume is excluded because no shipper code applies."
)
mapping_anomalies = table_job(
    "mapping_anomalies", "Hub contracts that lost or repeated volume through missing, expired or overlapping mappings."
)
latest_trade_version = table_job(
    "latest_trade_version", "Latest enqueued version of each hub trade hour in the fee months."
)
hub_trade_daily = table_job("hub_trade_daily", "Latest hub trade quantities per calendar day, shipper and unit.")
hub_volumes = table_job("hub_volumes", "Mapped nomination volumes and trade volumes per day and shipper, stacked.")
shipper_net_position = table_job(
    "shipper_net_position", "Net daily hub position of each shipper: buyer, seller or flat."
)
hub_exit_volume = table_job("hub_exit_volume", "Own hub exit volume per day: the total of the net selling positions.")
fee_comparison = table_job(
    "fee_comparison", "Daily invoiced hub exit volume and cost against the own net selling volume."
)


def fee_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading fee days whose own exit volume differs from the invoiced one by more than 1 %."""
    return saved(spark, tables_dir, "trading_fee", "fee_flags", alone=True)


fee_verdict = table_job(
    "fee_verdict", "Monthly trading fee verdict, double-charge confirmation and totals per invoice."
)


def trading_fee_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading fee results of every invoice, stamped with the run time."""
    return saved(spark, tables_dir, "trading_fee", "fee_results")


# ----------------------------------------------------------------- settlement


match_self_bill = table_job(
    "match_self_bill", "Each bill with the first self-bill of the same settlement month, if any."
)
settlement_daily_totals = table_job(
    "settlement_daily_totals", "Billed kWh and EUR per settlement document and gas day, with the first unit price."
)
settlement_overview = table_job(
    "settlement_overview", "Days, kWh and EUR of each bill's purchases and its matched self-bill's sales."
)
allocation_deltas = table_job(
    "allocation_deltas", "Final minus preliminary allocation per bill, gas day and end-user site."
)
final_allocation_ready = table_job(
    "final_allocation_ready", "Whether final allocations exist for each bill's settlement period."
)
purchase_sale_split = table_job(
    "purchase_sale_split", "Own purchases and sales per day of each bill's settlement period."
)
settlement_grid = table_job(
    "settlement_grid", "Bill, self-bill, spot price and own purchases and sales on every settlement day."
)
settlement_price_coverage = table_job(
    "settlement_price_coverage", "Settlement days whose spot price is missing or published more than once."
)
settlement_variances = table_job(
    "settlement_variances", "Daily price differences to spot and own-minus-invoiced quantity and EUR differences."
)


def settlement_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement days flagged by the first failing rule."""
    return saved(spark, tables_dir, "settlement", "settlement_flags", alone=True)


settlement_summary = table_job("settlement_summary", "Purchases, sales, net and price check lines per bill.")


def settlement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily settlement grid of every bill with flags, stamped with the run time."""
    return saved(spark, tables_dir, "settlement", "settlement_daily")


# ------------------------------------------------------------------- capacity


seasonal_window = table_job("seasonal_window", "Seasonal window, correction days and deal-book scan start per invoice.")
tariff_summary = table_job(
    "tariff_summary", "Invoiced non-auction capacity per invoice, month, direction, location, rate and capacity type."
)
auction_summary = table_job(
    "auction_summary", "Invoiced auction premiums per invoice, month, direction and location, with auction ids."
)
capacity_line_counts = table_job(
    "capacity_line_counts", "Tariff, auction, Firm and Interruptible line counts and group counts per invoice."
)


def booking_tenor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking tenor of each deal from its length in days."""
    return cap.booking_tenor(audit(spark, tables_dir).tables.deals)


def deal_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction, allocation id, billing month, hourly capacity and value of capacity profiles."""
    t = audit(spark, tables_dir).tables
    return cap.deal_metrics(t.deals, t.profile_volumes)


def annualised_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile prices converted to EUR per kWh/h per year."""
    run = audit(spark, tables_dir)
    return cap.annualised_price(run.tables.profile_volumes, run.cfg)


def resale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book locations with a validated capacity resale at a positive price."""
    t = audit(spark, tables_dir).tables
    return cap.resale_locations(t.deals, t.profile_volumes)


eligible_deals = table_job(
    "eligible_deals", "Validated border capacity profiles of the country within each invoice's scan range."
)
top_price_profile = table_job(
    "top_price_profile", "Highest-priced eligible profile row per invoice, deal and profile start."
)
split_deals = table_job("split_deals", "Each invoice's deal rows split into the long-term and the seasonal pool.")
deal_counts = table_job(
    "deal_counts", "Long-term Firm, long-term Interruptible and seasonal deal rows per invoice and month."
)
seasonal_deal_sample = table_job(
    "seasonal_deal_sample", "First twenty seasonal deal rows per invoice by start, direction and location."
)
route_deals = table_job(
    "route_deals", "Invoiced capacity groups matched through their routes to the deal rows behind them."
)
longterm_position = table_job(
    "longterm_position", "Netted long-term book capacity, weighted price and value per long-term group."
)
seasonal_position = table_job(
    "seasonal_position", "Unnetted seasonal book capacity, value and unit price per seasonal group."
)
attach_premium = table_job("attach_premium", "Auction premiums that share an auction id with each tariff group.")
capacity_comparison = table_job(
    "capacity_comparison", "Invoiced against book capacity, EUR and price per tariff group."
)
capacity_result_rows = table_job(
    "capacity_result_rows", "Tariff comparison rows plus an auction premium row where a premium applies."
)
capacity_flags = table_job(
    "capacity_flags", "Capacity, price and premium differences above 1 % and groups without a book match."
)
unbilled_routes = table_job("unbilled_routes", "Routes and capacity types with book capacity but no invoiced group.")


def capacity_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All capacity issues of every invoice with its check month."""
    return saved(spark, tables_dir, "capacity", "capacity_flags", alone=True)


def stamp_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity result keys with check month, period label and run time."""
    return audit(spark, tables_dir).stamped_results.select(
        "invoice_file", "billing_month", "direction", "location", "service_rate_type", "capacity_type",
        "line_type", "check_month", "period_label", "run_timestamp",
    )


def capacity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity results of every invoice, stamped with check month and run time."""
    return saved(spark, tables_dir, "capacity", "capacity_results")


def capacity_back_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity lines billed for days before their invoice's months; also replaced in a table of their own."""
    return saved(spark, tables_dir, "back_billing", "capacity_back_billing")


repeat_billing = table_job("repeat_billing", "Charges that several invoices bill for the same gas day.")
fee_unit_mix = table_job("fee_unit_mix", "Daily hub positions that add up quantities of several units.")


# ---------------------------------------------------------------------- audit


def audit_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The findings of all checks as one ordered worklist per invoice."""
    return findings.audit_findings(audit(spark, tables_dir))


def audit_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money billed, supported by own records and not comparable, per invoice and check."""
    return amounts.audit_amounts(audit(spark, tables_dir))


def capacity_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deals behind each invoice's capacity check in reading order."""
    return report.capacity_evidence(audit(spark, tables_dir))


def saved_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results of all checks saved as named tables, with what each got per check month."""
    return catalog.save_named_tables(audit(spark, tables_dir))


def audit_refresh(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Checks whose status changed through what arrived since ``cutoff``; brings the named tables up to date."""
    return refresh.audit_refresh(spark, tables_dir, cutoff)


arrears_accrual = table_job(
    "arrears_accrual", "Trading fee and energy in cash expected per month, and how much of it no invoice has billed yet."
)


def dispatch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own flow records that are repeated, misspelt, incomplete or in other units, per month and location."""
    run = audit(spark, tables_dir)
    return dispatch_quality.dispatch_quality_report(run.tables.dispatch, run.cfg)


audit_status = table_job("audit_status", "One status per invoice and check.")
audit_month_overview = table_job(
    "audit_month_overview", "Invoices passed, flagged, skipped or awaiting per check and month."
)


def invoice_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every invoice with all four checks and write the result tables.

    The results go to ``audit_results`` under the session's checkpoint
    folder (see :func:`gasaudit.plans.sink.results_root`); the returned
    frame is the status of every invoice and check of the same run.
    """
    return run_invoice_audit(spark, tables_dir, results_root(spark, tables_dir))


def result_month_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the capacity issues of the run with month replacement and read the table back."""
    saved(spark, tables_dir, "capacity", "capacity_flags", alone=True)
    return read_result(spark, f"{results_root(spark, tables_dir)}/capacity_flags")


# ------------------------------------------------------------------ streaming


def _stream_state(spark: SparkSession, tables_dir: str) -> str:
    return f"{durable_root(spark)}/streams/{dataset_key(tables_dir)}"


def invoice_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines kept current by a stream over the invoice file table."""
    from gasaudit.streaming.ingest import invoice_file_stream as run

    return run(spark, tables_dir, _stream_state(spark, tables_dir))


def dispatch_stream_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dispatch rollup kept current by a stream over hourly dispatch."""
    from gasaudit.streaming.ingest import dispatch_stream_rollup as run

    return run(spark, tables_dir, _stream_state(spark, tables_dir))


def hub_trade_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest hub trade versions kept current by a stream over the trade feed."""
    from gasaudit.streaming.ingest import hub_trade_stream_latest as run

    return run(spark, tables_dir, _stream_state(spark, tables_dir))
