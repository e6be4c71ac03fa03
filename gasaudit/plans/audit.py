"""One audit run over every invoice: the four checks wired as DataFrames.

``InvoiceAudit`` holds the run's inputs and exposes each intermediate table
as a cached property, so every check reuses the same plan fragments. Tables
that several checks read (the parsed documents, the periods, the daily own
flows and a few comparison inputs) are materialized once per run in the
session's checkpoint folder; everything else stays lazy. Hourly dispatch is
read once per run, for the months any check needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.config import DEFAULT_CONFIG, AuditConfig
from gasaudit.functions import month_key
from gasaudit.operators import capacity as cap
from gasaudit.operators import accrual, cash, fee, lines, periods, repeats, settlement
from gasaudit.sources import invoices, own
from gasaudit.plans.storage import shared_root
from gasaudit.sources.tables import Tables


class InvoiceAudit:
    """Lazy tables of one audit run over all invoice files of ``tables``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables | str,
        cfg: AuditConfig = DEFAULT_CONFIG,
        run_ts: dt.datetime | None = None,
        materialize: str = "checkpoint",
        parsed: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables = tables if isinstance(tables, Tables) else Tables(spark, tables)
        self.cfg = cfg
        self.run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
        if materialize not in ("checkpoint", "persist", "none"):
            raise ValueError(f"unknown materialize mode {materialize!r}")
        self.materialize = materialize
        self._parsed = parsed

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize a table that several checks reuse, so its plan runs once per run.

        ``checkpoint`` (the default) writes it to the session's shared
        checkpoint folder and cuts its lineage: later plans start from the
        written rows, stay small to analyze, and survive a lost executor.
        ``persist`` caches it instead (recomputed from lineage when lost);
        ``none`` keeps the whole plan lazy.
        """
        if self.materialize == "checkpoint":
            shared_root(self.spark)
            return df.checkpoint(eager=True)
        if self.materialize == "persist":
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        return df

    # ------------------------------------------------------------- documents

    @cached_property
    def catalog(self) -> DataFrame:
        return invoices.invoice_catalog(self.tables.invoice_files)

    @cached_property
    def parsed(self) -> DataFrame:
        if self._parsed is not None:
            return self._parsed
        # Documents are few and heavy: deal them out evenly, whatever files they came in.
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        files = self.tables.invoice_files.repartition(parts, "file_path")
        return self._keep(invoices.parse_documents(files))

    @cached_property
    def lines(self) -> DataFrame:
        return invoices.invoice_lines(self.parsed)

    @cached_property
    def rejects(self) -> DataFrame:
        return invoices.invoice_file_rejects(self.parsed)

    @cached_property
    def self_bills(self) -> DataFrame:
        return invoices.dedupe_self_bills(self.catalog)

    @cached_property
    def line_quality(self) -> DataFrame:
        """Per readable document, the billed data the checks cannot use (0 when none)."""
        hq = F.col("has_quantity")
        counts = self.lines.groupBy("invoice_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~hq).alias("no_quantity"),
            F.count_if(F.col("line_sequence").isNull()).alias("no_sequence"),
            F.count_if(hq & ~F.col("has_formula")).alias("no_formula"),
            F.count_if(hq & F.col("amount").isNull()).alias("no_amount"),
            F.count_if(hq & F.col("gas_day").isNull()).alias("bad_gas_day"),
            F.count_if(F.col("billing_start").isNull()).alias("bad_billing_start"),
        )
        documents = self.parsed.filter(F.col("reason").isNull()).select(F.col("file_path").alias("invoice_file"))
        measures = [c for c in counts.columns if c != "invoice_file"]
        return documents.join(counts, "invoice_file", "left").select(
            "invoice_file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in measures]
        )

    # -------------------------------------------------------------- periods

    @cached_property
    def capacity_lines(self) -> DataFrame:
        return lines.capacity_lines(self.lines)

    @cached_property
    def invoice_period(self) -> DataFrame:
        return self._keep(periods.invoice_period(self.capacity_lines))

    @cached_property
    def arrears_candidates(self) -> DataFrame:
        return lines.arrears_candidates(self.lines, self.cfg)

    @cached_property
    def arrears_period(self) -> DataFrame:
        return self._keep(periods.arrears_period(self.arrears_candidates, self.invoice_period))

    @cached_property
    def arrears_lines(self) -> DataFrame:
        return self._keep(periods.arrears_lines(self.arrears_candidates, self.arrears_period))

    @cached_property
    def settlement_period(self) -> DataFrame:
        return self._keep(periods.settlement_period(lines.settlement_candidates(self.lines, self.cfg)))

    @cached_property
    def day_spine(self) -> DataFrame:
        return periods.day_spine(self.settlement_period, self.arrears_period)

    @cached_property
    def arrears_months(self) -> DataFrame:
        return self._keep(own.month_table(self.arrears_period, "arrears_start"))

    # ------------------------------------------------------------ own side

    @cached_property
    def spot(self) -> DataFrame:
        return own.spot_prices(self.tables.prices, self.cfg)

    @cached_property
    def dispatch_scope(self) -> DataFrame:
        return own.dispatch_scope(self.tables.dispatch, self.arrears_months, self.cfg)

    @cached_property
    def dispatch_months(self) -> DataFrame:
        """Months any check reads dispatch for: arrears months and bills' settlement months."""
        arrears = self.arrears_period.select(F.col("arrears_start").alias("month_start"))
        settle = self.settlement_period.filter(F.col("folder") == "invoices").select(
            F.trunc("settle_start", "month").alias("month_start")
        )
        return arrears.unionByName(settle).distinct()

    @cached_property
    def own_daily(self) -> DataFrame:
        """The country's dispatch summed per day, read once for all checks."""
        return self._keep(own.country_daily(self.tables.dispatch, self.dispatch_months, self.cfg))

    @cached_property
    def shipper_map(self) -> DataFrame:
        return own.shipper_map(self.tables.shipper_mapping, self.cfg)

    # -------------------------------------------------------- energy in cash

    @cached_property
    def domestic_daily(self) -> DataFrame:
        return cash.domestic_daily(own.with_months(self.own_daily, self.arrears_months), self.cfg)

    @cached_property
    def border_flows(self) -> DataFrame:
        return cash.border_flows(own.with_months(self.own_daily, self.arrears_months), self.cfg)

    @cached_property
    def cash_grid(self) -> DataFrame:
        return self._keep(cash.cash_grid(self.arrears_months, self.domestic_daily, self.border_flows, self.spot))

    @cached_property
    def cash_quantities(self) -> DataFrame:
        return cash.cash_quantities(self.cash_grid, self.cfg)

    @cached_property
    def cash_coverage(self) -> DataFrame:
        return cash.cash_coverage(self.cash_grid)

    @cached_property
    def cash_comparison(self) -> DataFrame:
        return self._keep(cash.cash_comparison(self.arrears_lines, self.arrears_period, self.cash_quantities, self.cfg))

    @cached_property
    def cash_day_flags(self) -> DataFrame:
        return cash.cash_day_flags(self.cash_comparison, self.cfg)

    @cached_property
    def cash_summary(self) -> DataFrame:
        return cash.cash_summary(
            self.cash_comparison, self.cash_day_flags, self.arrears_lines, self.arrears_period, self.cfg
        )

    @cached_property
    def cash_verdict(self) -> DataFrame:
        return cash.cash_verdict(self.cash_summary, self.cfg)

    @cached_property
    def cash_results(self) -> DataFrame:
        return self.cash_summary.withColumn("run_timestamp", F.lit(self.run_ts).cast("timestamp_ntz"))

    # ----------------------------------------------------------- trading fee

    @cached_property
    def fee_daily(self) -> DataFrame:
        return self._keep(fee.fee_daily(self.arrears_lines))

    @cached_property
    def fee_monthly(self) -> DataFrame:
        return fee.fee_monthly(self.fee_daily, self.arrears_period)

    @cached_property
    def fee_months(self) -> DataFrame:
        return self._keep(fee.fee_months(self.fee_daily, self.arrears_period))

    @cached_property
    def hub_nominations(self) -> DataFrame:
        return self._keep(fee.hub_nominations(own.with_months(self.own_daily, self.fee_months), self.cfg))

    @cached_property
    def map_contracts(self) -> DataFrame:
        return fee.map_contracts(self.hub_nominations, self.shipper_map)

    @cached_property
    def unmapped_contracts(self) -> DataFrame:
        return fee.unmapped_contracts(self.map_contracts)

    @cached_property
    def mapping_anomalies(self) -> DataFrame:
        return fee.mapping_anomalies(self.hub_nominations, self.shipper_map)

    @cached_property
    def latest_trade_version(self) -> DataFrame:
        return fee.latest_trade_version(self.tables.hub_trades, self.fee_months, self.cfg)

    @cached_property
    def hub_trade_daily(self) -> DataFrame:
        return fee.hub_trade_daily(self.latest_trade_version)

    @cached_property
    def hub_volumes(self) -> DataFrame:
        return self._keep(fee.hub_volumes(self.map_contracts, self.hub_trade_daily))

    @cached_property
    def shipper_net_position(self) -> DataFrame:
        return fee.shipper_net_position(self.hub_volumes)

    @cached_property
    def fee_unit_mix(self) -> DataFrame:
        return fee.fee_unit_mix(self.map_contracts, self.latest_trade_version)

    @cached_property
    def hub_exit_volume(self) -> DataFrame:
        return fee.hub_exit_volume(self.shipper_net_position)

    @cached_property
    def fee_comparison(self) -> DataFrame:
        return self._keep(fee.fee_comparison(self.fee_daily, self.fee_monthly, self.arrears_period, self.hub_exit_volume))

    @cached_property
    def fee_day_flags(self) -> DataFrame:
        return fee.fee_day_flags(self.fee_comparison, self.cfg)

    @cached_property
    def fee_verdict(self) -> DataFrame:
        return fee.fee_verdict(self.fee_comparison, self.fee_day_flags, self.hub_volumes, self.fee_monthly, self.cfg)

    @cached_property
    def fee_results(self) -> DataFrame:
        return self.fee_verdict.withColumn("run_timestamp", F.lit(self.run_ts).cast("timestamp_ntz"))

    # ------------------------------------------------------------ settlement

    @cached_property
    def settlement_lines(self) -> DataFrame:
        return lines.settlement_lines(self.lines, self.cfg)

    @cached_property
    def match_self_bill(self) -> DataFrame:
        return settlement.match_self_bill(self.settlement_period, self.self_bills)

    @cached_property
    def settlement_daily_totals(self) -> DataFrame:
        return settlement.settlement_daily_totals(self.settlement_lines)

    @cached_property
    def settlement_overview(self) -> DataFrame:
        return settlement.settlement_overview(self.match_self_bill, self.settlement_lines)

    @cached_property
    def allocation_deltas(self) -> DataFrame:
        return self._keep(settlement.allocation_deltas(self.own_daily, self.settlement_period, self.cfg))

    @cached_property
    def final_allocation_ready(self) -> DataFrame:
        return settlement.final_allocation_ready(self.settlement_period, self.allocation_deltas)

    @cached_property
    def purchase_sale_split(self) -> DataFrame:
        return settlement.purchase_sale_split(self.settlement_period, self.allocation_deltas)

    @cached_property
    def settlement_grid(self) -> DataFrame:
        return settlement.settlement_grid(
            self.settlement_period, self.settlement_daily_totals, self.match_self_bill, self.spot,
            self.purchase_sale_split,
        )

    @cached_property
    def settlement_price_coverage(self) -> DataFrame:
        return settlement.settlement_price_coverage(self.settlement_grid)

    @cached_property
    def settlement_variances(self) -> DataFrame:
        return self._keep(settlement.settlement_variances(self.settlement_grid))

    @cached_property
    def settlement_flagged(self) -> DataFrame:
        return settlement.flagged_grid(
            self.settlement_variances, self.final_allocation_ready, self.settlement_period, self.cfg
        )

    @cached_property
    def settlement_day_flags(self) -> DataFrame:
        cols = [c for c in self.settlement_variances.columns] + ["flag", "check_month"]
        return self.settlement_flagged.filter(F.col("flag").isNotNull()).select(*cols)

    @cached_property
    def settlement_summary(self) -> DataFrame:
        return settlement.settlement_summary(
            self.settlement_variances, self.final_allocation_ready, self.settlement_period, self.cfg
        )

    @cached_property
    def settlement_results(self) -> DataFrame:
        return self.settlement_flagged.select(
            "invoice_file", "check_month", "gas_day", "bill_qty_kwh", "bill_up", "bill_eur", "bill_price_diff",
            "sb_qty_kwh", "sb_up", "sb_eur", "sb_price_diff", "spot_eur_kwh", "price_missing",
            "own_purchase_kwh", "own_purchase_eur", "own_sale_kwh", "own_sale_eur", "qty_diff_kwh", "eur_diff",
            "flag", F.lit(self.run_ts).cast("timestamp_ntz").alias("run_timestamp"),
        )

    # -------------------------------------------------------------- capacity

    @cached_property
    def classified(self) -> DataFrame:
        return self._keep(lines.classify_capacity(self.capacity_lines))

    @cached_property
    def tariff_summary(self) -> DataFrame:
        return self._keep(cap.tariff_summary(self.classified))

    @cached_property
    def auction_summary(self) -> DataFrame:
        return cap.auction_summary(self.classified)

    @cached_property
    def capacity_line_counts(self) -> DataFrame:
        return cap.capacity_line_counts(self.classified, self.tariff_summary)

    @cached_property
    def seasonal_window(self) -> DataFrame:
        return cap.seasonal_window(self.classified, self.invoice_period)

    @cached_property
    def scoped_invoices(self) -> DataFrame:
        return self._keep(cap.invoice_scopes(self.seasonal_window, self.invoice_period))

    @cached_property
    def scopes(self) -> DataFrame:
        return cap.scope_table(self.scoped_invoices)

    @cached_property
    def eligible_base(self) -> DataFrame:
        t = self.tables
        return cap.eligible_base(t.deals, t.profile_volumes, t.locations, t.location_countries, self.cfg)

    @cached_property
    def scope_eligible(self) -> DataFrame:
        return cap.scope_eligible(self.eligible_base, self.scopes)

    @cached_property
    def eligible_deals(self) -> DataFrame:
        return cap.per_invoice(
            self.scope_eligible, self.scoped_invoices, salt_by=("deal_number", "start_date", "location_id")
        ).select("invoice_file", *cap.ELIGIBLE_COLUMNS)

    @cached_property
    def scope_top(self) -> DataFrame:
        return self._keep(cap.scope_top_price(self.scope_eligible, self.cfg))

    @cached_property
    def top_price_profile(self) -> DataFrame:
        return cap.per_invoice(self.scope_top, self.scoped_invoices, salt_by=("deal_number", "start_date")).select(
            "invoice_file", "deal_number", "start_date", "end_date", "location_id", "location_name", "service_type",
            "price", "volume_kwh", "direction", "billing_month", "capacity_kwh_h", "book_eur", "annual_price",
        )

    @cached_property
    def split_deals(self) -> DataFrame:
        return (
            cap.per_invoice(self.scope_top, self.scoped_invoices, salt_by=("deal_number", "start_date"))
            .withColumn("pool", cap.invoice_pool())
            .filter(F.col("pool").isNotNull())
            .select("invoice_file", "deal_number", "start_date", "booking_type", "pool")
        )

    @cached_property
    def deal_counts(self) -> DataFrame:
        return cap.deal_counts(self.scope_top, self.scoped_invoices)

    @cached_property
    def seasonal_deal_sample(self) -> DataFrame:
        return cap.seasonal_deal_sample(self.scope_top, self.scoped_invoices)

    @cached_property
    def location_positions(self) -> DataFrame:
        return cap.location_positions(self.scope_top)

    @cached_property
    def route_deals(self) -> DataFrame:
        return cap.route_deals(self.tariff_summary, self.scoped_invoices, self.tables.routes, self.scope_top)

    @cached_property
    def group_positions(self) -> DataFrame:
        return cap.group_positions(
            self.tariff_summary, self.scoped_invoices, self.tables.routes, self.location_positions
        )

    @cached_property
    def longterm_position(self) -> DataFrame:
        return cap.longterm_position(self.group_positions, self.cfg)

    @cached_property
    def seasonal_position(self) -> DataFrame:
        return cap.seasonal_position(self.group_positions)

    @cached_property
    def attach_premium(self) -> DataFrame:
        return cap.attach_premium(self.tariff_summary, self.auction_summary)

    @cached_property
    def comparison_inputs(self) -> DataFrame:
        return self._keep(cap.comparison_inputs(self.tariff_summary, self.group_positions, self.attach_premium, self.cfg))

    @cached_property
    def capacity_comparison(self) -> DataFrame:
        return cap.capacity_comparison(self.comparison_inputs)

    @cached_property
    def capacity_result_rows(self) -> DataFrame:
        return cap.capacity_result_rows(self.comparison_inputs)

    @cached_property
    def capacity_flags(self) -> DataFrame:
        return cap.capacity_flags(self.capacity_result_rows, self.cfg)

    @cached_property
    def unbilled_routes(self) -> DataFrame:
        return cap.unbilled_routes(
            self.scoped_invoices, self.tables.routes, self.location_positions, self.tariff_summary
        )

    @cached_property
    def capacity_issues(self) -> DataFrame:
        return self._keep(cap.capacity_issues(self.capacity_flags, self.unbilled_routes, self.invoice_period))

    @cached_property
    def stamped_results(self) -> DataFrame:
        return cap.stamp_results(self.capacity_result_rows, self.invoice_period, self.run_ts)

    @cached_property
    def capacity_results(self) -> DataFrame:
        return self.stamped_results.select(
            "invoice_file", "check_month", "period_label", *cap.RESULT_COLUMNS[1:], "run_timestamp"
        )

    @cached_property
    def capacity_back_billing(self) -> DataFrame:
        return repeats.capacity_back_billing(self.capacity_lines, self.invoice_period)

    @cached_property
    def repeat_billing(self) -> DataFrame:
        return repeats.repeat_billing(self.lines, self.catalog, self.parsed.filter(F.col("reason").isNull()))

    # --------------------------------------------------------------- accrual

    @cached_property
    def arrears_accrual(self) -> DataFrame:
        """Expected fee and energy in cash of every month with own flows, billed or not."""
        cfg, day = self.cfg, F.col("gas_day")
        daily = self._keep(own.flows_per_day(own.country_dispatch(self.tables.dispatch, cfg)))
        labelled = daily.select(F.trunc(day, "month").alias("month_start"), month_key(day).alias("check_month"))
        months = self._keep(own.month_table(labelled, "month_start"))
        flows = own.with_months(daily, months)
        grid = cash.cash_grid(months, cash.domestic_daily(flows, cfg), cash.border_flows(flows, cfg), self.spot)
        mapped = fee.map_contracts(fee.hub_nominations(flows, cfg), self.shipper_map)
        traded = fee.hub_trade_daily(fee.latest_trade_version(self.tables.hub_trades, months, cfg))
        exits = fee.hub_exit_volume(fee.shipper_net_position(fee.hub_volumes(mapped, traded)))
        return accrual.arrears_accrual(months, cash.cash_quantities(grid, cfg), exits, self.arrears_lines, self.catalog, cfg)

    # ----------------------------------------------------------------- audit

    @cached_property
    def audit_status(self) -> DataFrame:
        from gasaudit.plans.status import audit_status

        return audit_status(self)

    @cached_property
    def audit_month_overview(self) -> DataFrame:
        from gasaudit.plans.status import audit_month_overview

        return audit_month_overview(self)
