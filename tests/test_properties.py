"""Properties of a run: invoices do not affect each other, and partitioning changes nothing."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gasaudit import InvoiceAudit
from gasaudit.sources import invoices

RESULTS = ["capacity_results", "capacity_issues", "settlement_results", "fee_results", "cash_results", "audit_status"]


def _rows(df, files):
    cols = [c for c in df.columns if c != "run_timestamp"]
    rows = [tuple(r) for r in df.select(*cols).collect() if r["invoice_file"] in files]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _copy_with_files(src: str, keep) -> str:
    """Copy every table of ``src``, keeping only the invoice files that ``keep`` selects."""
    dst = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        table = pq.read_table(os.path.join(src, name))
        if name == "invoice_files":
            table = table.filter(keep(table))
        pq.write_table(table, os.path.join(dst, name))
    return dst


@pytest.fixture(scope="module")
def batch(spark, data_dir):
    return InvoiceAudit(spark, os.path.join(data_dir, "sf0.01"))


def test_batch_equals_a_run_of_some_invoices_with_all_self_bills(spark, data_dir, batch):
    src = os.path.join(data_dir, "sf0.01")
    names = sorted(pq.read_table(os.path.join(src, "invoice_files.parquet")).column("file_path").to_pylist())
    chosen = {n for n in names if n.startswith("invoices/")}
    chosen = set(sorted(chosen)[:3])

    def keep(t):
        return pc.or_(pc.equal(t["folder"], "self_bills"), pc.is_in(t["file_path"], value_set=pa.array(sorted(chosen))))

    single = InvoiceAudit(spark, _copy_with_files(src, keep), run_ts=batch.run_ts)
    for name in RESULTS:
        assert _rows(getattr(single, name), chosen) == _rows(getattr(batch, name), chosen), name


def test_repartitioned_documents_give_the_same_results(spark, data_dir, batch):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.01", "invoice_files.parquet"))
    parsed = invoices.parse_documents(files.repartition(5, "file_name"))
    other = InvoiceAudit(spark, batch.tables, run_ts=batch.run_ts, parsed=parsed)
    everything = {r.invoice_file for r in batch.lines.select("invoice_file").distinct().collect()}
    for name in ("capacity_results", "settlement_results", "fee_results", "cash_results"):
        assert _rows(getattr(other, name), everything) == _rows(getattr(batch, name), everything), name



def test_salted_invoice_expansion_equals_the_plain_join(batch):
    from gasaudit.operators.capacity import per_invoice

    plain = per_invoice(batch.scope_top, batch.scoped_invoices)
    salted = per_invoice(batch.scope_top, batch.scoped_invoices, salt_by=("deal_number", "start_date"), rows_per_part=3)
    everything = {r.invoice_file for r in batch.scoped_invoices.select("invoice_file").collect()}
    assert _rows(salted.select(*plain.columns), everything) == _rows(plain, everything)


def test_top_profiles_of_many_invoices_are_spread_over_tasks(spark):
    from gasaudit.operators.capacity import per_invoice

    top = spark.range(0, 1000, 1, 1).selectExpr("date'2024-01-31' AS scope", "id AS deal_number", "date'2024-01-01' AS start_date")
    invoices = spark.range(0, 1000, 1, 1).selectExpr(
        "string(id) AS invoice_file", "date'2024-01-31' AS scope", "date'2024-01-01' AS scan_start", "date'2024-01-01' AS window_start",
        "date'2024-01-01' AS window_end", "array(date'2024-01-01') AS correction_days",
    )
    rows = per_invoice(top, invoices, salt_by=("deal_number", "start_date"), rows_per_part=25_000)
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1_000_000 and max(per_task) < 400_000


def test_route_deals_do_not_depend_on_how_a_location_is_split(batch):
    from gasaudit.operators.capacity import route_deals

    split = route_deals(batch.tariff_summary, batch.scoped_invoices, batch.tables.routes, batch.scope_top, rows_per_part=2)
    everything = {r.invoice_file for r in batch.scoped_invoices.select("invoice_file").collect()}
    assert _rows(split, everything) == _rows(batch.route_deals, everything)


def test_one_daily_pass_over_dispatch_equals_the_hourly_rows(spark, data_dir):
    from gasaudit.operators import cash, fee, settlement
    from gasaudit.sources import own

    run = InvoiceAudit(spark, os.path.join(data_dir, "odd"))
    cfg = run.cfg
    hourly = run.dispatch_scope
    fee_hourly = own.dispatch_scope(run.tables.dispatch, run.fee_months, cfg)
    pairs = {
        "domestic_daily": (cash.domestic_daily(hourly, cfg), run.domestic_daily),
        "border_flows": (cash.border_flows(hourly, cfg), run.border_flows),
        "hub_nominations": (fee.hub_nominations(fee_hourly, cfg), run.hub_nominations),
        "allocation_deltas": (
            settlement.allocation_deltas(own.country_dispatch(run.tables.dispatch, cfg), run.settlement_period, cfg),
            run.allocation_deltas,
        ),
    }
    def rounded(df):
        rows = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()]
        return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))

    for name, (from_hours, from_days) in pairs.items():
        assert rounded(from_days.select(*from_hours.columns)) == rounded(from_hours), name
