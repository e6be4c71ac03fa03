"""Jobs whose result plain SQL over the input tables states, checked against DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from gasaudit import jobs
from gasaudit.operators import capacity, dispatch_quality
from gasaudit.sources import invoices, own

CASES = {
    "invoice_file_catalog": (jobs.invoice_file_catalog, invoices.INVOICE_FILE_CATALOG_SQL),
    "dedupe_self_bills": (jobs.dedupe_self_bills, invoices.SELF_BILL_DEDUPE_SQL),
    "resent_invoice_files": (jobs.resent_invoice_files, invoices.RESENT_INVOICE_FILES_SQL),
    "dispatch_daily_rollup": (jobs.dispatch_daily_rollup, own.DISPATCH_DAILY_ROLLUP_SQL),
    "dispatch_quality_report": (jobs.dispatch_quality_report, dispatch_quality.DISPATCH_QUALITY_SQL),
    "spot_prices": (jobs.spot_prices, own.SPOT_PRICES_SQL),
    "shipper_map": (jobs.shipper_map, own.SHIPPER_MAP_SQL),
    "booking_tenor": (jobs.booking_tenor, capacity.BOOKING_TENOR_SQL),
    "deal_metrics": (jobs.deal_metrics, capacity.DEAL_METRICS_SQL),
    "annualised_price": (jobs.annualised_price, capacity.ANNUALISED_PRICE_SQL),
    "resale_locations": (jobs.resale_locations, capacity.RESALE_LOCATIONS_SQL),
}


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, (dt.date, str, bool, int)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


def _rows(df: pd.DataFrame, cols):
    out = [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_dir, table_set, name):
    folder = os.path.join(data_dir, table_set)
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert list(want.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)
