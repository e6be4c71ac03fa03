"""Small input tables and invoice documents built inside the tests.

All names, numbers and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "invoice_files": pa.schema(
        [("file_path", pa.string()), ("folder", pa.string()), ("file_name", pa.string()),
         ("modified_at", pa.timestamp("us")), ("content", pa.string())]
    ),
    "dispatch": pa.schema(
        [("country", pa.string()), ("balancing_country", pa.string()), ("gas_day", pa.date32()),
         ("gas_hour", pa.int32()), ("location_id", pa.string()), ("contract_id", pa.string()),
         ("contract_type", pa.string()), ("quantity_unit", pa.string()), ("nomination", pa.float64()),
         ("preliminary_allocation", pa.float64()), ("final_allocation", pa.float64()),
         ("loaded_at", pa.timestamp("us"))]
    ),
    "prices": pa.schema(
        [("publication_date", pa.date32()), ("keys", pa.string()), ("data_package", pa.string()),
         ("publisher_column_name", pa.string()), ("publisher_column_value", pa.float64())]
    ),
    "deals": pa.schema(
        [("deal_number", pa.int64()), ("reference", pa.string()), ("instrument_type_name", pa.string()),
         ("buy_sell_name", pa.string()), ("service_type", pa.string()), ("tran_status", pa.string()),
         ("deal_start_date", pa.date32()), ("deal_end_date", pa.date32())]
    ),
    "profile_volumes": pa.schema(
        [("deal_number", pa.int64()), ("location_id", pa.int64()), ("start_date", pa.date32()),
         ("end_date", pa.date32()), ("settlement_type_id", pa.int32()), ("price", pa.float64()),
         ("calculated_profile_volume_kwh", pa.float64())]
    ),
    "locations": pa.schema([("location_id", pa.int64()), ("location_name", pa.string())]),
    "location_countries": pa.schema([("location_id", pa.int64()), ("country_code", pa.string())]),
    "routes": pa.schema(
        [("direction", pa.string()), ("location", pa.string()), ("book_locations", pa.list_(pa.string())),
         ("route_type", pa.string())]
    ),
    "shipper_mapping": pa.schema(
        [("contract_group_id", pa.string()), ("shipper_code", pa.string()), ("node_id_delivery", pa.string()),
         ("valid_from", pa.date32()), ("valid_to", pa.date32())]
    ),
    "hub_trades": pa.schema(
        [("location", pa.string()), ("counterparty", pa.string()), ("shippercode", pa.string()),
         ("time", pa.timestamp("us")), ("enqueued_time", pa.timestamp("us")), ("unit", pa.string()),
         ("quantity", pa.float64())]
    ),
}


def write_tables(root: str | None = None, **tables: list[dict]) -> str:
    """Write every input table (empty unless given) as ``<name>.parquet`` under a fresh folder."""
    root = root or tempfile.mkdtemp(prefix="run-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(root, f"{name}.parquet"))
    return root


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def days(start: str, n: int) -> list[dt.date]:
    d0 = day(start)
    return [d0 + dt.timedelta(days=i) for i in range(n)]


def quantity(
    gas_day,
    qty=None,
    up=None,
    amount=None,
    qty_unit="kWh",
    up_unit="EUR/kWh",
    direction=None,
    rate=None,
    contract=None,
    start_hour=None,
    end_hour=None,
    formula=True,
) -> str:
    """One BilledQuantity element."""
    parts = [f"<EconomicStartDate>{gas_day}</EconomicStartDate>"]
    if amount is not None:
        parts.append(f"<BilledQuantityAmount>{amount}</BilledQuantityAmount>")
    if formula:
        parts.append(
            "<PriceFormulaInformation>"
            f'<QTY QTY="{"" if qty is None else qty}" QTYUnit="{qty_unit}"/>'
            f'<UP UP="{"" if up is None else up}" UPUnit="{up_unit}"/>'
            "</PriceFormulaInformation>"
        )
    info = []
    for tag, value in (
        ("Direction", direction), ("ServiceRateType", rate), ("ContractReference", contract),
        ("ServiceStartGasHour", start_hour), ("ServiceEndGasHour", end_hour),
    ):
        if value is not None:
            info.append(f"<{tag}>{escape(str(value))}</{tag}>")
    parts.append("<AdditionalInformation>" + "".join(info) + "</AdditionalInformation>")
    return "<BilledQuantity>" + "".join(parts) + "</BilledQuantity>"


def record(sequence, group, line, quantities, detail=None, billing_start=None) -> str:
    """One InvoiceLine record; ``sequence`` None leaves the attribute out."""
    attr = "" if sequence is None else f' InvoiceLineSequence="{sequence}"'
    parts = [f"<InvoiceLineGroup>{escape(group)}</InvoiceLineGroup>", f"<InvoiceLine>{escape(line)}</InvoiceLine>"]
    if detail is not None:
        parts.append(f"<InvoiceLineDetail>{escape(detail)}</InvoiceLineDetail>")
    if billing_start is not None:
        parts.append(f"<BillingStartDate>{billing_start}</BillingStartDate>")
    return f"<InvoiceLine{attr}>" + "".join(parts) + "".join(quantities) + "</InvoiceLine>"


def product(name, records) -> str:
    return (
        f"<CustomerProduct><ProductName>{escape(name)}</ProductName><InvoiceLines>"
        + "".join(records)
        + "</InvoiceLines></CustomerProduct>"
    )


def document(products) -> str:
    return '<?xml version="1.0" encoding="UTF-8"?><Invoice><Products>' + "".join(products) + "</Products></Invoice>"


def invoice_file(name: str, content: str | None, folder: str = "invoices") -> dict:
    return {
        "file_path": f"{folder}/{name}",
        "folder": folder,
        "file_name": name,
        "modified_at": dt.datetime(2024, 6, 1, 12, 0),
        "content": content,
    }


SPOT_SERIES = {"keys": "HUBX,Day", "data_package": "SpotIndexPackage", "publisher_column_name": "Index"}


def spot_rows(gas_days, eur_mwh: float) -> list[dict]:
    """Spot publications (the day before each gas day) at a flat EUR/MWh value."""
    return [
        {**SPOT_SERIES, "publication_date": d - dt.timedelta(days=1), "publisher_column_value": eur_mwh}
        for d in gas_days
    ]


def dispatch_row(gas_day, location, contract="C-1", ctype="Flow", prelim=None, final=None, nomination=None, hour=1):
    return {
        "country": "BE", "balancing_country": "BE", "gas_day": gas_day, "gas_hour": hour,
        "location_id": location, "contract_id": contract, "contract_type": ctype, "quantity_unit": "kWh",
        "nomination": nomination, "preliminary_allocation": prelim, "final_allocation": final,
        "loaded_at": dt.datetime(2024, 6, 1),
    }
