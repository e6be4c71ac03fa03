"""Input tables of the audit, read as Parquet from one folder.

Each table is read lazily with its declared columns only, so Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.sources.folder import load_invoice_folder

# Columns the audit reads from each input table.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "invoice_files": ("file_path", "folder", "file_name", "modified_at", "content"),
    "dispatch": (
        "country", "balancing_country", "gas_day", "gas_hour", "location_id", "contract_id",
        "contract_type", "quantity_unit", "nomination", "preliminary_allocation",
        "final_allocation", "loaded_at",
    ),
    "prices": ("publication_date", "keys", "data_package", "publisher_column_name", "publisher_column_value"),
    "deals": (
        "deal_number", "reference", "instrument_type_name", "buy_sell_name", "service_type",
        "tran_status", "deal_start_date", "deal_end_date",
    ),
    "profile_volumes": (
        "deal_number", "location_id", "start_date", "end_date", "settlement_type_id", "price",
        "calculated_profile_volume_kwh",
    ),
    "locations": ("location_id", "location_name"),
    "location_countries": ("location_id", "country_code"),
    "routes": ("direction", "location", "book_locations", "route_type"),
    "shipper_mapping": ("contract_group_id", "shipper_code", "node_id_delivery", "valid_from", "valid_to"),
    "hub_trades": ("location", "counterparty", "shippercode", "time", "enqueued_time", "unit", "quantity"),
}

# Columns that tell when a row arrived; the other tables are current versions without a history.
ARRIVAL = {"invoice_files": "modified_at", "dispatch": "loaded_at", "hub_trades": "enqueued_time"}


class Tables:
    """The audit's input tables under ``root``, one ``<name>.parquet`` each.

    With ``invoice_folder``, the documents come from the XML files below that folder instead of a table.
    ``before`` leaves out the files, flows and trades that arrived later, ``since`` those that arrived earlier;
    a row without an arrival time counts as a late one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        invoice_folder: str | None = None,
        before: dt.datetime | None = None,
        since: dt.datetime | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.invoice_folder = invoice_folder
        self.before = before
        self.since = since

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self.arrived(name, df.select(*TABLE_COLUMNS[name]))

    def arrived(self, name: str, df: DataFrame) -> DataFrame:
        """The rows whose arrival lies in the span that these tables cover."""
        if name not in ARRIVAL:
            return df
        time = F.col(ARRIVAL[name])
        if self.before:
            df = df.filter(time < F.lit(self.before.isoformat(" ")).cast("timestamp_ntz"))
        if self.since:
            df = df.filter((time >= F.lit(self.since.isoformat(" ")).cast("timestamp_ntz")) | time.isNull())
        return df

    @cached_property
    def invoice_files(self) -> DataFrame:
        if self.invoice_folder:
            return self.arrived("invoice_files", load_invoice_folder(self.spark, self.invoice_folder))
        return self.read("invoice_files")

    @cached_property
    def dispatch(self) -> DataFrame:
        return self.read("dispatch")

    @cached_property
    def prices(self) -> DataFrame:
        return self.read("prices")

    @cached_property
    def deals(self) -> DataFrame:
        return self.read("deals")

    @cached_property
    def profile_volumes(self) -> DataFrame:
        return self.read("profile_volumes")

    @cached_property
    def locations(self) -> DataFrame:
        return self.read("locations")

    @cached_property
    def location_countries(self) -> DataFrame:
        return self.read("location_countries")

    @cached_property
    def routes(self) -> DataFrame:
        return self.read("routes")

    @cached_property
    def shipper_mapping(self) -> DataFrame:
        return self.read("shipper_mapping")

    @cached_property
    def hub_trades(self) -> DataFrame:
        return self.read("hub_trades")
