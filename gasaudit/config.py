"""Deployment settings and tolerances of the invoice audit.

Every check reads its names (country, sites, hub, price series) and its
thresholds from one frozen object, so a deployment changes values here
instead of inside the operators.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AuditConfig:
    # Balancing country of the audited network.
    country: str = "BE"
    # End-user sites whose allocations are settled, and domestic exit points for energy in cash.
    end_user_sites: tuple[str, ...] = ("KESTREL PLANT", "ORION TERMINAL")
    domestic_sites: tuple[str, ...] = ("KESTREL PLANT", "ORION TERMINAL")
    # Locations inside the hub that are not border points.
    hub_internal_locations: tuple[str, ...] = ("HUBLINK-E", "HUBLINK-W")
    # Hub location in dispatch and delivery node of the shipper mapping.
    hub_location: str = "HUBX"
    # Location of the hub trade feed.
    trade_location: str = "HUBX Hub (Zone H)"
    # Invoice line group of the hub trading fee.
    fee_category: str = "HUBX Trading"
    # Daily spot index series: keys, column name and data package.
    spot_keys: str = "HUBX,Day"
    spot_column: str = "Index"
    spot_package: str = "SpotIndexPackage"

    # Product keywords of allocation settlement on bills and self-bills.
    bill_keyword: str = "Allocation Settlement"
    self_bill_keyword: str = "Allocation Settl"

    # Capacity: tolerance in percent, price-unit switch and days per year.
    capacity_tolerance_pct: float = 1.0
    price_unit_switch: float = 0.01
    days_per_year: float = 365.0

    # Settlement: allocation dead band, quantity, EUR and price tolerances.
    dead_band_kwh: float = 10.0
    settlement_qty_tolerance_kwh: float = 10.0
    settlement_eur_tolerance: float = 1.0
    settlement_price_tolerance: float = 0.0001

    # Trading fee: daily and monthly tolerance in percent, entry-equals-exit tolerance in MWh.
    fee_tolerance_pct: float = 1.0
    fee_double_charge_mwh: float = 0.01
    # Fee in EUR/MWh, billed on hub entry and again on hub exit.
    fee_rate_eur_mwh: float = 0.00195

    # Energy in cash: share of flows, price match, exposure floor, daily and monthly tolerance.
    cash_factor: float = 0.0008
    cash_price_tolerance: float = 0.000001
    cash_exposure_kwh: float = 0.0001
    cash_daily_tolerance_pct: float = 1.0
    cash_monthly_tolerance_pct: float = 0.1


DEFAULT_CONFIG = AuditConfig()

# Capacity products: name prefixes of border capacity and words of auction products.
CAPACITY_PRODUCT_PREFIXES = (
    "Entry at Interconnection Point (Firm)",
    "Exit at Interconnection Point (Firm)",
    "Entry at Interconnection Point (Interruptible)",
    "Exit at Interconnection Point (Interruptible)",
)
AUCTION_PRODUCT_WORDS = ("Auction", "Premium")

# The six capacity line groups that the capacity check compares.
CAPACITY_GROUPS = (
    "Entry at Interconnection Point - Firm",
    "Exit at Interconnection Point - Firm",
    "Entry at Interconnection Point - Interruptible",
    "Exit at Interconnection Point - Interruptible",
    "Auction Premium on Entry at Interconnection Point - Firm",
    "Auction Premium on Exit at Interconnection Point - Firm",
)

# Energy-in-cash invoice categories and the own flow each one is charged on.
CASH_CATEGORIES = (
    ("Entry at Interconnection Point", "entry_ic_kwh"),
    ("Exit at Interconnection Point", "exit_ic_kwh"),
    ("Exit at Domestic Point", "domestic_kwh"),
)

# Deal book values of border capacity deals.
CAPACITY_INSTRUMENTS = ("COMM-CAP-ENTRY", "COMM-CAP-EXIT")
CAPACITY_SERVICE_TYPES = ("Firm", "Interruptible")
VALIDATED = "Validated"

# Settlement flags, in the order of precedence (first match wins).
SETTLEMENT_FLAGS = (
    "Dispatch sale, no self-bill entry",
    "Self-bill entry, no dispatch sale",
    "Dispatch purchase, no bill entry",
    "Bill entry, no dispatch purchase",
    "Price mismatch (self-bill)",
    "Price mismatch (bill)",
    "Qty mismatch",
    "EUR mismatch",
)
