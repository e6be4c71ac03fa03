"""Spark-native audit of gas-transmission invoices.

Reads invoice and self-bill XML in bulk, recomputes capacity, allocation
settlement, hub trading fee and energy-in-cash charges from the shipper's
own records, and reports differences and verdicts per invoice.
"""

from gasaudit.config import DEFAULT_CONFIG, AuditConfig
from gasaudit.plans.audit import InvoiceAudit

__all__ = ["AuditConfig", "DEFAULT_CONFIG", "InvoiceAudit"]
