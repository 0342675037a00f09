"""Billing jobs: the revenue fact table, control totals, ledger, statements and settlements."""

from ratewright.plans.billing.close import billing_close
from ratewright.plans.billing.controls import revenue_control_totals
from ratewright.plans.billing.ledger import revenue_ledger, seller_statements
from ratewright.plans.billing.revenue import (
    fact_write,
    revenue_month_backfill,
    shipment_revenue,
)
from ratewright.plans.billing.settlement import seller_settlement

__all__ = [
    "billing_close",
    "fact_write",
    "revenue_control_totals",
    "revenue_ledger",
    "revenue_month_backfill",
    "seller_settlement",
    "seller_statements",
    "shipment_revenue",
]
