"""Individual pricing steps that explain how a shipment's charges are calculated."""

from ratewright.plans.pricing.attributes import (
    air_flag,
    billable_weight,
    estimated_weight,
    geo_roles,
    rate_match,
    reporting_keys,
    seller_daily_volume,
    service_zone,
    shipment_scope,
    sla_days,
)
from ratewright.plans.pricing.charges import (
    collection_charges,
    combined_charges,
    first_mile_charges,
    forward_charges,
    priority_charges,
    return_charges,
    risk_handover_charges,
)

__all__ = [
    "air_flag",
    "billable_weight",
    "collection_charges",
    "combined_charges",
    "estimated_weight",
    "first_mile_charges",
    "forward_charges",
    "geo_roles",
    "priority_charges",
    "rate_match",
    "reporting_keys",
    "return_charges",
    "risk_handover_charges",
    "seller_daily_volume",
    "service_zone",
    "shipment_scope",
    "sla_days",
]
