"""Audits for billing errors and the data quality issues that cause them."""

from ratewright.plans.audits.accounts import cod_reconciliation, revenue_audit_sample
from ratewright.plans.audits.geography import unmapped_pins, zone_label_audit
from ratewright.plans.audits.leakage import (
    late_delivery_cost,
    misspelt_code_cost,
    unbilled_legs,
)
from ratewright.plans.audits.lookups import lookup_key_audit
from ratewright.plans.audits.overbilling import (
    double_bookings,
    first_mile_conflicts,
    repeat_billing,
)
from ratewright.plans.audits.weights import (
    approx_weight_quantiles,
    seller_weight_gaps,
    weight_rule_leakage,
)

__all__ = [
    "approx_weight_quantiles",
    "cod_reconciliation",
    "double_bookings",
    "first_mile_conflicts",
    "late_delivery_cost",
    "lookup_key_audit",
    "misspelt_code_cost",
    "repeat_billing",
    "revenue_audit_sample",
    "seller_weight_gaps",
    "unbilled_legs",
    "unmapped_pins",
    "weight_rule_leakage",
    "zone_label_audit",
]
