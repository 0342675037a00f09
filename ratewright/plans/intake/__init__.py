"""Jobs that load and validate shipments before billing."""

from ratewright.plans.intake.export_load import shipment_export_load
from ratewright.plans.intake.layout import bucket_sources
from ratewright.plans.intake.profile import approx_source_profile
from ratewright.plans.intake.validation import shipment_validation

__all__ = [
    "approx_source_profile",
    "bucket_sources",
    "shipment_export_load",
    "shipment_validation",
]
