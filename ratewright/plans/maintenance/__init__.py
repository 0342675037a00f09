"""Jobs that update shipments and revenue from the change log and late-arriving lookups."""

from ratewright.plans.maintenance.history import status_history
from ratewright.plans.maintenance.lookups import lookup_refresh
from ratewright.plans.maintenance.merge import shipment_merge
from ratewright.plans.maintenance.refresh import revenue_incremental_refresh
from ratewright.plans.maintenance.restatement import revenue_restatement

__all__ = [
    "lookup_refresh",
    "revenue_incremental_refresh",
    "revenue_restatement",
    "shipment_merge",
    "status_history",
]
