"""Delivery network analytics: timeliness, backlogs, returns and routes."""

from ratewright.plans.network.backlog import hub_backlog
from ratewright.plans.network.consolidation import order_consolidation
from ratewright.plans.network.returns import return_chains, rto_hotspots
from ratewright.plans.network.routes import approx_heavy_lanes, fastest_city_routes
from ratewright.plans.network.timeliness import (
    delay_attribution,
    promise_performance,
    transit_percentiles,
)

__all__ = [
    "approx_heavy_lanes",
    "delay_attribution",
    "fastest_city_routes",
    "hub_backlog",
    "order_consolidation",
    "promise_performance",
    "return_chains",
    "rto_hotspots",
    "transit_percentiles",
]
