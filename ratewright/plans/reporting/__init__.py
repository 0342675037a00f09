"""Revenue by zone, period, seller and lane."""

from ratewright.plans.reporting.cube import revenue_cube
from ratewright.plans.reporting.lanes import lane_yield
from ratewright.plans.reporting.periods import (
    daily_revenue_trend,
    revenue_accrual,
    revenue_bridge,
)
from ratewright.plans.reporting.rankings import (
    seller_concentration,
    top_sellers_by_zone,
)

__all__ = [
    "daily_revenue_trend",
    "lane_yield",
    "revenue_accrual",
    "revenue_bridge",
    "revenue_cube",
    "seller_concentration",
    "top_sellers_by_zone",
]
