"""Structured Streaming jobs that incrementally update their result tables."""

from ratewright.streaming.pickups import (
    stream_pickup_sessions,
    stream_seller_daily_volume,
    stream_tier_alerts,
)
from ratewright.streaming.revenue import (
    stream_hub_collections,
    stream_shipment_rating,
    stream_zone_revenue,
)
from ratewright.streaming.tracking import (
    stream_latest_state,
    stream_stalled_parcels,
    stream_status_counts,
)
from ratewright.streaming.weighing import stream_weight_match

__all__ = [
    "stream_hub_collections",
    "stream_latest_state",
    "stream_pickup_sessions",
    "stream_seller_daily_volume",
    "stream_shipment_rating",
    "stream_stalled_parcels",
    "stream_status_counts",
    "stream_tier_alerts",
    "stream_weight_match",
    "stream_zone_revenue",
]
