"""Classify shipments into the tariff's SLA buckets, zones, value bands and volume tiers."""

from ratewright import tariff
from ratewright.functions.sql import ALWAYS, all_of, case_when_label, is_in

# Dispatch time, falling back to the latest earlier milestone for undispatched parcels.
START_TS = "coalesce(dispatch_ts, received_ts, created_ts)"

# Delivery time, falling back to the promised time for undelivered parcels.
END_TS = "coalesce(delivered_ts, promise_ts)"

# The ``sla`` column: calendar days in transit, or a fixed default if the end precedes the start.
DELIVERY_DAYS = f"IF(end_date < start_date, {tariff.OUT_OF_ORDER_DAYS}, datediff(end_date, start_date))"

# Month used for the rate lookup. Rate cards are not keyed by year.
RATE_MONTH = "month(start_date)"

# Shipments with null delivery days are classified as slow.
FAST = f"(sla <= {tariff.FAST_DELIVERY_MAX_DAYS})"
SLA_BUCKET = case_when_label({tariff.FAST_LABEL: FAST}, tariff.SLOW_LABEL)

# Location attributes used by the zone rules. Computed once per PIN code rather than per shipment.
LOCATION_ATTRIBUTES = {
    "metro": f"IF({is_in('city', *tariff.METRO_CITIES)}, city, NULL)",
    "is_remote": is_in("state", *tariff.REMOTE_STATES),
    "is_speed_priced": is_in("zone", *tariff.SPEED_PRICED_REGIONS),
}

_IS_INTER_METRO = "source_metro <> dest_metro"
_PRICED_BY_SPEED = all_of("dest_is_speed_priced", is_in("zone_flag", "ROI"))

# Pricing zones in order of precedence: short-distance labels first, then geographic rules.
ZONES = {
    "LOCAL": is_in("fin_zone", "INTRACITY"),
    "ZONAL": is_in("fin_zone", "Missing", "INTRAZONE"),
    "METRO_EXPRESS": all_of(FAST, _IS_INTER_METRO),
    "METRO_NONEXPRESS": _IS_INTER_METRO,
    "JK_NE": "dest_is_remote",
    "ROI_EXPRESS": all_of(FAST, _PRICED_BY_SPEED),
    "ROI_STANDARD": _PRICED_BY_SPEED,
    "ROI_BLENDED": ALWAYS,
}
SERVICE_ZONE = case_when_label(ZONES)

# Highest band whose threshold the shipment value exceeds; nulls default to the lowest band.
VALUE_BAND = case_when_label(
    {band: f"shipment_value > {threshold}" for threshold, band in tariff.VALUE_BANDS},
    otherwise=tariff.LOWEST_VALUE_BAND,
)

# Pickup tier based on the seller's daily volume; nulls default to the lowest tier.
VOLUME_TIER = case_when_label(
    {
        tariff.TOP_TIER: f"daily_volume >= {tariff.TOP_TIER_MIN}",
        tariff.MIDDLE_TIER: f"daily_volume >= {tariff.MIDDLE_TIER_MIN}",
    },
    otherwise=tariff.LOW_TIER,
)
