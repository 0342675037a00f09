"""Codes, thresholds and fixed fees of the courier's tariff. Prices are in the rate card."""

from decimal import Decimal

# Carrier codes for the in-house network and third-party couriers.
IN_HOUSE_CARRIER = "FSD"
THIRD_PARTY_CARRIER = "3PL"

# A tracking ID is invalid if it is shorter than the minimum length or equals the placeholder.
MIN_ID_LENGTH = 6
PLACEHOLDER_ID = "not_assigned"

# The seller type whose parcels are picked up from the seller, and the types whose goods are insured.
MARKETPLACE_SELLER = "Non-FA"
INSURED_SELLERS = ("Non-FA", "FA", "WSR")

# Shipment types: standard delivery, return pickup, and types with no outbound leg.
FORWARD = "forward"
RETURN_PICKUP = "rvp"
INBOUND_TYPES = ("rvp", "merchant_return")

# Statuses for parcels that have only been picked up or that never reached the courier.
PICKUP_ONLY_STATUSES = ("pickup_leg_complete", "pickup_leg_completed")
NOT_RECEIVED = "not_received"

# The priority level below normal. It has no rate in the rate card.
ECONOMY = "Economy"

# Weights in grams: defaults for unweighed parcels, the oversized parcel rule and the bucket size.
MARKETPLACE_ID_PREFIX = "FMP"
MARKETPLACE_DEFAULT_G = 850
OTHER_DEFAULT_G = 1400
OVERSIZED_THRESHOLD_G = 15000
OVERSIZED_BILLED_G = 10000
WEIGHT_BUCKET_G = 500

# Delivery days: the inclusive limit for fast delivery, the fallback for out-of-order timestamps,
# and the sentinel upper bound of an open-ended band.
FAST_DELIVERY_MAX_DAYS = 3
OUT_OF_ORDER_DAYS = 3
OPEN_BAND_DAYS = 20000
FAST_LABEL = "<= 3 Days"
SLOW_LABEL = "> 3 Days"

# Metro zones apply to shipments between these cities.
METRO_CITIES = (
    "CHENNAI",
    "MUMBAI",
    "NEW DELHI",
    "KOLKATA",
    "BANGALORE",
    "HYDERABAD",
    "AHMEDABAD",
    "PUNE",
)

# Destination states that form the remote zone JK_NE.
REMOTE_STATES = (
    "SIKKIM",
    "ASSAM",
    "MANIPUR",
    "MEGHALAYA",
    "MIZORAM",
    "ARUNACHAL PRADESH",
    "NAGALAND",
    "TRIPURA",
    "JAMMU AND KASHMIR",
)

# Regions in which rest-of-country parcels are priced by delivery speed.
SPEED_PRICED_REGIONS = ("SOUTH", "WEST")

# Shipment value bands for reporting, as (exclusive lower bound, label).
VALUE_BANDS = (
    (20000, "ASP>20K"),
    (15000, "ASP_15K_to_20K"),
    (10000, "ASP_10K_to_15K"),
    (5000, "ASP_5K_to_10K"),
)
LOWEST_VALUE_BAND = "ASP<5K"

# Pickup volume tiers, and the minimum parcels per day for the middle and top tiers.
LOW_TIER = "LTE_70"
MIDDLE_TIER = "BW_70_300"
TOP_TIER = "GTE_300"
NO_TIER = "NOT_APPLICABLE"
MIDDLE_TIER_MIN = 71
TOP_TIER_MIN = 300

# Minimum shipment value for the higher cash collection fee.
HIGH_VALUE_CASH_MIN = 20000

# Fee rates as a fraction of shipment value, and flat fees.
RISK_FEE_RATE = Decimal("0.001")
CARD_COLLECTION_FEE_RATE = Decimal("0.012")
MARKETPLACE_RETURN_FEE = 10
OTHER_RETURN_FEE = 5
REPLACEMENT_DISCOUNT = 10
HANDOVER_FEE = 10
