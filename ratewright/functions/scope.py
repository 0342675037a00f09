"""Shipment filter predicates for pricing rules. Strings match exactly, and nulls do not match."""

from ratewright import tariff
from ratewright.functions.sql import all_of, is_in, quoted


def is_valid_parcel_id(column: str) -> str:
    """Check that the ID meets the minimum length and is not the placeholder."""
    return all_of(
        f"length({column}) >= {tariff.MIN_ID_LENGTH}",
        f"{column} <> {quoted(tariff.PLACEHOLDER_ID)}",
    )


HAS_PARCEL_ID = is_valid_parcel_id("tracking_id")

OWN_NETWORK = is_in("carrier", tariff.IN_HOUSE_CARRIER)
THIRD_PARTY = is_in("carrier", tariff.THIRD_PARTY_CARRIER)
BILLABLE = all_of(
    HAS_PARCEL_ID, is_in("carrier", tariff.IN_HOUSE_CARRIER, tariff.THIRD_PARTY_CARRIER)
)

MARKETPLACE_SELLER = is_in("seller_type", tariff.MARKETPLACE_SELLER)
UNWAREHOUSED = "(fa_flag = 0)"

# In-house carrier pickup from a marketplace seller, whether or not the parcel ID is valid.
SELLER_PICKUP = all_of(OWN_NETWORK, MARKETPLACE_SELLER)

FORWARD = is_in("shipment_type", tariff.FORWARD)
RETURN_PICKUP = is_in("shipment_type", tariff.RETURN_PICKUP)
OUTBOUND = f"(NOT {is_in('shipment_type', *tariff.INBOUND_TYPES)})"

# Only these three predicates are case-insensitive.
RETURNED_TO_ORIGIN = "(shipment_type RLIKE '(?i)rto')"
ANY_RETURN = "(shipment_type RLIKE '(?i)rto|rvp')"
REPLACED = r"(reverse_type RLIKE r'(?i)\Areplacement\z')"

DELIVERED = is_in("status", "delivered")

NORMAL_SPEED = "(coalesce(priority, 'Normal') = 'Normal')"
NEXT_DAY = "startswith(priority, 'NDD')"
SAME_DAY = "startswith(priority, 'SDD')"

PAY_ON_DELIVERY = is_in("payment_type", "COD")
PAID_BY_CARD = is_in("payment_mode", "POS")
# A payment mode that is not yet known (null) defaults to cash.
PAID_IN_CASH = "(coalesce(payment_mode, 'COD') = 'COD')"
