"""Charge expressions for a single shipment and rate line.

A shipment joins to every rate line for its zone, month and weight bucket, one per SLA band. A
charge's ``gate`` predicate therefore determines how many times it is applied:

* ``IN_SLA_BAND``: only on lines whose band contains the shipment's delivery days;
* ``SLA_BAND_REACHED``: on every line whose band starts at or below the delivery days;
* no ``gate``: on every line, and once for a shipment with no matching line.

A charge that does not apply is 0. A charge that applies but has no rate or base amount is null, so
unpriced shipments can be detected instead of appearing to be free.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from ratewright import tariff
from ratewright.functions import scope
from ratewright.functions.service import VOLUME_TIER
from ratewright.functions.sql import ALWAYS, all_of, any_of, case_when, is_in, quoted

IN_SLA_BAND = "(sla BETWEEN sla_min AND sla_max)"
SLA_BAND_REACHED = f"(sla BETWEEN sla_min AND {tariff.OPEN_BAND_DAYS})"


@dataclass(frozen=True)
class Charge:
    """A rule that bills ``price`` to shipments matching ``due``, per rate line matching ``gate``.

    ``special`` maps override prices to the conditions under which they replace ``price``.
    """

    price: str
    due: str
    gate: str = ALWAYS
    special: Mapping[str, str] = field(default_factory=dict)

    @property
    def applicable_price(self) -> str:
        return case_when(self.special, self.price)

    @property
    def amount(self) -> str:
        return f"IF({all_of(self.gate, self.due)}, {self.applicable_price}, 0)"


def _in_own_network(*conditions: str) -> str:
    return all_of(scope.OWN_NETWORK, *conditions)


_NOT_PICKUP_ONLY = f"NOT {is_in('status', *tariff.PICKUP_ONLY_STATUSES)}"
_RECEIVED_IN_NETWORK = _in_own_network(
    scope.OUTBOUND, f"status <> {quoted(tariff.NOT_RECEIVED)}"
)
HAS_OUTBOUND_LEG = _in_own_network(scope.OUTBOUND, _NOT_PICKUP_ONLY)

# Outbound leg at normal priority, whether the parcel was delivered or returned.
FORWARD = Charge(
    "forward_rate", due=all_of(scope.NORMAL_SPEED, HAS_OUTBOUND_LEG), gate=IN_SLA_BAND
)

# The forward charge restricted to the forward shipment type.
DELIVERY = replace(FORWARD, due=all_of(scope.FORWARD, FORWARD.due))

# Next-day or same-day outbound leg. Replaces the forward rate.
PRIORITY = Charge(
    "ndd_charge",
    special={"sdd_charge": scope.SAME_DAY, "ndd_charge_air": "air_flag = 1"},
    due=_in_own_network(any_of(scope.NEXT_DAY, scope.SAME_DAY)),
    gate=IN_SLA_BAND,
)

# Incremental revenue of the priority charge over the forward rate.
PRIORITY_PREMIUM = Charge(
    f"{PRIORITY.applicable_price} - forward_rate", PRIORITY.due, IN_SLA_BAND
)

# Return leg of an undelivered parcel.
RETURN_TO_ORIGIN = Charge(
    "rto_rate", due=_in_own_network(scope.RETURNED_TO_ORIGIN), gate=SLA_BAND_REACHED
)

# Return pickup from the customer, and the discount applied when the goods are replaced.
RETURN_PICKUP = Charge("rvp_rate", due=_in_own_network(scope.RETURN_PICKUP))
REPLACEMENT_DISCOUNT = Charge(
    str(tariff.REPLACEMENT_DISCOUNT), due=all_of(RETURN_PICKUP.due, scope.REPLACED)
)

# Processing fee for all return types. Marketplace sellers pay a higher fee.
RETURN_PROCESSING = Charge(
    str(tariff.OTHER_RETURN_FEE),
    special={str(tariff.MARKETPLACE_RETURN_FEE): scope.MARKETPLACE_SELLER},
    due=_in_own_network(scope.ANY_RETURN),
    gate=SLA_BAND_REACHED,
)

_COLLECTED_ON_DELIVERY = _in_own_network(scope.PAY_ON_DELIVERY, scope.FORWARD)

# Cash-on-delivery fee. A null shipment value is charged the high-value fee.
CASH_COLLECTION = Charge(
    "cod_gte_20k",
    special={"cod_lt_20k": f"shipment_value < {tariff.HIGH_VALUE_CASH_MIN}"},
    due=all_of(_COLLECTED_ON_DELIVERY, scope.PAID_IN_CASH, _NOT_PICKUP_ONLY),
)

CARD_COLLECTION = Charge(
    f"shipment_value * {tariff.CARD_COLLECTION_FEE_RATE}",
    due=all_of(_COLLECTED_ON_DELIVERY, scope.PAID_BY_CARD),
)

# Pickup from a marketplace seller. A daily volume of exactly 300 parcels gets no volume discount.
FIRST_MILE = Charge(
    "first_mile_rate_70",
    special={
        "first_mile_rate_70_300": (
            f"daily_volume BETWEEN {tariff.MIDDLE_TIER_MIN} AND {tariff.TOP_TIER_MIN - 1}"
        ),
        "first_mile_rate_300": f"daily_volume > {tariff.TOP_TIER_MIN}",
    },
    due=all_of(scope.MARKETPLACE_SELLER, _RECEIVED_IN_NETWORK),
    gate=SLA_BAND_REACHED,
)

# The reported tier depends on ``fa_flag``, whereas the charge depends on the seller type.
HAS_FIRST_MILE = all_of(SLA_BAND_REACHED, _RECEIVED_IN_NETWORK)
FIRST_MILE_TIER = case_when(
    {VOLUME_TIER: all_of(scope.UNWAREHOUSED, HAS_FIRST_MILE)},
    otherwise=quoted(tariff.NO_TIER),
)

# Insurance surcharge on the shipment value.
RISK = Charge(
    f"shipment_value * {tariff.RISK_FEE_RATE}",
    due=_in_own_network(is_in("seller_type", *tariff.INSURED_SELLERS)),
)

# Handover to a third-party carrier. This is the only charge for such parcels.
HANDOVER = Charge(str(tariff.HANDOVER_FEE), due=scope.THIRD_PARTY)

# Outbound and return freight at any priority, and value-added services. Both propagate nulls.
FREIGHT = f"({FORWARD.amount} + {RETURN_TO_ORIGIN.amount} + {PRIORITY.amount})"
VALUE_ADDED = f"({PRIORITY.amount} + {CASH_COLLECTION.amount})"

# Charges billed to the seller, keyed by their names in the revenue fact table and the ledger.
BILLED_CHARGES = {
    "forward_revenue": FORWARD,
    "rto_revenue": RETURN_TO_ORIGIN,
    "rvp_revenue": RETURN_PICKUP,
    "cod_revenue": CASH_COLLECTION,
    "pos_revenue": CARD_COLLECTION,
    "priority_shipment_revenue": PRIORITY,
    "first_mile_revenue": FIRST_MILE,
    "handover_revenue_3pl": HANDOVER,
    "risk_surcharge": RISK,
    "return_processing_charges": RETURN_PROCESSING,
}
DISCOUNT_NAME = "replacement_discount"

# All amounts in the revenue fact table. Entries after the discount overlap the billed charges.
AMOUNTS = {
    **{name: charge.amount for name, charge in BILLED_CHARGES.items()},
    DISCOUNT_NAME: REPLACEMENT_DISCOUNT.amount,
    "delivery_revenue": DELIVERY.amount,
    "priority_shipment_incremental_revenue": PRIORITY_PREMIUM.amount,
    "vas_revenue": VALUE_ADDED,
    "forward_rto_priority_revenue": FREIGHT,
}


def sum_priced_charges(*charges: Charge) -> str:
    """Sum the charges for one rate line, treating unpriced (null) charges as 0."""
    return "(" + " + ".join(f"coalesce({charge.amount}, 0)" for charge in charges) + ")"


# Per-line subtotals of the seller's bill: outbound carriage, returns and other fees.
CARRIAGE_CHARGES = (FORWARD, PRIORITY, HANDOVER)
RETURN_CHARGES = (RETURN_TO_ORIGIN, RETURN_PICKUP)
FEE_CHARGES = (FIRST_MILE, RETURN_PROCESSING, CASH_COLLECTION, CARD_COLLECTION, RISK)
CARRIAGE = sum_priced_charges(*CARRIAGE_CHARGES)
RETURNS = sum_priced_charges(*RETURN_CHARGES)
FEES = f"({sum_priced_charges(*FEE_CHARGES)} - {REPLACEMENT_DISCOUNT.amount})"
TOTAL_BILL = f"({CARRIAGE} + {RETURNS} + {FEES})"
