"""Detect billing anomalies by comparing each parcel with its peer groups."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money, scope, service, weights
from ratewright.functions.charges import Charge
from ratewright.functions.sql import (
    all_of,
    any_of,
    clamp,
    case_when_label,
    all_not_null,
    quoted,
)
from ratewright.operators.frames import derive, summarize, make_summarize_transform
from ratewright.operators.joins import join_lookup
from ratewright.operators.places import normalize_location_names, with_source_and_dest
from ratewright.operators.rating import get_counted_lines
from ratewright.operators.volumes import find_busy_days
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables

# Components are scored separately: carriage and returns depend on weight and distance, while fees
# depend mostly on shipment value.
BILL_COMPONENTS = {
    "carriage": charges.CARRIAGE,
    "returns": charges.RETURNS,
    "fees": charges.FEES,
}
CHARGES_BY_COMPONENT = {
    "carriage": charges.CARRIAGE_CHARGES,
    "returns": charges.RETURN_CHARGES,
    "fees": charges.FEE_CHARGES,
}

# Bitmask of the charges due for a parcel, which identifies its type of service.
SERVICE_BITS = " + ".join(
    f"IF({charge.due}, {2**bit}, 0)"
    for bit, charge in enumerate(charges.BILLED_CHARGES.values())
)
ZONE_NUMBER = (
    f"array_position(array({', '.join(map(quoted, service.ZONES))}), service_zone)"
)

# Peer groups whose effects are removed in order. Each maps to a clipping limit (natural log scale)
# on one parcel's contribution, so that billing errors do not skew the group's baseline.
PEER_GROUPS = {
    "service_bits": 10,
    "is_own, zone_number": 2,
    f"is_own, {weights.BUCKET_MIN_G}": 2.5,
    "service_bits, floor(log2(shipment_value))": 2,
    "is_own, source_city, dest_city": 0.3,
    "is_own, seller_id": 0.3,
}

# Shrinkage term added to each group's size, so that a small group's mean cannot absorb an outlier.
DAMPING = 1

# Floor on the typical deviation (natural log scale), for groups with near-identical bills.
MIN_USUAL_DEVIATION = 0.15


def billing_anomalies(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Score each parcel's bill against its peers by service, zone, weight, value, lane and seller.

    Expected amounts are estimated from other bills rather than the rate card, so both mistyped
    rates and duplicate lookup matches are detected. ``score`` is the deviation of the ``suspect``
    component as a multiple of the typical deviation for the service. Every component that is due
    is scored, even if billed at 0. If a component is too low because a charge has no price,
    ``explained_by`` gives the reason. Rule-based checks already catch those cases, so
    ``is_anomaly`` is true only for high scores with no such reason.
    """
    bills = stage(_compute_parcel_bills(Tables.open(spark, source)))
    bills = derive(
        bills, **_build_component_exprs("deviation", "log1p(greatest({part}, 0))")
    )
    for group_keys, clip_limit in PEER_GROUPS.items():
        bills = _with_peer_mean(
            bills, group_keys, clamp("{part}_deviation", -clip_limit, clip_limit)
        )
        bills = derive(
            bills,
            **_build_component_exprs("deviation", "{part}_deviation - {part}_mean"),
        )
    bills = _with_peer_mean(bills, "service_bits", "abs({part}_deviation)")

    expected = "greatest((greatest({part}, 0) + 1) / exp({part}_deviation) - 1, 0)"
    typical_deviation = f"greatest({{part}}_mean, {MIN_USUAL_DEVIATION})"
    score = "IF({part}_is_due, abs({part}_deviation), 0) / " + typical_deviation
    scored = derive(
        bills,
        **_build_component_exprs("expected", expected),
        **_build_component_exprs("score", score),
        **_build_component_exprs(
            "gap", "IF({part}_deviation < 0 OR {part} = 0, {part}_gap, NULL)"
        ),
    )
    findings = (
        f"struct({component}_score >= {threshold} AND {component}_gap IS NULL AS is_anomaly, "
        f"{component}_score AS score, '{component}' AS suspect, {component}_gap AS explained_by)"
        for component in BILL_COMPONENTS
    )
    scored = derive(scored, worst=f"greatest({', '.join(findings)})")
    return scored.selectExpr(
        "tracking_id",
        "seller_id",
        "source_city",
        "dest_city",
        "billable_weight_g",
        "shipment_value",
        *(f"{component} AS billed_{component}" for component in BILL_COMPONENTS),
        *(
            f"{component}_expected AS expected_{component}"
            for component in BILL_COMPONENTS
        ),
        *(
            f"worst.{name} AS {name}"
            for name in ("suspect", "score", "explained_by", "is_anomaly")
        ),
    )


def _build_component_exprs(suffix: str, template: str) -> dict[str, str]:
    return {
        f"{component}_{suffix}": template.format(part=component)
        for component in BILL_COMPONENTS
    }


def _compute_parcel_bills(tables: Tables) -> DataFrame:
    """Aggregate charges to one row per parcel, taking the maximum of conflicting attributes."""
    attributes = (
        "seller_id",
        "source_pin_key",
        "dest_pin_key",
        "billable_weight_g",
        "shipment_value",
    )
    aggregate_by_parcel = make_summarize_transform(
        ["tracking_id"],
        service_bits=f"max({SERVICE_BITS})",
        zone_number=f"max({ZONE_NUMBER})",
        is_own=f"bool_or({scope.OWN_NETWORK})",
        **{attribute: f"max({attribute})" for attribute in attributes},
        **{
            component: money.parcel_sum(amount)
            for component, amount in BILL_COMPONENTS.items()
        },
        **{
            f"{component}_is_due": _is_due(*component_charges)
            for component, component_charges in CHARGES_BY_COMPONENT.items()
        },
        **{
            f"{component}_gap": _missing_price_reason(*component_charges)
            for component, component_charges in CHARGES_BY_COMPONENT.items()
        },
    )
    parcels = get_counted_lines(
        tables, find_busy_days(tables.shipment), aggregate_by_parcel
    )
    return with_source_and_dest(
        parcels, normalize_location_names(tables.geo), key="pin_key"
    )


def _any_line_matches(condition: str) -> str:
    return f"any(({condition}) IS TRUE)"


def _is_due(*component_charges: Charge) -> str:
    return any_of(*(_any_line_matches(charge.due) for charge in component_charges))


def _missing_price_reason(*component_charges: Charge) -> str:
    """Build an aggregate expression for why a due charge has no price on any line, else null."""

    def is_unmatched(charge: Charge, *conditions: str) -> str:
        has_match = _any_line_matches(all_of(charge.due, charge.gate, *conditions))
        return all_of(_is_due(charge), f"NOT {has_match}")

    is_unpriced = any_of(
        *(
            is_unmatched(charge, all_not_null(charge.applicable_price))
            for charge in component_charges
        )
    )
    reasons = {
        "no_sla": "count(sla) = 0",
        "no_line": "count(zone_code) = 0",
        "no_band": any_of(*map(is_unmatched, component_charges)),
    }
    return f"IF({is_unpriced}, {case_when_label(reasons, 'null_price')}, NULL)"


def _with_peer_mean(bills: DataFrame, group_keys: str, value_expr: str) -> DataFrame:
    """Add each component's damped mean of ``value_expr`` over peers billed for that component."""
    is_billed = "{part} > 0"
    mean_exprs = _build_component_exprs(
        "mean",
        f"sum(IF({is_billed}, {value_expr}, 0)) / (count_if({is_billed}) + {DAMPING})",
    )
    keyed = derive(bills.drop(*mean_exprs), peers=f"struct({group_keys})")
    return join_lookup(
        keyed, stage(summarize(keyed, ["peers"], **mean_exprs)), ["peers"]
    )
