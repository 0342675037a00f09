"""Revenue leakage from tariff gaps, misspelt codes and late deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright import tariff
from ratewright.functions import charges, money, scope, times
from ratewright.functions.sql import all_of, any_of, case_when_label, is_in, quoted
from ratewright.operators.enrichment import PARCEL_KEY
from ratewright.operators.frames import (
    Transform,
    derive,
    summarize,
    make_summarize_transform,
)
from ratewright.operators.joins import join_dimension
from ratewright.operators.rating import (
    RATE_CELL_KEY,
    prepare_rate_lookup,
    get_counted_lines,
)
from ratewright.operators.sizing import materialize_summary
from ratewright.operators.volumes import find_busy_days
from ratewright.sources.schemas import PARCEL
from ratewright.sources.tables import Source, Tables

# Canonical spellings of the codes that a shipment's charges depend on.
CANONICAL_CODES = {
    "carrier": (tariff.IN_HOUSE_CARRIER, tariff.THIRD_PARTY_CARRIER),
    "seller_type": tariff.INSURED_SELLERS,
    "shipment_type": (tariff.FORWARD, *tariff.INBOUND_TYPES),
    "reverse_type": ("replacement",),
    "status": (*tariff.PICKUP_ONLY_STATUSES, tariff.NOT_RECEIVED),
    "priority": ("Normal", "NDD", "NDD_PLUS", "SDD", "SDD_EVENING"),
    "payment_type": ("COD",),
    "payment_mode": ("COD", "POS"),
    "fin_zone": ("INTRACITY", "INTRAZONE", "Missing"),
    "zone_flag": ("ROI",),
}

# Rate columns that can apply to an outbound leg.
LEG_RATES = ("forward_rate", "ndd_charge", "ndd_charge_air", "sdd_charge")
_HAS_PRIORITY = any_of(scope.NEXT_DAY, scope.SAME_DAY)
_DUE_RATE = f"IF({_HAS_PRIORITY}, {charges.PRIORITY.applicable_price}, forward_rate)"

# Aggregate over a leg's rate lines: the reason it is unbilled, or null if it has a price.
UNBILLED_CAUSE = case_when_label(
    {
        "economy": is_in("priority", tariff.ECONOMY),
        "unknown_priority": f"NOT {any_of(scope.NORMAL_SPEED, _HAS_PRIORITY)}",
        "no_sla": "sla IS NULL",
        "no_line": "count(zone_code) = 0",
        "no_band": f"count_if({charges.IN_SLA_BAND}) = 0",
        "null_rate": f"count({_DUE_RATE}) FILTER (WHERE {charges.IN_SLA_BAND}) = 0",
    }
)


def unbilled_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize in-house outbound legs that have no price, by zone and cause.

    Each parcel counts as one leg, regardless of duplicate records, readings or routings. The leg is
    unbilled if none of those rows has a price, and is then represented by the heaviest row. It is
    valued at the rate card average of the applicable rate for its zone and weight bucket;
    ``valued_legs`` counts the legs for which that rate exists in at least one month. A priority
    without a rate of its own is valued as normal priority.
    """
    tables = Tables.open(spark, source).where(charges.HAS_OUTBOUND_LEG)
    zone_bucket_key = ["service_zone", "bucket_min_g"]
    avg_exprs = {rate: f"avg(DOUBLE({rate}))" for rate in LEG_RATES}
    avg_rates = summarize(
        prepare_rate_lookup(tables.rate_card), zone_bucket_key, **avg_exprs
    )

    def find_unbilled(lines: DataFrame) -> DataFrame:
        variant_key = ["tracking_id", *RATE_CELL_KEY, "sla", "priority", "air_flag"]
        variants = join_dimension(
            summarize(lines, variant_key, cause=UNBILLED_CAUSE),
            avg_rates,
            zone_bucket_key,
        )
        heaviest = (
            f"max(struct(bucket_min_g, service_zone, cause, {_DUE_RATE} AS usual_rate))"
        )
        parcels = summarize(
            variants, PARCEL_KEY, leg=heaviest, is_billed="any(cause IS NULL)"
        )
        return parcels.where("NOT is_billed").select("leg.*")

    return summarize(
        get_counted_lines(tables, per_parcel=find_unbilled),
        ["service_zone", "cause"],
        legs="count(*)",
        valued_legs="count(usual_rate)",
        estimated_revenue="coalesce(sum(usual_rate), 0)",
    )


def misspelt_code_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare billed and corrected amounts for parcels with case or whitespace errors in a code.

    Pricing matches codes exactly, so these parcels silently miss charges or a discount, or are
    assigned to the wrong zone. ``misspelt`` lists the affected columns. ``lost`` is the total
    underbilled and ``gained`` the total overbilled. Daily seller volumes use the uncorrected data.
    """
    tables = Tables.open(spark, source)
    corrections = {
        column: _normalize_code(column, codes)
        for column, codes in CANONICAL_CODES.items()
    }
    corrections["reverse_type"] = (
        f"IF({scope.REPLACED}, reverse_type, {corrections['reverse_type']})"
    )
    mismatch_exprs = (
        f"IF({corrected} <> {column}, '{column}', NULL)"
        for column, corrected in corrections.items()
    )
    shipments = derive(
        tables.shipment, misspelt=f"concat_ws(',', {', '.join(mismatch_exprs)})"
    )
    affected = materialize_summary(
        shipments.where("misspelt <> ''").selectExpr(*PARCEL.names, "misspelt")
    )
    parcels = get_counted_lines(
        tables.using(shipment=_with_corrected_copies(affected, **corrections)),
        find_busy_days(tables.shipment),
        _sum_original_and_corrected(["misspelt"], charges.TOTAL_BILL),
    )
    return _compare_amounts(parcels, ["misspelt"], parcels="count(*)")


def _normalize_code(column: str, codes: Sequence[str]) -> str:
    map_entries = ", ".join(f"{quoted(code.upper())}, {quoted(code)}" for code in codes)
    return (
        f"coalesce(try_element_at(map({map_entries}), upper(trim({column}))), {column})"
    )


def late_delivery_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return freight lost per hub and month when late parcels fall into slower SLA bands and zones.

    Each parcel is priced with both its actual and its promised delivery date. ``lost`` totals the
    decreases caused by the delay and ``gained`` the increases. Parcels that only appear late
    because of a placeholder date are counted in ``stand_in_parcels`` and excluded from all amounts.
    """
    is_late = f"{times.calendar_days_between('promise_ts', 'delivered_ts')} > 0"
    tables = Tables.open(spark, source).where(all_of(scope.OWN_NETWORK, is_late))
    late_shipments = derive(
        tables.shipment,
        promise_month=times.month_key("promise_ts"),
        has_stand_in=any_of(*map(times.is_stand_in, ("promise_ts", "delivered_ts"))),
    )
    group_cols = ["delivery_hub_id", "promise_month"]
    freight = f"IF(has_stand_in, 0, {charges.FREIGHT})"
    parcels = get_counted_lines(
        tables.using(
            shipment=_with_corrected_copies(late_shipments, delivered_ts="promise_ts")
        ),
        per_parcel=_sum_original_and_corrected([*group_cols, "has_stand_in"], freight),
    )
    count_exprs = {
        "parcels": "count_if(NOT has_stand_in)",
        "stand_in_parcels": "count_if(has_stand_in)",
    }
    return _compare_amounts(parcels, group_cols, **count_exprs)


def _with_corrected_copies(shipments: DataFrame, **mended: str) -> DataFrame:
    """Emit an original and a corrected row per shipment so that both are priced in one pass."""
    exploded = derive(shipments, is_mended="explode(array(false, true))")
    return derive(
        exploded,
        **{name: f"IF(is_mended, {sql}, {name})" for name, sql in mended.items()},
    )


def _sum_original_and_corrected(group_cols: Sequence[str], amount: str) -> Transform:
    return make_summarize_transform(
        [*PARCEL_KEY, *group_cols],
        as_is=money.sum_weighted_by_copies(f"IF(is_mended, NULL, {amount})"),
        mended=money.sum_weighted_by_copies(f"IF(is_mended, {amount}, NULL)"),
    )


def _compare_amounts(
    parcel_amounts: DataFrame, group_cols: Sequence[str], **count_exprs: str
) -> DataFrame:
    amounts = {
        "billed": "as_is",
        "attainable": "mended",
        "lost": "greatest(mended - as_is, 0)",
        "gained": "greatest(as_is - mended, 0)",
    }
    total_exprs = {
        name: f"DOUBLE({money.sum_amount(amount)})" for name, amount in amounts.items()
    }
    return summarize(parcel_amounts, group_cols, **count_exprs, **total_exprs)
