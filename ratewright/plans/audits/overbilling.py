"""Overbilling audits: parcels billed twice, or at a different price than the one reported."""

from pyspark.sql import DataFrame, SparkSession

from ratewright import tariff
from ratewright.functions import charges, money, scope, times
from ratewright.functions.sql import all_of, case_when_label, all_not_null
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import derive, summarize, make_summarize_transform
from ratewright.operators.ordering import (
    apply_window_by_group,
    make_neighbour_transform,
)
from ratewright.operators.rating import (
    IS_FIRST_LINE,
    get_counted_lines,
    get_numbered_lines,
)
from ratewright.operators.sizing import materialize_summary
from ratewright.operators.volumes import (
    SELLER_DAY_KEY,
    find_busy_days,
    with_daily_volume,
)
from ratewright.sources.schemas import PARCEL
from ratewright.sources.tables import Source, Tables

ONE_TIME_CHARGES = charges.sum_priced_charges(
    charges.CASH_COLLECTION,
    charges.CARD_COLLECTION,
    charges.RETURN_PICKUP,
    charges.RISK,
    charges.HANDOVER,
)

_IS_CHARGED = f"({scope.MARKETPLACE_SELLER} IS TRUE)"
_IS_LABELLED = f"({scope.UNWAREHOUSED} IS TRUE)"
PICKUP_CONFLICT = case_when_label(
    {
        "charged_unlabelled": f"{_IS_CHARGED} AND NOT {_IS_LABELLED}",
        "labelled_uncharged": f"{_IS_LABELLED} AND NOT {_IS_CHARGED}",
        "exactly_300": all_of(_IS_CHARGED, f"daily_volume = {tariff.TOP_TIER_MIN}"),
    }
)


def repeat_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Find parcels whose one-time charges are billed more than once, with the ``excess`` amount.

    The three row counts show the cause: duplicate shipments, duplicate lookup rows or multiple
    matching rate bands.
    """
    tables = Tables.open(spark, source)
    aggregate_per_parcel = make_summarize_transform(
        ["tracking_id"],
        enriched_rows=f"sum(copies) FILTER (WHERE {IS_FIRST_LINE})",
        rated_rows="sum(copies)",
        billed=money.sum_weighted_by_copies(ONE_TIME_CHARGES),
        billed_once=f"max({ONE_TIME_CHARGES})",
    )
    parcels = get_numbered_lines(tables, per_parcel=aggregate_per_parcel)
    shipment_counts = summarize(
        filter_billable(tables.shipment), ["tracking_id"], shipment_rows="count(*)"
    )
    overbilled = parcels.where("billed > billed_once").join(
        shipment_counts, "tracking_id"
    )
    return overbilled.selectExpr(
        "tracking_id",
        "shipment_rows",
        "enriched_rows",
        "rated_rows",
        "DOUBLE(billed) AS billed",
        "DOUBLE(billed_once) AS billed_once",
        "DOUBLE(billed - billed_once) AS excess",
    )


def double_bookings(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Find likely duplicate bookings.

    A booking is reported if it was created at most ``within_seconds`` after one with the same
    seller, destination pin and value but a different tracking id.
    """
    order_key = ["seller_id", "dest_pin", "shipment_value"]
    booking_cols = ["created_ts", "tracking_id"]
    shipments = filter_billable(Tables.open(spark, source).shipment).where(
        all_not_null(*order_key, "created_ts")
    )
    with_previous = apply_window_by_group(
        shipments.select(*order_key, *booking_cols),
        order_key,
        booking_cols,
        untie=lambda df: summarize(
            df, [*order_key, "tracking_id"], created_ts="min(created_ts)"
        ),
        step=make_neighbour_transform("previous", booking_cols, -1),
    )
    duplicates = with_previous.where(
        f"created_ts - previous.created_ts <= INTERVAL {within_seconds:d} SECOND"
    )
    return duplicates.selectExpr(
        *order_key,
        "tracking_id",
        "previous.tracking_id AS previous_id",
        f"{times.elapsed_seconds('previous.created_ts', 'created_ts')} AS gap_seconds",
    )


def first_mile_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find seller days where the pickup tier in the fact table differs from the tier charged.

    The charge depends on the seller type and the reported tier on ``fa_flag``, and the two can
    disagree. Also, at exactly 300 parcels the top tier is reported but the lowest tier is charged.
    """
    tables = Tables.open(spark, source)
    in_house = (
        filter_billable(tables.shipment)
        .where(scope.OWN_NETWORK)
        .selectExpr(*PARCEL.names)
    )
    checked = derive(
        with_daily_volume(in_house, find_busy_days(tables.shipment)),
        conflict=PICKUP_CONFLICT,
    )
    lines = get_counted_lines(
        tables.using(
            shipment=materialize_summary(checked.where(all_not_null("conflict")))
        )
    )
    return summarize(
        lines.where(charges.HAS_FIRST_MILE),
        [*SELLER_DAY_KEY, "conflict"],
        parcels="count(DISTINCT tracking_id)",
        first_mile_revenue=f"DOUBLE({money.sum_weighted_by_copies(charges.FIRST_MILE.amount)})",
    )
