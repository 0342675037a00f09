"""Find the parcels that need repricing after a set of changes.

These are the changed parcels themselves, plus all parcels of any seller-day whose pickup volume
crosses a pricing threshold as a result of the changes.
"""

from pyspark.sql import DataFrame

from ratewright.operators.changes import states_to_shipments
from ratewright.operators.enrichment import PARCEL_KEY, filter_billable
from ratewright.operators.frames import summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.volumes import (
    SELLER_DAY_KEY,
    get_dated_pickups,
    price_step,
    with_origin_date,
)


def filter_by_parcels(df: DataFrame, parcels: DataFrame) -> DataFrame:
    return join_lookup(df, parcels.select(*PARCEL_KEY), PARCEL_KEY, "semi")


def get_changed_volumes(
    shipments: DataFrame, volumes: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return seller-days whose volume changed, with ``volume_before`` and new ``daily_volume``."""
    added = get_dated_pickups(states_to_shipments(latest_changes)).selectExpr(
        *SELLER_DAY_KEY, "1 AS step"
    )
    removed = get_dated_pickups(
        filter_by_parcels(shipments, latest_changes)
    ).selectExpr(*SELLER_DAY_KEY, "-1")
    deltas = summarize(added.union(removed), SELLER_DAY_KEY, move="sum(step)").where(
        "move <> 0"
    )
    return deltas.join(volumes, SELLER_DAY_KEY, "left").selectExpr(
        *SELLER_DAY_KEY,
        "coalesce(daily_volume, 0) AS volume_before",
        "coalesce(daily_volume, 0) + move AS daily_volume",
    )


def filter_threshold_crossings(changed_volumes: DataFrame) -> DataFrame:
    return changed_volumes.where(
        f"{price_step('volume_before')} <> {price_step('daily_volume')}"
    )


def find_affected_parcels(
    shipments: DataFrame, latest_changes: DataFrame, changed_volumes: DataFrame
) -> DataFrame:
    """Return the parcels to reprice, each with an ``in_change_log`` flag.

    ``changed_volumes`` is the output of ``get_changed_volumes``.
    """
    crossings = filter_threshold_crossings(changed_volumes)
    volume_affected = join_lookup(
        with_origin_date(filter_billable(shipments)), crossings, SELLER_DAY_KEY, "semi"
    )
    affected = latest_changes.selectExpr("tracking_id", "true AS changed").union(
        volume_affected.selectExpr("tracking_id", "false")
    )
    return summarize(affected, PARCEL_KEY, in_change_log="bool_or(changed)")
