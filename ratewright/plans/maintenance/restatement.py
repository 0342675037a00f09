"""Restate previously billed revenue based on the change log."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money
from ratewright.functions.sql import case_when_label
from ratewright.operators import impact
from ratewright.operators.changes import apply_changes, get_latest_changes
from ratewright.operators.frames import cast_to_double, derive, summarize
from ratewright.operators.rating import get_counted_lines
from ratewright.operators.sizing import materialize_summary
from ratewright.operators.volumes import (
    SELLER_DAY_KEY,
    filter_above_lowest_tier,
    compute_daily_volumes,
    with_daily_volume,
)
from ratewright.sources.schemas import PARCEL
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables

AMOUNTS = {"freight": charges.FREIGHT, "first_mile": charges.FIRST_MILE.amount}

CHANGE_TYPE = case_when_label(
    {
        "added": "freight_before IS NULL",
        "removed": "freight_after IS NULL",
        "changed": "freight_before <> freight_after OR first_mile_before <> first_mile_after",
    }
)


def revenue_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Return parcels whose freight or pickup charge changes, for credit and debit notes.

    ``in_change_log`` is false for parcels affected only by a change in their seller's daily
    volume. Only potentially affected parcels are priced, with their before and after states
    handled in a single pass.
    """
    tables = Tables.open(spark, source)
    shipments = tables.shipment.selectExpr(*PARCEL.names)
    latest_changes = stage(get_latest_changes(tables.shipment_change))
    volumes = materialize_summary(compute_daily_volumes(shipments))
    changed_volumes = stage(
        impact.get_changed_volumes(shipments, volumes, latest_changes)
    )
    new_volumes = volumes.join(changed_volumes, SELLER_DAY_KEY, "anti").unionByName(
        changed_volumes.drop("volume_before")
    )
    affected = stage(
        impact.find_affected_parcels(shipments, latest_changes, changed_volumes)
    )

    before = materialize_summary(impact.filter_by_parcels(shipments, affected))
    before_and_after = _build_comparison_side("before", before, volumes).unionByName(
        _build_comparison_side(
            "after", apply_changes(before, latest_changes), new_volumes
        )
    )
    lines = derive(
        get_counted_lines(tables.using(shipment=materialize_summary(before_and_after))),
        **{
            name: money.multiply_by_copies(f"coalesce({sql}, 0)")
            for name, sql in AMOUNTS.items()
        },
    )
    sum_exprs = {
        f"{amount}_{side}": f"sum({amount}) FILTER (WHERE side = '{side}')"
        for amount in AMOUNTS
        for side in ("before", "after")
    }
    parcels = derive(summarize(lines, ["tracking_id"], **sum_exprs), kind=CHANGE_TYPE)
    restated = parcels.where("kind IS NOT NULL").join(affected, "tracking_id")
    return cast_to_double(restated, *sum_exprs).select(
        "tracking_id", "kind", *sum_exprs, "in_change_log"
    )


def _build_comparison_side(
    side: str, shipments: DataFrame, volumes: DataFrame
) -> DataFrame:
    return derive(
        with_daily_volume(shipments, filter_above_lowest_tier(volumes)),
        side=f"'{side}'",
    )
