"""Daily pickup volumes per seller, which determine the pickup rate."""

from pyspark.sql import DataFrame

from ratewright import tariff
from ratewright.functions import scope, times
from ratewright.functions.sql import all_not_null
from ratewright.operators.frames import Transform, derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.sizing import materialize_summary
from ratewright.sources.schemas import STORED_VOLUME

SELLER_DAY_KEY = ["seller_id", "origin_date"]


def with_origin_date(shipments: DataFrame) -> DataFrame:
    return derive(shipments, origin_date=times.to_date("origin_ts"))


def filter_pickups(shipments: DataFrame) -> DataFrame:
    """Return seller pickups, including those with non-billable IDs, as they were still picked up."""
    return with_origin_date(shipments.where(scope.SELLER_PICKUP))


def get_dated_pickups(shipments: DataFrame) -> DataFrame:
    """Return pickups with a non-null seller, origin timestamp and tracking ID."""
    return filter_pickups(
        shipments.where(all_not_null("seller_id", "origin_ts", "tracking_id"))
    )


def compute_daily_volumes(shipments: DataFrame) -> DataFrame:
    """Count pickups per seller and day. A day with only null tracking IDs has a volume of 0."""
    return summarize(
        filter_pickups(shipments), SELLER_DAY_KEY, daily_volume="count(tracking_id)"
    )


def filter_above_lowest_tier(volumes: DataFrame) -> DataFrame:
    """Keep the few seller-days above the lowest tier. The rest are priced like a missing volume."""
    return volumes.where(f"daily_volume >= {tariff.MIDDLE_TIER_MIN}")


def find_busy_days(shipments: DataFrame) -> DataFrame:
    return filter_above_lowest_tier(compute_daily_volumes(get_dated_pickups(shipments)))


def price_step(volume: str) -> str:
    """Return SQL for an index that differs between volumes exactly when pickup rate or tier does."""
    thresholds = (tariff.MIDDLE_TIER_MIN, tariff.TOP_TIER_MIN, tariff.TOP_TIER_MIN + 1)
    return (
        "("
        + " + ".join(f"INT({volume} >= {threshold})" for threshold in thresholds)
        + ")"
    )


def with_daily_volume(shipments: DataFrame, volumes: DataFrame) -> DataFrame:
    return make_daily_volume_transform(shipments, volumes)(shipments)


def make_daily_volume_transform(shipments: DataFrame, volumes: DataFrame) -> Transform:
    """Return a transform that adds ``daily_volume`` to any subset of ``shipments``.

    The join is skipped if the shipments already have a stored volume column.
    """
    if STORED_VOLUME.name in shipments.columns:
        return lambda df: derive(with_origin_date(df), daily_volume=STORED_VOLUME.name)
    lookup = materialize_summary(volumes.select(*SELLER_DAY_KEY, "daily_volume"))
    return lambda df: join_lookup(with_origin_date(df), lookup, SELLER_DAY_KEY)
