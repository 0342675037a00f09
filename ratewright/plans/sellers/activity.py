"""Seller activity: volume tier streaks and cohort retention."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import service, times
from ratewright.functions.sql import all_not_null
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.ordering import over
from ratewright.operators.sizing import materialize_summary
from ratewright.operators.volumes import compute_daily_volumes, get_dated_pickups
from ratewright.sources.tables import Source, Tables


def first_mile_tier_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find each seller's consecutive days in the same pickup volume tier, for volume contracts."""
    pickups = get_dated_pickups(Tables.open(spark, source).shipment)
    daily_tiers = derive(compute_daily_volumes(pickups), tier=service.VOLUME_TIER)
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    tier_window = over(["seller_id", "tier"], ["origin_date"])
    streaks = summarize(
        derive(daily_tiers, spell=f"origin_date - row_number() {tier_window}"),
        ["seller_id", "tier", "spell"],
        first_date="min(origin_date)",
        last_date="max(origin_date)",
        spell_days="INT(count(*))",
        parcels="sum(daily_volume)",
    )
    return streaks.select(
        "seller_id", "first_date", "last_date", "tier", "spell_days", "parcels"
    )


def seller_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention and parcel volume for seller cohorts, by week of first booking."""
    shipments = filter_billable(Tables.open(spark, source).shipment)
    bookings = shipments.where(all_not_null("seller_id", "created_ts"))
    cohorts = summarize(
        bookings, ["seller_id"], cohort_week=times.week_start("min(created_ts)")
    )
    cohort_bookings = join_lookup(
        bookings, materialize_summary(cohorts), ["seller_id"], "inner"
    )
    weekly_activity = summarize(
        derive(
            cohort_bookings,
            weeks_since=f"INT({times.calendar_days_between('cohort_week', 'created_ts')} DIV 7)",
        ),
        ["cohort_week", "weeks_since"],
        active_sellers="count(DISTINCT seller_id)",
        parcels="count(DISTINCT tracking_id)",
    )
    # Every seller in a cohort is active in its first week, so the maximum is the cohort size.
    weekly_activity = derive(
        weekly_activity,
        cohort_sellers="max(active_sellers) OVER (PARTITION BY cohort_week)",
    )
    return weekly_activity.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_sellers",
        "active_sellers",
        "parcels",
        "active_sellers / cohort_sellers AS retention",
    )
