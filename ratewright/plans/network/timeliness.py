"""On-time performance, transit time percentiles and delay attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope, times
from ratewright.functions.sql import all_of, case_when_label, all_not_null, stack_rows
from ratewright.operators.effects import fit_additive_effects
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import derive, summarize
from ratewright.operators.percentiles import compute_exact_percentiles
from ratewright.sources.tables import Source, Tables

# Start and end timestamp columns for each shipment leg.
LEGS = {
    "pickup": ("created_ts", "origin_ts"),
    "facility": ("origin_ts", "dispatch_ts"),
    "transit": ("dispatch_ts", "delivered_ts"),
}
PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def promise_performance(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Compute weekly on-time delivery metrics by courier and service.

    Shipments promised for ``cutoff`` or later are not yet due and are excluded.
    """
    is_due = all_of(
        scope.FORWARD,
        all_not_null("dispatch_ts"),
        f"promise_ts < {times.midnight_literal(cutoff)}",
    )
    due_shipments = derive(
        filter_billable(Tables.open(spark, source).shipment).where(is_due),
        service=case_when_label(
            {"NDD": scope.NEXT_DAY, "SDD": scope.SAME_DAY}, otherwise="OTHER"
        ),
        promise_week=times.week_start("promise_ts"),
        days_late=times.calendar_days_between("promise_ts", "delivered_ts"),
    )
    return summarize(
        due_shipments,
        ["courier_id", "service", "promise_week"],
        promised="count(*)",
        on_time="count_if(days_late <= 0)",
        late="count_if(days_late > 0)",
        undelivered="count_if(days_late IS NULL)",
        on_time_rate="count_if(days_late <= 0) / count(*)",
        mean_days_late="avg(days_late) FILTER (WHERE days_late > 0)",
    )


def transit_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of pickup, origin facility and transit durations in seconds."""
    durations = {
        leg: f"IF({start} <= {end}, {times.elapsed_seconds(start, end)}, NULL)"
        for leg, (start, end) in LEGS.items()
    }
    legs = filter_billable(Tables.open(spark, source).shipment).selectExpr(
        "carrier", "fin_zone", f"{stack_rows(durations)} AS (leg, seconds)"
    )
    percentiles = compute_exact_percentiles(
        legs,
        ["carrier", "fin_zone", "leg"],
        "seconds",
        PERCENTILES,
        times.SECONDS_PER_HOUR,
    )
    return percentiles.withColumnRenamed("size", "shipment_rows")


def delay_attribution(
    spark: SparkSession, source: Source, sweeps: int = 10, damping: int = 10
) -> DataFrame:
    """Estimate booking-to-delivery days per seller and per hub, each controlling for the other.

    This avoids attributing a slow hub's delays to its sellers, or vice versa.
    """
    trips = filter_billable(Tables.open(spark, source).shipment).selectExpr(
        "seller_id AS seller",
        "delivery_hub_id AS hub",
        f"{times.plausible_elapsed_days('created_ts', 'delivered_ts')} AS days",
    )
    valid_trips = trips.where(all_not_null("seller", "hub", "days"))
    effects = fit_additive_effects(
        valid_trips, "seller", "hub", "days", sweeps, damping
    )
    return effects.toDF("kind", "party_id", "shipment_rows", "adjusted_days")
