"""Daily backlog of in-transit parcels per delivery hub."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import money, times
from ratewright.functions.sql import all_not_null, stack_rows
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import derive, summarize
from ratewright.operators.ordering import over
from ratewright.sources.tables import Source, Tables

# Number of days after dispatch at which an open parcel counts as aged.
AGED_FROM_DAYS = 8

# Each event maps to (day, open count delta, aged count delta). A closing event never precedes the
# event it reverses, so the two cancel out for a parcel that closes before it opens or ages.
EVENTS = {
    "period starts": "0, 0, 0",
    "opens": "dispatch_day, 1, 0",
    "closes": "greatest(end_day, dispatch_day), -1, 0",
    "ages": f"dispatch_day + {AGED_FROM_DAYS}, 0, 1",
    "closes aged": f"greatest(end_day, dispatch_day + {AGED_FROM_DAYS}), 0, -1",
}


def hub_backlog(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Count parcels dispatched but not yet delivered or marked for return, per hub and day.

    To avoid exploding each parcel into one row per day, parcels contribute only count deltas. A
    running sum per hub over the period then gives the daily totals.
    """
    start_date = times.date_literal(first_day)
    num_days = (last_day - first_day).days + 1
    shipments = filter_billable(Tables.open(spark, source).shipment)
    dispatched = derive(
        shipments.where(all_not_null("delivery_hub_id", "dispatch_ts")),
        dispatch_day=times.calendar_days_between(start_date, "dispatch_ts"),
        end_day=times.calendar_days_between(
            start_date, "coalesce(delivered_ts, rto_created_ts)"
        ),
    )
    intervals = summarize(
        dispatched.fillna({"end_day": num_days}),
        ["delivery_hub_id", "dispatch_day", "end_day"],
        parcels="count(*)",
        goods=money.sum_amount("shipment_value"),
    )
    events = intervals.selectExpr(
        "*", f"{stack_rows(EVENTS)} AS (event, day, open_step, aged_step)"
    )
    daily_deltas = summarize(
        derive(events, day="greatest(day, 0)").where(f"day < {num_days}"),
        ["delivery_hub_id", "day"],
        open_parcels="sum(open_step * parcels)",
        aged_parcels="sum(aged_step * parcels)",
        open_value=money.sum_amount("CAST(open_step AS TINYINT) * goods"),
    )
    hub_window = over(["delivery_hub_id"], ["day"])
    running_totals = derive(
        daily_deltas,
        open_parcels=f"sum(open_parcels) {hub_window}",
        aged_parcels=f"sum(aged_parcels) {hub_window}",
        open_value=f"DOUBLE(sum(open_value) {hub_window})",
        days_at_level=f"sequence(day, lead(day, 1, {num_days}) {hub_window} - 1)",
    )
    return derive(running_totals, day="explode(days_at_level)").selectExpr(
        "delivery_hub_id",
        f"{start_date} + day AS backlog_date",
        "open_parcels",
        "aged_parcels",
        "open_value",
    )
