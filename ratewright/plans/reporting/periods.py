"""Freight revenue over time: daily trend, month-over-month bridge and accruals."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money, scope, times
from ratewright.functions.sql import all_not_null
from ratewright.operators.frames import cast_to_double, derive, summarize
from ratewright.operators.rating import get_counted_lines
from ratewright.sources.tables import Source, Tables


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Sum freight by zone and dispatch date, with rolling 7-day, month-to-date and week-ago values.

    Windows use calendar days, so a day without shipments adds nothing and does not extend them.
    """
    lines = get_counted_lines(
        Tables.open(spark, source).where(all_not_null("dispatch_ts"))
    )
    daily_totals = summarize(
        derive(lines, dispatch_date=times.to_date("dispatch_ts")),
        ["zone_code", "dispatch_date"],
        freight=money.sum_weighted_by_copies(charges.FREIGHT),
    )
    zone_window = "PARTITION BY zone_code ORDER BY dispatch_date"
    month_window = (
        "PARTITION BY zone_code, trunc(dispatch_date, 'month') ORDER BY dispatch_date"
    )
    trend_exprs = {
        "freight_7d": f"sum(freight) OVER ({zone_window} RANGE 6 PRECEDING)",
        "month_to_date": f"sum(freight) OVER ({month_window})",
        "week_ago": f"sum(freight) OVER ({zone_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)",
    }
    return cast_to_double(derive(daily_totals, **trend_exprs), "freight", *trend_exprs)


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each zone's freight change between dispatch months into price, volume and mix.

    ``volume_effect`` values the change in parcel count at the previous month's average price,
    ``price_effect`` comes from the change in average price within each weight bucket, and
    ``mix_effect`` is the residual.
    """
    lines = get_counted_lines(
        Tables.open(spark, source).where(all_not_null("dispatch_ts"))
    )
    bucket_totals = summarize(
        derive(
            lines.where(all_not_null("zone_code")),
            dispatch_month=times.month_key("dispatch_ts"),
        ),
        ["zone_code", "dispatch_month", "bucket_min_g"],
        parcels="count(DISTINCT tracking_id)",
        freight=money.sum_weighted_by_copies(charges.FREIGHT),
    )
    avg_price = money.safe_divide("freight", "parcels")
    monthly_totals = summarize(
        derive(
            bucket_totals,
            previous_price=_previous_month_value(avg_price, "zone_code, bucket_min_g"),
        ),
        ["zone_code", "dispatch_month"],
        parcels="sum(parcels)",
        freight="DOUBLE(sum(freight))",
        price_effect=f"coalesce(sum(({avg_price} - previous_price) * parcels), 0)",
    )
    with_previous = derive(
        monthly_totals,
        previous_parcels=_previous_month_value("parcels", "zone_code"),
        previous_freight=_previous_month_value("freight", "zone_code"),
    )
    volume_effect = "(parcels - previous_parcels) * previous_freight / previous_parcels"
    return with_previous.where(all_not_null("previous_parcels")).selectExpr(
        "zone_code",
        "dispatch_month",
        "previous_freight",
        "freight",
        f"{volume_effect} AS volume_effect",
        "price_effect",
        f"freight - previous_freight - {volume_effect} - price_effect AS mix_effect",
    )


def _previous_month_value(expr: str, partition_by: str) -> str:
    """Build a window expression for ``expr`` in the previous calendar month; null if missing."""
    month_index = "dispatch_month DIV 100 * 12 + dispatch_month % 100"
    frame = "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        f"max({expr}) OVER (PARTITION BY {partition_by} ORDER BY {month_index} {frame})"
    )


def revenue_accrual(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate freight evenly over each shipment's days in transit, by booked and earned month.

    Shipments with the same start date and duration are pre-aggregated, then exploded by month. A
    placeholder date decades ahead therefore adds hundreds of rows once, not thousands per parcel.
    """
    lines = get_counted_lines(Tables.open(spark, source).where(scope.OWN_NETWORK))
    transit_totals = summarize(
        derive(lines, freight=charges.FREIGHT).where("freight <> 0"),
        ["service_zone", "start_date", "sla"],
        freight=money.sum_weighted_by_copies("freight"),
    )
    max_month_offset = (
        f"{times.month_index('start_date + sla')} - {times.month_index('start_date')}"
    )
    transit_months = derive(
        transit_totals.selectExpr(
            "*", f"explode(sequence(0, {max_month_offset})) AS months_on"
        ),
        month_start="add_months(trunc(start_date, 'month'), months_on)",
    )
    accrual_periods = derive(
        transit_months,
        booked_month=times.month_key("start_date"),
        earned_month=times.month_key("month_start"),
        earned_from="greatest(start_date, month_start)",
        earned_to="least(start_date + sla, last_day(month_start))",
    )
    return summarize(
        accrual_periods,
        ["service_zone", "booked_month", "earned_month"],
        amount="sum(DOUBLE(freight) * (datediff(earned_to, earned_from) + 1) / (sla + 1))",
    )
