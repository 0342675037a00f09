"""Forecast pickup volumes for each marketplace seller."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from ratewright.functions import times
from ratewright.operators.frames import derive, summarize
from ratewright.operators.sizing import materialize_summary
from ratewright.operators.volumes import compute_daily_volumes, get_dated_pickups
from ratewright.sources.tables import Source, Tables

# Lookback windows for identifying active sellers and estimating day-of-week seasonality.
ACTIVE_WEEKS = 4
PATTERN_WEEKS = 8


def seller_volume_forecast(
    spark: SparkSession, source: Source, as_of: date = date(2024, 2, 15), days: int = 14
) -> DataFrame:
    """Return forecast and actual daily pickups per active seller for the ``days`` after ``as_of``.

    A seller's weekly baseline is the median of its last three weeks, which is robust to a one-off
    sale or bulk order. It is distributed across weekdays using the pooled pattern of all sellers.
    """
    volumes = compute_daily_volumes(
        get_dated_pickups(Tables.open(spark, source).shipment)
    )
    volumes_by_offset = derive(
        volumes, day=f"datediff(origin_date, {times.date_literal(as_of)})"
    )
    volumes_by_offset = materialize_summary(
        volumes_by_offset.where(f"day > {-7 * PATTERN_WEEKS} AND day <= {days:d}")
    )
    history = derive(volumes_by_offset.where("day <= 0"), weeks_ago="-day DIV 7")

    weekly_totals = ", ".join(
        f"sum(IF(weeks_ago = {lag}, daily_volume, 0))" for lag in range(3)
    )
    baselines = summarize(
        history.where(f"weeks_ago < {ACTIVE_WEEKS}"),
        ["seller_id"],
        weekly=f"sort_array(array({weekly_totals}))[1]",
    )
    forecast_days = derive(
        baselines.withColumn("shares", _compute_weekday_shares(history)),
        day=f"explode(sequence(1, {days:d}))",
    )
    return forecast_days.join(
        volumes_by_offset.where("day > 0"), ["seller_id", "day"], "left"
    ).selectExpr(
        "seller_id",
        f"{times.date_literal(as_of)} + day AS forecast_date",
        "coalesce(daily_volume, 0) AS actual",
        "weekly * shares[day % 7] AS forecast",
    )


def _compute_weekday_shares(history: DataFrame) -> Column:
    """Return an array of each weekday's share of weekly volume, indexed by ``day`` modulo 7."""
    daily_totals = summarize(history, ["day"], volume="sum(daily_volume)")
    weekday_medians = ", ".join(
        f"coalesce(median(volume) FILTER (WHERE pmod(day, 7) = {weekday}), 0)"
        for weekday in range(7)
    )
    shares = "transform(usual, volume -> try_divide(volume, reduce(usual, 0D, (a, b) -> a + b)))"
    return (
        summarize(daily_totals, [], usual=f"array({weekday_medians})")
        .selectExpr(shares)
        .scalar()
    )
