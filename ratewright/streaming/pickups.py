"""Streaming jobs that track marketplace seller pickups as they reach the origin facility."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright import tariff
from ratewright.functions import money, scope, service, times
from ratewright.functions.sql import all_of, all_not_null
from ratewright.operators.frames import cast_to_double, derive, summarize
from ratewright.operators.ordering import over
from ratewright.operators.volumes import (
    SELLER_DAY_KEY,
    compute_daily_volumes,
    get_dated_pickups,
)
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables
from ratewright.streaming.runner import StreamFolder

TIER_THRESHOLDS = (tariff.MIDDLE_TIER_MIN, tariff.TOP_TIER_MIN)

ALERT_SCHEMA = (
    "seller_id bigint, origin_date date, tier string, reached_ts timestamp_ntz"
)
ARRIVAL_SCHEMA = (
    "seller_id bigint, origin_date date, origin_ts timestamp_ntz, daily_volume int"
)
LOAD_SCHEMA = (
    "seller_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, parcels bigint, "
    f"goods_value {money.TOTAL_TYPE}, filed_on date"
)

# Loads are partitioned by start date, so an arrival can only affect loads from nearby dates.
# The rare loads that last longer than a day share a sentinel date, which every batch reads.
_LONG_LOAD_PARTITION_DATE = times.date_literal(date.max)
PARTITION_DATE = f"IF(last_ts - first_ts > INTERVAL 1 DAY, {_LONG_LOAD_PARTITION_DATE}, DATE(first_ts))"
CANDIDATE_PARTITION_DATES = (
    f"array_append(sequence(day - 2, day + 1), {_LONG_LOAD_PARTITION_DATE})"
)


def stream_seller_daily_volume(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of daily pickup counts and volume tiers per marketplace seller."""
    pickups = get_dated_pickups(Tables.open(spark, source).stream("shipment"))
    daily_volumes = derive(compute_daily_volumes(pickups), tier=service.VOLUME_TIER)
    stream_dir = StreamFolder(spark, output_dir, "seller_daily_volume")
    return stream_dir.keep_current(
        "days", daily_volumes, SELLER_DAY_KEY, dated_by="origin_date"
    )


def stream_tier_alerts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Record when each seller's daily pickup count reaches the middle and top tiers.

    Late data can only move these timestamps earlier, so only the first 300 arrivals per seller and
    day are retained. Spark applies this limit within each task before the shuffle.
    """
    stream_dir = StreamFolder(spark, output_dir, "tier_alerts")
    arrivals_table = stream_dir.table(
        "earliest_arrivals", ARRIVAL_SCHEMA, SELLER_DAY_KEY, dated_by="origin_date"
    )
    alerts_table = stream_dir.table(
        "alerts", ALERT_SCHEMA, [*SELLER_DAY_KEY, "tier"], dated_by="origin_date"
    )

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        existing = arrivals_table.read(
            before=batch_id, among=arrivals.select(*SELLER_DAY_KEY)
        )
        ranked = derive(
            arrivals.union(existing.select(*arrivals.columns)),
            daily_volume=f"row_number() {over(SELLER_DAY_KEY, ['origin_ts'])}",
        )
        earliest = arrivals_table.update(
            batch_id, ranked.where(f"daily_volume <= {tariff.TOP_TIER_MIN}")
        )
        at_threshold = earliest.where(f"daily_volume IN {TIER_THRESHOLDS}")
        alerts_table.update(
            batch_id,
            derive(at_threshold, tier=service.VOLUME_TIER, reached_ts="origin_ts"),
        )

    pickups = get_dated_pickups(Tables.open(spark, source).stream("shipment"))
    stream_dir.run(pickups.select(*SELLER_DAY_KEY, "origin_ts"), process_batch)
    return alerts_table.read()


def stream_pickup_sessions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each marketplace seller's arrivals into van loads, with gaps of at most an hour.

    A late arrival can merge two existing loads. Only the loads affected by a batch are written.
    """
    stream_dir = StreamFolder(spark, output_dir, "pickup_sessions")
    loads_table = stream_dir.table(
        "loads", LOAD_SCHEMA, ["seller_id", "first_ts", "filed_on"], dated_by="filed_on"
    )

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        # Arrivals in one clock hour share a load, so pre-aggregate to at most 24 rows per seller-day.
        hourly = stage(
            _merge_intervals(
                derive(arrivals, hour=times.hour_start("first_ts")), "hour"
            )
        )
        candidates = derive(
            derive(hourly, day="DATE(first_ts)"),
            filed_on=f"explode({CANDIDATE_PARTITION_DATES})",
        )
        existing = loads_table.read(
            before=batch_id, among=candidates.select("seller_id", "filed_on")
        ).drop("filed_on")
        intervals = _with_load_number(
            hourly.unionByName(derive(existing, is_new="false"))
        )
        affected = derive(
            intervals, touched="bool_or(is_new) OVER (PARTITION BY seller_id, load)"
        )
        affected = affected.where("touched")
        merged = _merge_intervals(affected, "load")
        replaced = affected.where("NOT is_new")
        loads_table.update(
            batch_id,
            derive(merged, filed_on=PARTITION_DATE),
            derive(replaced, filed_on=PARTITION_DATE),
        )

    shipments = Tables.open(spark, source).stream("shipment")
    arrivals = shipments.where(
        all_of(scope.SELLER_PICKUP, all_not_null("seller_id", "origin_ts"))
    )
    intervals = arrivals.selectExpr(
        "seller_id",
        "origin_ts AS first_ts",
        "origin_ts AS last_ts",
        "1 AS parcels",
        "shipment_value AS goods_value",
        "true AS is_new",
    )
    stream_dir.run(intervals, process_batch)
    return cast_to_double(loads_table.read().drop("filed_on"), "goods_value")


def _merge_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
    """Merge intervals into one per seller and ``group_col`` value."""
    return summarize(
        intervals,
        ["seller_id", group_col],
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        parcels="sum(parcels)",
        goods_value=money.sum_amount("goods_value"),
        is_new="bool_or(is_new)",
    ).drop(group_col)


def _with_load_number(intervals: DataFrame) -> DataFrame:
    window_prefix = "PARTITION BY seller_id ORDER BY first_ts, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gaps = derive(
        intervals, gap=f"first_ts - max(last_ts) OVER ({window_prefix} 1 PRECEDING)"
    )
    return derive(
        gaps, load=f"count_if(gap > INTERVAL 1 HOUR) OVER ({window_prefix} CURRENT ROW)"
    )
