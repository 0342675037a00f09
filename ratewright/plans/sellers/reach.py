"""Seller reach, measured in distinct destination PIN codes."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import times
from ratewright.functions.sql import all_not_null
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import derive, summarize
from ratewright.sources.storage import resolve_output_dir, write_table
from ratewright.sources.tables import Source, Tables

SKETCH_TABLE = "weekly_pin_sketches"

# 2^13 registers: at most 8 KB per seller and week, and a standard error of 1.2%.
SKETCH_BITS = 13
WINDOW_WEEKS = 4


def approx_seller_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct destination PIN codes per seller, weekly and over a rolling four weeks.

    Writes one HyperLogLog sketch per seller and week to ``weekly_pin_sketches``. Longer periods
    are estimated by merging the sketches, without rescanning the shipments.
    """
    shipments = filter_billable(Tables.open(spark, source).shipment)
    bookings = shipments.where(all_not_null("seller_id", "dest_pin", "created_ts"))
    sketches = summarize(
        derive(bookings, week_start=times.week_start("created_ts")),
        ["seller_id", "week_start"],
        shipment_rows="count(*)",
        pins=f"hll_sketch_agg(dest_pin, {SKETCH_BITS})",
    )
    return estimate_reach(
        write_table(sketches, f"{resolve_output_dir(spark, output_dir)}/{SKETCH_TABLE}")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    rolling_window = f"PARTITION BY seller_id ORDER BY week_start RANGE {7 * (WINDOW_WEEKS - 1)} PRECEDING"
    return sketches.selectExpr(
        "seller_id",
        "week_start",
        "shipment_rows",
        "hll_sketch_estimate(pins) AS pins_week",
        f"hll_sketch_estimate(hll_union_agg(pins) OVER ({rolling_window})) AS pins_{WINDOW_WEEKS}_weeks",
    )
