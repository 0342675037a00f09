"""Audits that compare billed and declared weights with scanner readings."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope, weights
from ratewright.functions.sql import all_of, case_when_label, all_not_null
from ratewright.operators.enrichment import (
    PARCEL_KEY,
    filter_billable,
    get_weighed_shipments,
)
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.percentiles import compute_exact_percentiles
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables

WEIGHT_RULE = case_when_label(
    {"default": weights.UNWEIGHED, "capped": weights.OVERSIZED}
)

# A declared weight below this percentage of the measured weight counts as understated.
MIN_DECLARED_PERCENT = 80
MIN_PARCELS_TO_FLAG = 10

PERCENTILES = {"p50_g": 50, "p90_g": 90, "p99_g": 99}
GRAMS_PER_BIN = 10_000


def weight_rule_leakage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each seller's unbilled weight due to the default and capped weight rules.

    An oversized parcel is assumed to weigh its estimate, and an unweighed parcel the lower median
    of the seller's regular parcel estimates. The median is computed from a per-gram histogram,
    which has at most 15,000 rows per seller.
    """
    tables = Tables.open(spark, source).where(all_not_null("seller_id"))
    shipments = derive(
        get_weighed_shipments(tables, count_copies=True), weight_rule=WEIGHT_RULE
    )
    shipments = shipments.where("weight_rule IS NOT NULL OR estimated_weight_g > 0")
    histogram = summarize(
        derive(
            shipments, ordinary_g="IF(weight_rule IS NULL, estimated_weight_g, NULL)"
        ),
        ["seller_id", "weight_rule", "ordinary_g"],
        affected_rows="sum(copies)",
        billed_g="sum(billable_weight_g * copies)",
        estimated_g="sum(estimated_weight_g * copies)",
    )
    regular_row_count = "sum(IF(weight_rule IS NULL, affected_rows, 0))"
    histogram = derive(
        histogram,
        reached=f"{regular_row_count} OVER (PARTITION BY seller_id ORDER BY ordinary_g)",
        ordinary=f"{regular_row_count} OVER (PARTITION BY seller_id)",
    )
    median_g = "min(IF(2 * reached >= ordinary, ordinary_g, NULL)) OVER (PARTITION BY seller_id)"
    likely_g = f"IF(weight_rule = 'capped', estimated_g, affected_rows * {median_g})"
    return (
        derive(histogram, likely_g=likely_g)
        .where(all_not_null("weight_rule"))
        .selectExpr(
            "seller_id",
            "weight_rule",
            "affected_rows",
            "billed_g",
            "likely_g",
            "likely_g - billed_g AS unbilled_g",
        )
    )


def seller_weight_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare declared and latest measured dead weights, and flag sellers who mostly understate."""
    tables = Tables.open(spark, source)
    latest_readings = summarize(
        tables.weight_estimate.where(all_of(scope.HAS_PARCEL_ID, "dead_weight_g > 0")),
        PARCEL_KEY,
        reading_g="max(struct(measured_ts, dead_weight_g)).dead_weight_g",
    )
    declared = filter_billable(tables.shipment).where(
        "seller_id IS NOT NULL AND sender_weight_g > 0"
    )
    seller_totals = summarize(
        join_lookup(declared, latest_readings, PARCEL_KEY, "inner"),
        ["seller_id"],
        compared="count(*)",
        understated=f"count_if(100L * sender_weight_g < {MIN_DECLARED_PERCENT}L * reading_g)",
        declared_g="sum(sender_weight_g)",
        measured_g="sum(reading_g)",
    )
    flag_condition = f"compared >= {MIN_PARCELS_TO_FLAG} AND 2 * understated > compared"
    return derive(seller_totals, flagged=flag_condition)


def approx_weight_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's median, 90th and 99th percentile of measured weight.

    Using a per-gram histogram avoids join fan-out between duplicate shipments and readings.
    """
    weighed = get_weighed_shipments(Tables.open(spark, source), count_copies=True)
    histogram = summarize(
        weighed.where("estimated_weight_g > 0"),
        ["seller_id", "estimated_weight_g"],
        readings="sum(copies)",
    )
    seller_percentiles = compute_exact_percentiles(
        stage(histogram),
        ["seller_id"],
        "estimated_weight_g",
        PERCENTILES,
        GRAMS_PER_BIN,
        "readings",
    )
    return seller_percentiles.withColumnRenamed("size", "readings")
