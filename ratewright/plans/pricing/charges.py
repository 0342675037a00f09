"""Line-level charges, before aggregation into the revenue fact table.

Each query returns one row per shipment and rate line, identified by ``zone_code`` and ``sla_min``.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges
from ratewright.operators.rating import get_rated_lines
from ratewright.operators.volumes import compute_daily_volumes
from ratewright.sources.tables import Source, Tables

LINE_KEY = ["tracking_id", "zone_code", "sla_min"]


def _amount_expr(name: str) -> str:
    return f"DOUBLE({charges.AMOUNTS[name]}) AS {name}"


def _select_line_charges(spark: SparkSession, source: Source, *names: str) -> DataFrame:
    return get_rated_lines(Tables.open(spark, source)).selectExpr(
        *LINE_KEY, *map(_amount_expr, names)
    )


def forward_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute standard forward-leg charges, using the SLA band that contains the delivery days."""
    return _select_line_charges(spark, source, "delivery_revenue", "forward_revenue")


def return_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute RTO and reverse pickup charges, the processing fee and the replacement discount."""
    names = (
        "rto_revenue",
        "return_processing_charges",
        "rvp_revenue",
        "replacement_discount",
    )
    return _select_line_charges(spark, source, *names)


def collection_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pay-on-delivery fees: flat for cash, a percentage of shipment value for cards."""
    return _select_line_charges(spark, source, "cod_revenue", "pos_revenue")


def priority_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute next-day and same-day charges, and their premium over the standard rate."""
    names = ("priority_shipment_revenue", "priority_shipment_incremental_revenue")
    return _select_line_charges(spark, source, *names)


def risk_handover_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the in-house risk surcharge and the handover fee for third-party carriers."""
    return _select_line_charges(spark, source, "risk_surcharge", "handover_revenue_3pl")


def combined_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute value-added service and freight totals; each is null if a component is unpriced."""
    return _select_line_charges(
        spark, source, "vas_revenue", "forward_rto_priority_revenue"
    )


def first_mile_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the first-mile pickup charge and tier from the seller's daily volume."""
    tables = Tables.open(spark, source)
    return get_rated_lines(tables, compute_daily_volumes(tables.shipment)).selectExpr(
        *LINE_KEY,
        "daily_volume",
        _amount_expr("first_mile_revenue"),
        f"{charges.FIRST_MILE_TIER} AS first_mile_tier",
    )
