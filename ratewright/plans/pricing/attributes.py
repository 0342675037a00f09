"""Shipment attributes used for pricing. Duplicate rows in any input table carry through."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import service, weights
from ratewright.operators import enrichment
from ratewright.operators.fact import MILESTONE_KEYS
from ratewright.operators.frames import derive
from ratewright.operators.rating import get_rated_lines
from ratewright.operators.volumes import compute_daily_volumes
from ratewright.sources.tables import Source, Tables


def shipment_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Return billable shipments: valid tracking IDs with an in-house or third-party carrier."""
    return enrichment.filter_billable(Tables.open(spark, source).shipment).select(
        "tracking_id",
        "carrier",
        "seller_id",
        "shipment_type",
        "status",
        "shipment_value",
        "created_ts",
    )


def estimated_weight(spark: SparkSession, source: Source) -> DataFrame:
    """Return each scanner reading with the estimated weight used for pricing."""
    return Tables.open(spark, source).weight_estimate.selectExpr(
        "tracking_id",
        "dead_weight_g",
        "volumetric_weight_g",
        f"{weights.ESTIMATED_G} AS estimated_weight_g",
    )


def billable_weight(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billable weight and weight bucket per billable shipment and scanner reading."""
    return enrichment.get_weighed_shipments(Tables.open(spark, source)).selectExpr(
        "tracking_id",
        "estimated_weight_g",
        "billable_weight_g",
        f"{weights.BILLABLE_KG} AS billable_weight_kg",
        "bucket_min_g",
        f"{weights.BUCKET_LABEL} AS weight_bucket_label",
    )


def sla_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivery days, SLA bucket and rate month of each billable shipment."""
    shipments = enrichment.filter_billable(Tables.open(spark, source).shipment)
    return enrichment.with_timing(shipments).selectExpr(
        "tracking_id",
        f"{service.START_TS} AS start_ts",
        f"{service.END_TS} AS end_ts",
        "sla",
        f"{service.SLA_BUCKET} AS sla_bucket",
        "rate_month",
    )


def air_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag billable shipments sent by air; null for in-house shipments without routing data."""
    tables = Tables.open(spark, source)
    flagged = enrichment.with_parcel_lookups(
        enrichment.filter_billable(tables.shipment),
        [enrichment.get_air_flags(tables.air_hops)],
    )
    return flagged.select("tracking_id", "carrier", "air_flag")


def geo_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each billable shipment's source and destination as priced, with surrogate keys."""
    tables = Tables.open(spark, source)
    return enrichment.with_locations(
        enrichment.filter_billable(tables.shipment), tables.geo
    ).select(
        "tracking_id",
        "shipment_type",
        "source_pin_key",
        "source_city",
        "dest_pin_key",
        "dest_city",
        "dest_state",
        "dest_zone",
    )


def service_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Return the service zone used to price each billable shipment."""
    tables = Tables.open(spark, source)
    enriched = enrichment.with_service(
        enrichment.filter_billable(tables.shipment), tables.geo
    )
    return enriched.select(
        "tracking_id", "source_pin_key", "dest_pin_key", "sla", "service_zone"
    )


def reporting_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting date keys, time keys and value band of each billable shipment."""
    shipments = enrichment.filter_billable(Tables.open(spark, source).shipment)
    with_keys = derive(shipments, **MILESTONE_KEYS, value_band=service.VALUE_BAND)
    return with_keys.select("tracking_id", *MILESTONE_KEYS, "value_band")


def rate_match(spark: SparkSession, source: Source) -> DataFrame:
    """Join each billable shipment to all rate lines for its zone, month and weight bucket."""
    return get_rated_lines(Tables.open(spark, source)).select(
        "tracking_id",
        "service_zone",
        "rate_month",
        "bucket_min_g",
        "sla",
        "air_flag",
        "zone_code",
        "sla_min",
        "sla_max",
        "forward_rate",
    )


def seller_daily_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count the parcels picked up by the in-house carrier per marketplace seller and day."""
    return compute_daily_volumes(Tables.open(spark, source).shipment)
