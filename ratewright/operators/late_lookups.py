"""Late-arriving scanner readings and routings that missed the snapshot and may contain duplicates."""

from pyspark.sql import DataFrame

from ratewright.functions import scope
from ratewright.sources.schemas import AIR_HOPS, WEIGHT_ESTIMATE
from ratewright.sources.tables import Tables

# Readings and routings share one table so that a batch can be stored in a single write.
LATE_LOOKUP_SCHEMA = (
    "tracking_id string, is_reading boolean, lookup_id bigint, dead_weight_g int, "
    "volumetric_weight_g int, measured_ts timestamp_ntz, air_hops int, carrier string"
)
LOOKUP_KEY = ["tracking_id", "is_reading", "lookup_id"]


def get_late_lookups(tables: Tables) -> DataFrame:
    """Return the deduplicated late readings and routings that have a valid parcel ID."""
    readings = tables.weight_estimate_late.selectExpr(
        "true AS is_reading", "reading_id AS lookup_id", *WEIGHT_ESTIMATE.names
    )
    routings = tables.air_hops_late.selectExpr(
        "false AS is_reading", "routing_id AS lookup_id", *AIR_HOPS.names
    )
    combined = readings.unionByName(routings, allowMissingColumns=True)
    return combined.where(scope.HAS_PARCEL_ID).distinct()


def with_late_lookups(tables: Tables, late_lookups: DataFrame) -> Tables:
    """Return ``tables`` with the late readings and routings appended. No rows are replaced."""
    readings = late_lookups.where("is_reading").select(*WEIGHT_ESTIMATE.names)
    routings = late_lookups.where("NOT is_reading").select(*AIR_HOPS.names)
    return tables.using(
        weight_estimate=tables.weight_estimate.unionByName(readings),
        air_hops=tables.air_hops.unionByName(routings),
    )
