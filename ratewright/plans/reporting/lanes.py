"""Revenue by lane (source and destination city pair)."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money
from ratewright.operators.frames import summarize
from ratewright.operators.places import with_source_and_dest
from ratewright.operators.rating import enrich_shipments, with_rate_lines
from ratewright.sources.tables import Source, Tables

LANE_KEY = ["source_city", "dest_city"]


def lane_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute freight per kilogram and the share of parcels sent by air for each lane.

    A parcel counts once per lane, at its maximum billable weight, even if lookups duplicate it.
    """
    tables = Tables.open(spark, source)
    enriched = with_source_and_dest(
        enrich_shipments(tables, count_copies=True), tables.geo, key="pin_key"
    )
    parcels = summarize(
        with_rate_lines(enriched, tables.rate_card),
        ["tracking_id", *LANE_KEY],
        weight_g="max(billable_weight_g)",
        flew="bool_or(air_flag <=> 1)",
        freight=money.sum_weighted_by_copies(charges.FREIGHT),
    )
    return summarize(
        parcels,
        LANE_KEY,
        parcels="count(*)",
        weight_kg="sum(weight_g) / 1000",
        freight="DOUBLE(sum(freight))",
        freight_per_kg=money.safe_divide(
            "sum(freight)", "greatest(sum(weight_g), 0) / 1000"
        ),
        air_share="count_if(flew) / count(*)",
    )
