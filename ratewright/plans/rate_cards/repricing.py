"""Impact of a new rate card on seller bills."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money
from ratewright.operators.frames import cast_to_double, derive, summarize
from ratewright.operators.joins import join_dimension
from ratewright.operators.rating import (
    RATE_CELL_KEY,
    prepare_rate_lookup,
    enrich_shipments,
)
from ratewright.operators.volumes import find_busy_days
from ratewright.sources.tables import Source, Tables


def rate_card_repricing(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each seller's bill under the current and next cards, and count repriced parcels.

    Shipments are enriched once and matched to both cards in a single join.
    """
    tables = Tables.open(spark, source)
    cards = derive(tables.rate_card, is_next="false").unionByName(
        derive(tables.rate_card_next, is_next="true")
    )

    def compute_parcel_bills(enriched: DataFrame) -> DataFrame:
        lines = join_dimension(
            enriched.selectExpr("*", "explode(array(false, true)) AS is_next"),
            prepare_rate_lookup(cards),
            [*RATE_CELL_KEY, "is_next"],
        )
        return summarize(
            derive(lines, bill=money.multiply_by_copies(charges.TOTAL_BILL)),
            ["tracking_id", "seller_id"],
            current_bill=money.sum_amount("IF(is_next, NULL, bill)"),
            next_bill=money.sum_amount("IF(is_next, bill, NULL)"),
        )

    volumes = find_busy_days(tables.shipment)
    parcels = enrich_shipments(
        tables, volumes, count_copies=True, per_parcel=compute_parcel_bills
    )
    seller_totals = summarize(
        parcels,
        ["seller_id"],
        parcels="count(*)",
        dearer="count_if(next_bill > current_bill)",
        cheaper="count_if(next_bill < current_bill)",
        current_total=money.sum_amount("current_bill"),
        next_total=money.sum_amount("next_bill"),
    )
    comparison = derive(seller_totals, delta="next_total - current_total")
    return cast_to_double(comparison, "current_total", "next_total", "delta")
