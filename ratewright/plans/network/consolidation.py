"""Find orders that could have been consolidated into one parcel."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope, times, weights
from ratewright.functions.sql import all_of, all_not_null
from ratewright.operators.enrichment import get_weighed_shipments
from ratewright.operators.frames import derive, summarize
from ratewright.sources.tables import Source, Tables

ORDER_KEY = ["merchant_ref", "seller_id", "dest_pin"]


def order_consolidation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weight slabs saved by combining an order's same-day, same-destination parcels."""
    tables = Tables.open(spark, source).where(
        all_of(scope.FORWARD, all_not_null(*ORDER_KEY, "created_ts"))
    )
    weighed_shipments = get_weighed_shipments(tables, count_copies=True).where(
        "billable_weight_g > 0"
    )
    consignment_key = [*ORDER_KEY, "booking_date"]
    parcels = summarize(
        derive(weighed_shipments, booking_date=times.to_date("created_ts")),
        [*consignment_key, "tracking_id"],
        parcel_g="max(billable_weight_g)",
    )
    consignments = summarize(
        parcels,
        consignment_key,
        parcels="count(*)",
        weight_g="sum(parcel_g)",
        slabs_apart=f"sum({weights.slab_count('parcel_g')})",
        slabs_together=weights.slab_count("sum(parcel_g)"),
    )
    return derive(
        consignments.where("parcels > 1"), slabs_saved="slabs_apart - slabs_together"
    )
