"""Streaming jobs that update charges, revenue and collections as shipments and changes arrive."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money, scope
from ratewright.functions.sql import all_of, all_not_null
from ratewright.operators.changes import IS_DELETE, get_latest_states
from ratewright.operators.enrichment import PARCEL_KEY, filter_billable
from ratewright.operators.frames import (
    cast_to_double,
    derive,
    summarize,
    make_summarize_transform,
)
from ratewright.operators.rating import get_counted_lines, get_rated_lines
from ratewright.sources.schemas import PARCEL
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables
from ratewright.streaming.runner import StreamFolder

# First-mile charges are excluded because they depend on the full day's volume.
PRICED_ON_ARRIVAL = (
    "forward_revenue",
    "rto_revenue",
    "priority_shipment_revenue",
    "cod_revenue",
)
RATED_LINE_SCHEMA = (
    "tracking_id string, seller_id bigint, service_zone string, zone_code string, sla_min int, "
    + ", ".join(f"{name} double" for name in PRICED_ON_ARRIVAL)
)

ZONE_TOTALS_SCHEMA = f"zone_code string, parcels bigint, freight {money.TOTAL_TYPE}, vas {money.TOTAL_TYPE}"


def stream_shipment_rating(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Price shipments as they arrive, and append a row per shipment and rate line to a table."""
    tables = Tables.open(spark, source)
    stream_dir = StreamFolder(spark, output_dir, "shipment_rating")
    rated_log = stream_dir.log("rated_lines", RATED_LINE_SCHEMA)
    amount_exprs = {
        name: f"DOUBLE({charges.AMOUNTS[name]})" for name in PRICED_ON_ARRIVAL
    }

    def process_batch(shipments: DataFrame, batch_id: int) -> None:
        rated_log.append(
            batch_id,
            derive(get_rated_lines(tables.using(shipment=shipments)), **amount_exprs),
        )

    stream_dir.run(
        filter_billable(tables.stream("shipment")).selectExpr(*PARCEL.names),
        process_batch,
    )
    return rated_log.read().drop("batch")


def stream_zone_revenue(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain freight and value-added revenue totals per zone from the shipment change log.

    Each parcel's contribution to the totals is stored, so that an update or delete retracts
    exactly that amount, even if the rate card has since changed.
    """
    tables = Tables.open(spark, source)
    stream_dir = StreamFolder(spark, output_dir, "zone_revenue")
    key_cols = [*PARCEL_KEY, "first_day"]
    contribution_schema = f"tracking_id string, first_day date, {ZONE_TOTALS_SCHEMA}"
    contributions_table = stream_dir.table(
        "parcel_shares", contribution_schema, key_cols, dated_by="first_day"
    )
    totals_log = stream_dir.log("zone_totals", ZONE_TOTALS_SCHEMA)
    aggregate_by_parcel_zone = make_summarize_transform(
        [*key_cols, "zone_code"],
        parcels="1",
        freight=money.sum_weighted_by_copies(charges.FREIGHT),
        vas=money.sum_weighted_by_copies(charges.VALUE_ADDED),
    )

    def process_batch(latest_states: DataFrame, batch_id: int) -> None:
        states = stage(latest_states)
        changed_keys = states.select(*key_cols)
        upserts = states.where(f"NOT {IS_DELETE}").select(*PARCEL.names, "first_day")
        priced = get_counted_lines(
            tables.using(shipment=upserts), per_parcel=aggregate_by_parcel_zone
        )
        additions = contributions_table.update(
            batch_id, priced, cleared=changed_keys
        ).drop(*key_cols)
        retractions = contributions_table.read(
            before=batch_id, among=changed_keys
        ).selectExpr("zone_code", "-parcels", "-freight", "-vas")
        zone_totals = summarize(
            totals_log.of(batch_id - 1).union(additions).union(retractions),
            ["zone_code"],
            parcels="sum(parcels)",
            freight="sum(freight)",
            vas="sum(vas)",
        )
        totals_log.append(batch_id, zone_totals.where("parcels > 0"))

    stream_dir.run(get_latest_states(tables.stream("shipment_change")), process_batch)
    return cast_to_double(totals_log.latest(), "freight", "vas")


def stream_hub_collections(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Sum pay-on-delivery collections per hub over 24-hour windows that slide every six hours."""
    has_collection = all_of(
        scope.OWN_NETWORK,
        scope.PAY_ON_DELIVERY,
        all_not_null("delivery_hub_id", "delivered_ts", "amount_collected"),
    )
    deliveries = Tables.open(spark, source).stream("shipment").where(has_collection)
    key_cols = ["delivery_hub_id", "window_start"]
    window_totals = summarize(
        derive(
            deliveries, window_start="window(delivered_ts, '24 hours', '6 hours').start"
        ),
        key_cols,
        deliveries="count(*)",
        collected=money.sum_amount("amount_collected"),
        card_collected=money.sum_amount(
            f"IF({scope.PAID_BY_CARD}, amount_collected, 0)"
        ),
    )
    stream_dir = StreamFolder(spark, output_dir, "hub_collections")
    result = stream_dir.keep_current(
        "windows", window_totals, key_cols, dated_by="window_start"
    )
    return cast_to_double(result, "collected", "card_collected")
