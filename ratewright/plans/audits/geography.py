"""Validate pins and zone labels against the geography table."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import case_when_label, all_not_null
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_dimension, join_lookup
from ratewright.operators.places import (
    deduplicate_locations,
    normalize_location_names,
    with_source_and_dest,
)
from ratewright.operators.sizing import materialize_summary
from ratewright.sources.tables import Source, Tables

EXPECTED_ZONE = case_when_label(
    {
        "INTRACITY": "source_city = dest_city",
        "INTRAZONE": "source_zone = dest_zone",
        "INTERZONE": all_not_null("source_zone", "dest_zone"),
    },
    otherwise="Missing",
)


def unmapped_pins(spark: SparkSession, source: Source) -> DataFrame:
    """Return unmapped delivery pins with their most frequent hub and its most frequent city."""
    tables = Tables.open(spark, source)
    deliveries = filter_billable(tables.shipment).where(all_not_null("dest_pin"))
    pin_hub_counts = summarize(
        deliveries.selectExpr("dest_pin", "delivery_hub_id AS hub_id"),
        ["dest_pin", "hub_id"],
        shipment_rows="count(*)",
    )
    locations = deduplicate_locations(tables.geo, "pin").selectExpr(
        "pin AS dest_pin", "pin", "city"
    )
    pin_hub_counts = materialize_summary(
        join_dimension(pin_hub_counts, locations, ["dest_pin"])
    )
    unmapped = summarize(
        pin_hub_counts.where("pin IS NULL"),
        ["dest_pin"],
        shipment_rows="sum(shipment_rows)",
        hub_id=_most_frequent("hub_id"),
    )
    hub_city_counts = summarize(
        pin_hub_counts, ["hub_id", "city"], shipment_rows="sum(shipment_rows)"
    )
    top_city_by_hub = summarize(
        hub_city_counts, ["hub_id"], suggested_city=_most_frequent("city")
    )
    return join_lookup(unmapped, top_city_by_hub, ["hub_id"]).select(
        "dest_pin", "shipment_rows", "hub_id", "suggested_city"
    )


def _most_frequent(column: str) -> str:
    """Return SQL for the non-null mode, weighted by ``shipment_rows``. Ties go to the smallest value."""
    return f"min_by({column}, struct(-shipment_rows, {column})) FILTER (WHERE {all_not_null(column)})"


def zone_label_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare zone labels assigned at booking with those implied by the source and destination pins.

    A wrong label selects the wrong price zone. Location names are trimmed and upper-cased first.
    """
    tables = Tables.open(spark, source)
    geo = derive(
        normalize_location_names(tables.geo),
        city="nullif(city, '')",
        zone="nullif(zone, '')",
    )
    enriched = with_source_and_dest(filter_billable(tables.shipment), geo)
    return summarize(
        derive(enriched, expected_zone=EXPECTED_ZONE),
        ["fin_zone", "expected_zone"],
        shipment_rows="count(*)",
        sellers="count(DISTINCT seller_id)",
        agrees="fin_zone <=> expected_zone",
    )
