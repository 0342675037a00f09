"""Match shipments to rate card lines.

The joins are ordered so that the last shuffle of the wide rows is by tracking ID. Geography and
rates are broadcast, so a later aggregation by parcel reuses that partitioning without a shuffle.
"""

from pyspark.sql import DataFrame

from ratewright.operators import enrichment
from ratewright.operators.frames import Transform, derive, unchanged
from ratewright.operators.joins import join_dimension
from ratewright.operators.volumes import make_daily_volume_transform
from ratewright.sources.tables import Tables

# Join key for a shipment's rate lines. It omits the SLA band, which only decides if charges apply.
RATE_CELL_KEY = ["service_zone", "rate_month", "bucket_min_g"]

# True for exactly one line per enriched row in the output of ``get_numbered_lines``.
IS_FIRST_LINE = "(coalesce(line_number, 1) = 1)"


def enrich_shipments(
    tables: Tables,
    volumes: DataFrame | None = None,
    count_copies: bool = False,
    per_parcel: Transform = unchanged,
) -> DataFrame:
    """Return each billable shipment once per combination of its readings, routings and locations.

    Passing ``volumes`` adds ``daily_volume``, which only the first-mile charge and tier need.
    ``per_parcel`` is applied to the result and must process each tracking ID independently. An
    aggregation inside it needs no shuffle, except for rows with hot tracking IDs.
    """
    shipments = enrichment.filter_billable(tables.shipment)
    add_volume = (
        unchanged
        if volumes is None
        else make_daily_volume_transform(shipments, volumes)
    )
    lookups = [
        enrichment.get_weight_readings(tables.weight_estimate),
        enrichment.get_air_flags(tables.air_hops),
    ]

    def preprocess(df: DataFrame) -> DataFrame:
        return enrichment.with_service(add_volume(df), tables.geo)

    def postprocess(df: DataFrame) -> DataFrame:
        return per_parcel(enrichment.with_billable_weight(df))

    if count_copies:
        return enrichment.with_counted_lookups(
            shipments, lookups, preprocess, postprocess
        )
    return postprocess(enrichment.with_parcel_lookups(shipments, lookups, preprocess))


def prepare_rate_lookup(rate_card: DataFrame) -> DataFrame:
    """Prepare the rate card for a join on ``RATE_CELL_KEY``. A non-null ``zone_code`` marks a match."""
    return derive(rate_card, service_zone="zone_code")


def with_rate_lines(enriched: DataFrame, rate_card: DataFrame) -> DataFrame:
    return join_dimension(enriched, prepare_rate_lookup(rate_card), RATE_CELL_KEY)


def get_rated_lines(tables: Tables, volumes: DataFrame | None = None) -> DataFrame:
    """Left-join the enriched shipments to their rate lines."""
    return with_rate_lines(enrich_shipments(tables, volumes), tables.rate_card)


def get_counted_lines(
    tables: Tables, volumes: DataFrame | None = None, per_parcel: Transform = unchanged
) -> DataFrame:
    """Return rated lines for aggregation, where each row represents ``copies`` identical lines."""

    def apply_rates(enriched: DataFrame) -> DataFrame:
        return per_parcel(with_rate_lines(enriched, tables.rate_card))

    return enrich_shipments(tables, volumes, count_copies=True, per_parcel=apply_rates)


def get_numbered_lines(
    tables: Tables, volumes: DataFrame | None = None, per_parcel: Transform = unchanged
) -> DataFrame:
    """Return counted lines, numbered so that enriched rows can be counted with ``IS_FIRST_LINE``."""
    cell_window = "PARTITION BY zone_code, rate_month, bucket_min_g ORDER BY sla_min"
    numbered = derive(
        tables.rate_card, line_number=f"row_number() OVER ({cell_window})"
    )
    return get_counted_lines(tables.using(rate_card=numbered), volumes, per_parcel)
