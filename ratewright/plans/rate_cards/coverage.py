"""Rate card coverage checks: unpriced shipments and unused rate lines."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope
from ratewright.functions.charges import IN_SLA_BAND
from ratewright.functions.sql import all_of, case_when_label, all_not_null
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.rating import (
    RATE_CELL_KEY,
    prepare_rate_lookup,
    enrich_shipments,
    with_rate_lines,
)
from ratewright.sources.tables import Source, Tables

RATE_LINE_KEY = ["zone_code", "rate_month", "bucket_min_g", "sla_min", "sla_max"]

# Aggregates a row's rate lines into the first matching reason it has no unique forward price.
GAP_REASON = case_when_label(
    {
        "no_line": "count(zone_code) = 0",
        "no_sla": "sla IS NULL",
        "no_band": f"count_if({IN_SLA_BAND}) = 0",
        "several_bands": f"count_if({IN_SLA_BAND}) > 1",
        "null_rate": f"count_if({IN_SLA_BAND} AND forward_rate IS NULL) = 1",
    }
)


def rate_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the zones, months and buckets where in-house shipments have no unique forward price."""
    tables = Tables.open(spark, source).where(scope.OWN_NETWORK)
    group_cols = ["tracking_id", *RATE_CELL_KEY, "sla"]
    shipments = summarize(
        enrich_shipments(tables, count_copies=True), group_cols, copies="sum(copies)"
    )
    checked = summarize(
        with_rate_lines(shipments, tables.rate_card),
        [*group_cols, "copies"],
        reason=GAP_REASON,
    )
    return summarize(
        checked.where(all_not_null("reason")),
        [*RATE_CELL_KEY, "reason"],
        affected_rows="sum(copies)",
        parcels="count(DISTINCT tracking_id)",
    )


def rate_line_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the shipment rows matching each rate line, and report duplicates and overlaps."""
    tables = Tables.open(spark, source)
    enriched = enrich_shipments(tables, count_copies=True)
    traffic = summarize(enriched, [*RATE_CELL_KEY, "sla"], traffic="sum(copies)")
    lines = _with_overlaps(
        summarize(tables.rate_card, RATE_LINE_KEY, copies="count(*)")
    )
    return summarize(
        join_lookup(prepare_rate_lookup(lines), traffic, RATE_CELL_KEY),
        [*RATE_LINE_KEY, "copies", "overlapping"],
        matched_rows="coalesce(sum(traffic), 0)",
        in_band_rows=f"coalesce(sum(traffic) FILTER (WHERE {IN_SLA_BAND}), 0)",
    )


def _with_overlaps(lines: DataFrame) -> DataFrame:
    """Flag SLA bands that overlap any earlier band or the next one, ordered by start day."""
    lines = derive(
        lines, has_days=all_of(all_not_null(*RATE_LINE_KEY), "sla_min <= sla_max")
    )
    band_window = "PARTITION BY zone_code, rate_month, bucket_min_g, has_days ORDER BY sla_min, sla_max"
    max_previous_end = f"max(sla_max) OVER ({band_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    overlaps = f"{max_previous_end} >= sla_min OR lead(sla_min) OVER ({band_window}) <= sla_max"
    return derive(lines, overlapping=f"has_days AND ({overlaps}) IS TRUE")
