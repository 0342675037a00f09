"""Audit the pricing lookup tables for missing, duplicate and orphaned join keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope
from ratewright.functions.sql import all_not_null, quoted
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import summarize
from ratewright.sources.tables import Source, Tables

# Per-key metric templates: ``seekers`` is the shipment row count, ``offers`` the lookup row count.
MATCH_METRICS = {
    "unmatched_rows": "IF({offers} = 0, {seekers}, 0)",
    "single_rows": "IF({offers} = 1, {seekers}, 0)",
    "multiple_rows": "IF({offers} > 1, {seekers}, 0)",
    "extra_rows": "greatest({offers} - 1, 0) * {seekers}",
    "orphan_keys": "IF({offers} > 0 AND {seekers} = 0, 1, 0)",
}


def lookup_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the billable shipments with zero, one or multiple matches in each of the four lookups.

    ``extra_rows`` counts the rows that duplicate keys add to a join, and ``orphan_keys`` the keys
    no shipment references. Keys are counted rather than joined, so the audit itself has no fan-out.
    """
    tables = Tables.open(spark, source)
    shipments = filter_billable(tables.shipment)
    id_counts = _count_rows_per_key(
        parcels=shipments.select("tracking_id"),
        readings=tables.weight_estimate.where(all_not_null("tracking_id")).select(
            "tracking_id"
        ),
        routings=tables.air_hops.where(scope.OWN_NETWORK)
        .select("tracking_id")
        .dropna(),
    )
    pin_counts = _count_rows_per_key(
        sources=shipments.select("source_pin"),
        destinations=shipments.select("dest_pin"),
        places=tables.geo.where(all_not_null("pin")).select("pin"),
    )
    id_metrics = _compute_match_metrics(
        id_counts, weight=("parcels", "readings"), air=("parcels", "routings")
    )
    pin_metrics = _compute_match_metrics(
        pin_counts,
        source_pin=("sources", "places"),
        dest_pin=("destinations", "places"),
    )
    return id_metrics.union(pin_metrics)


def _count_rows_per_key(**key_dfs: DataFrame) -> DataFrame:
    """Count rows per key in each single-column DataFrame, returning one count column per input."""
    tagged = (
        df.toDF("key").selectExpr("key", f"{index} AS side")
        for index, df in enumerate(key_dfs.values())
    )
    count_exprs = {
        name: f"count_if(side = {index})" for index, name in enumerate(key_dfs)
    }
    return summarize(reduce(DataFrame.union, tagged), ["key"], **count_exprs)


def _compute_match_metrics(
    key_counts: DataFrame, **lookups: tuple[str, str]
) -> DataFrame:
    """Return one metrics row per lookup, given its (shipment, lookup) columns in ``key_counts``."""
    struct_exprs = []
    for lookup, (shipment_count_col, lookup_count_col) in lookups.items():
        metric_exprs = (
            f"coalesce(sum({template.format(seekers=shipment_count_col, offers=lookup_count_col)}), 0) AS {name}"
            for name, template in MATCH_METRICS.items()
        )
        struct_exprs.append(
            f"struct({quoted(lookup)} AS lookup, {', '.join(metric_exprs)})"
        )
    return summarize(
        key_counts, [], audit=f"array({', '.join(struct_exprs)})"
    ).selectExpr("inline(audit)")
