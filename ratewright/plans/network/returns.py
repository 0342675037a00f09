"""Return-to-origin (RTO) hotspots and chains of returns and replacements."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope
from ratewright.functions.sql import all_of, any_of, all_not_null
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import derive, summarize
from ratewright.operators.graphs import find_roots
from ratewright.operators.joins import join_lookup
from ratewright.operators.sizing import materialize_summary
from ratewright.sources.tables import Source, Tables

HOTSPOT_MIN_ATTEMPTS = 10
HOTSPOT_Z_SCORE = 2


def rto_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each destination PIN code's RTO rate with the overall rate using a z-test."""
    is_attempt = all_of(
        all_not_null("dest_pin"), any_of(scope.FORWARD, scope.RETURNED_TO_ORIGIN)
    )
    pin_counts = materialize_summary(
        summarize(
            filter_billable(Tables.open(spark, source).shipment).where(is_attempt),
            ["dest_pin"],
            attempts="count(*)",
            returned=f"count_if({scope.RETURNED_TO_ORIGIN})",
        )
    )
    overall_rate = pin_counts.selectExpr("sum(returned) / sum(attempts)").scalar()
    scored = pin_counts.withColumn("usual", overall_rate).selectExpr(
        *pin_counts.columns,
        "returned / attempts AS rto_rate",
        "try_divide(returned / attempts - usual, sqrt(usual * (1 - usual) / attempts)) AS z_score",
    )
    is_hotspot = all_of(
        f"attempts >= {HOTSPOT_MIN_ATTEMPTS}", f"z_score > {HOTSPOT_Z_SCORE}"
    )
    return derive(scored, hotspot=f"{is_hotspot} IS TRUE")


def return_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each parcel through returns and replacements to its root parcel.

    A parcel's ``merchant_ref`` identifies its parent. ``chain_size`` counts all parcels with the
    same root. Parcels that lead into a cycle have no root and are flagged as ``looped``.
    """
    shipments = Tables.open(spark, source).shipment.where(scope.HAS_PARCEL_ID)
    parcels = materialize_summary(shipments.select("tracking_id").distinct())
    candidate_edges = shipments.where(
        scope.is_valid_parcel_id("merchant_ref")
    ).selectExpr("tracking_id AS node", "merchant_ref AS parent")
    edges = join_lookup(
        candidate_edges.where("node <> parent"),
        parcels.toDF("parent"),
        ["parent"],
        "semi",
    )
    descendants = find_roots(summarize(edges, ["node"], parent="min(parent)"))

    chain_sizes = summarize(
        descendants.where(all_not_null("root")), ["root"], chain_size="count(*) + 1"
    )
    members = join_lookup(descendants, chain_sizes, ["root"]).unionByName(
        derive(chain_sizes, node="root", depth="0")
    )
    # Most parcels belong to no chain and skip the traversal, so they default to their own root.
    members = members.selectExpr(
        "node AS tracking_id", "struct(root, depth, chain_size) AS place"
    )
    singleton_chain = "struct(tracking_id AS root, 0L AS depth, 1L AS chain_size)"
    parcel_chains = derive(
        parcels.join(members, "tracking_id", "left"),
        place=f"coalesce(place, {singleton_chain})",
    )
    return parcel_chains.selectExpr(
        "tracking_id",
        "place.root AS root_id",
        "INT(place.depth) AS depth",
        "place.chain_size",
        "place.root IS NULL AS looped",
    )
