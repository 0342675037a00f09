"""Find the fastest routes and highest-volume lanes in the network."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope, times
from ratewright.functions.sql import all_of
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.graphs import find_shortest_paths
from ratewright.operators.heavy_hitters import find_heavy_hitters
from ratewright.operators.percentiles import compute_exact_percentiles
from ratewright.operators.places import normalize_location_names, with_source_and_dest
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables

MIN_TRIPS_PER_LANE = 3


def fastest_city_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fastest route between each pair of cities over lanes run by the in-house carrier.

    A lane's cost is the lower median of its transit times. If ``best_seconds`` is below
    ``direct_seconds``, a multi-leg route is faster than the direct lane.
    """
    tables = Tables.open(spark, source)
    delivered = tables.shipment.where(
        all_of(scope.OWN_NETWORK, "delivered_ts > dispatch_ts")
    )
    trips = with_source_and_dest(
        delivered, normalize_location_names(tables.geo)
    ).selectExpr(
        "source_city AS origin",
        "dest_city AS target",
        f"{times.elapsed_seconds('dispatch_ts', 'delivered_ts')} AS seconds",
    )
    lane_key = ["origin", "target"]
    medians = compute_exact_percentiles(
        trips.where("origin <> target"),
        lane_key,
        "seconds",
        {"cost": 50},
        times.SECONDS_PER_HOUR,
    )
    lanes = stage(medians.where(f"size >= {MIN_TRIPS_PER_LANE}"))
    direct_lanes = lanes.selectExpr(*lane_key, "cost AS direct_seconds")
    routes = find_shortest_paths(lanes).join(direct_lanes, lane_key, "left")
    return routes.toDF(
        "source_city", "dest_city", "best_seconds", "legs", "direct_seconds"
    )


def approx_heavy_lanes(
    spark: SparkSession, source: Source, share: float = 0.0002
) -> DataFrame:
    """Find PIN-to-PIN lanes carrying at least ``share`` of shipments, for direct bagging.

    Counts are underestimated by less than ``share / 2`` of the total, and lanes above
    ``share / 2`` may also be returned.
    """
    shipments = filter_billable(Tables.open(spark, source).shipment)
    return find_heavy_hitters(shipments.select("source_pin", "dest_pin"), share)
