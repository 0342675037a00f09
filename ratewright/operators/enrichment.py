"""Enrich shipments with pricing inputs: locations, delivery time, weight and air flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.functions import scope, service, times, weights
from ratewright.functions.sql import all_of, is_in
from ratewright.operators.frames import Transform, derive, summarize, unchanged
from ratewright.operators.joins import (
    join_dimension,
    join_many_to_many,
    prefilter_lookup,
    salted_join,
)
from ratewright.operators.sizing import fits_broadcast, find_hot_keys
from ratewright.sources.tables import Tables

PARCEL_KEY = ["tracking_id"]


def filter_billable(shipments: DataFrame) -> DataFrame:
    return shipments.where(scope.BILLABLE)


def get_weight_readings(weight_estimate: DataFrame) -> DataFrame:
    """Return one estimate per scanner reading, first dropping placeholder ids (the hottest keys)."""
    readings = weight_estimate.where(scope.HAS_PARCEL_ID)
    return readings.selectExpr(
        "tracking_id", f"{weights.ESTIMATED_G} AS estimated_weight_g"
    )


def get_air_flags(air_hops: DataFrame) -> DataFrame:
    """Flag whether each routing in the in-house network included a flight."""
    routings = air_hops.where(all_of(scope.HAS_PARCEL_ID, scope.OWN_NETWORK))
    return routings.selectExpr("tracking_id", "INT((air_hops > 0) IS TRUE) AS air_flag")


def with_parcel_lookups(
    shipments: DataFrame, lookups: Sequence[DataFrame], prepare: Transform = unchanged
) -> DataFrame:
    """Left-join lookups on tracking id. Duplicate keys in a lookup fan out the parcel's rows.

    ``prepare`` is applied to the shipments before they are shuffled by the join key.
    """
    ids = shipments.select(*PARCEL_KEY)
    lookups = [prefilter_lookup(lookup, ids) for lookup in lookups]
    hot_keys = find_hot_keys(ids, PARCEL_KEY)
    return join_many_to_many(
        prepare(shipments), lookups, "tracking_id", "left", hot_keys
    )


def with_counted_lookups(
    shipments: DataFrame,
    lookups: Sequence[DataFrame],
    prepare: Transform = unchanged,
    finish: Transform = unchanged,
) -> DataFrame:
    """Join like ``with_parcel_lookups``, but each output row represents ``copies`` identical rows.

    Duplicate lookup rows are counted before the join, so aggregations never materialize the
    fan-out. Ids that are hot in any table are salted in a separate branch. For all other ids, each
    table is shuffled once and ``finish`` receives rows partitioned by parcel. ``finish`` runs on
    each branch separately, so it may use any grouping that does not combine different parcels.
    """
    ids = shipments.select(*PARCEL_KEY)
    lookups = [prefilter_lookup(lookup, ids) for lookup in lookups]
    hot_keys = find_hot_keys(ids, PARCEL_KEY)
    lookup_hot_keys = frozenset().union(
        *(find_hot_keys(lookup, PARCEL_KEY) for lookup in lookups)
    )
    if not hot_keys and not lookup_hot_keys:
        return finish(_join_non_hot_keys(prepare(shipments), lookups))

    def filter_inputs(condition: str) -> tuple[DataFrame, list[DataFrame]]:
        return prepare(shipments.where(condition)), [
            lookup.where(condition) for lookup in lookups
        ]

    is_hot = is_in("tracking_id", *sorted(hot_keys | lookup_hot_keys))
    non_hot = finish(_join_non_hot_keys(*filter_inputs(f"NOT {is_hot}")))
    return non_hot.unionByName(
        finish(
            _join_hot_keys(
                *filter_inputs(is_hot), hot_keys, bool(hot_keys & lookup_hot_keys)
            )
        )
    )


def _join_non_hot_keys(df: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    broadcastable = list(map(fits_broadcast, lookups))
    if all(broadcastable):
        # Broadcast joins do not co-locate a parcel's rows. Repartitioning before the rate lines fan
        # them out is cheaper than shuffling in a later aggregation, and raises pricing parallelism.
        df = df.repartition(*PARCEL_KEY)
    prepared = [
        lookup if fits else lookup.repartition(*PARCEL_KEY)
        for lookup, fits in zip(lookups, broadcastable)
    ]
    return _join_with_counts(derive(df, copies="1L"), prepared, frozenset())


def _join_hot_keys(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    hot_keys: frozenset[str],
    is_hot_in_both: bool,
) -> DataFrame:
    """Join hot keys, pre-aggregating duplicate shipments too if each would match many readings."""
    df = _count_duplicates(df, "copies") if is_hot_in_both else derive(df, copies="1L")
    return _join_with_counts(df, lookups, hot_keys)


def _join_with_counts(
    df: DataFrame, lookups: Sequence[DataFrame], hot_keys: frozenset[str]
) -> DataFrame:
    count_cols = [f"_copies_{i}" for i in range(len(lookups))]
    counted = [
        _count_duplicates(lookup, name) for lookup, name in zip(lookups, count_cols)
    ]
    copies = " * ".join(["copies", *(f"coalesce({name}, 1)" for name in count_cols)])
    return derive(
        salted_join(df, counted, PARCEL_KEY, "left", hot_keys), copies=copies
    ).drop(*count_cols)


def _count_duplicates(df: DataFrame, count: str) -> DataFrame:
    return summarize(df, df.columns, **{count: "count(*)"})


def with_billable_weight(df: DataFrame) -> DataFrame:
    with_weight = derive(df, billable_weight_g=weights.BILLABLE_G)
    return derive(with_weight, bucket_min_g=weights.BUCKET_MIN_G)


def get_weighed_shipments(tables: Tables, count_copies: bool = False) -> DataFrame:
    """Return billable shipments with their billable weight, one row per scanner reading."""
    join_fn = with_counted_lookups if count_copies else with_parcel_lookups
    readings = get_weight_readings(tables.weight_estimate)
    return with_billable_weight(join_fn(filter_billable(tables.shipment), [readings]))


def with_locations(shipments: DataFrame, geo: DataFrame) -> DataFrame:
    """Add source and destination location attributes.

    The two are swapped for return pickups, which are priced like the delivery they reverse.
    """
    df = shipments
    locations = derive(geo, **service.LOCATION_ATTRIBUTES)
    for role, opposite in (("source", "dest"), ("dest", "source")):
        aliases = (
            f"{name} AS {role}_{name}" for name in locations.columns if name != "pin"
        )
        df = derive(df, pin=f"IF({scope.RETURN_PICKUP}, {opposite}_pin, {role}_pin)")
        df = join_dimension(df, locations.selectExpr("pin", *aliases), ["pin"])
    return df.drop("pin")


def with_timing(shipments: DataFrame) -> DataFrame:
    """Add the start and end dates, delivery days (``sla``) and rate month."""
    with_dates = derive(
        shipments,
        start_date=times.to_date(service.START_TS),
        end_date=times.to_date(service.END_TS),
    )
    return derive(with_dates, sla=service.DELIVERY_DAYS, rate_month=service.RATE_MONTH)


def with_service(shipments: DataFrame, geo: DataFrame) -> DataFrame:
    """Add the timing, location and service zone columns."""
    return derive(
        with_locations(with_timing(shipments), geo), service_zone=service.SERVICE_ZONE
    )
