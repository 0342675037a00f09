"""Skew-aware joins for data in which one key holds a large share of the rows.

A side is broadcast only after its stored size is checked. Above the threshold, both sides are
shuffled: rows with a hot key are salted, and their matching rows are replicated across all salts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit, when

from ratewright import settings
from ratewright.operators.sizing import (
    estimate_bytes,
    fits_broadcast,
    find_hot_keys,
    get_input_bytes,
    is_hot_key,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"

# Prefiltering pays off when the lookup is at least this many times the size of the requested keys.
MIN_PREFILTER_RATIO = 4


def join_dimension(df: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a dimension table that does not grow with shipment volume, such as geography."""
    if get_input_bytes(dimension) <= settings.DIMENSION_BYTES.of(df.sparkSession):
        return df.join(broadcast(dimension), list(on), "left")
    return join_lookup(df, dimension, on)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup of any size with few rows per key. ``how`` is left, inner, semi or anti.

    Hot key detection evaluates ``df`` one extra time. If that is expensive, pass a DataFrame with
    the same hot keys as ``hot_in`` to sample it instead.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(
        df, [lookup], on, how, find_hot_keys(df if hot_in is None else hot_in, on)
    )


def prefilter_lookup(lookup: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large lookup to a small set of ``keys`` to avoid shuffling it all in a left join."""
    if fits_broadcast(lookup) or not fits_broadcast(keys):
        return lookup
    if estimate_bytes(lookup) < MIN_PREFILTER_RATIO * estimate_bytes(keys):
        return lookup
    return lookup.join(broadcast(keys.distinct()), keys.columns, "semi")


def salted_join(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    how: str,
    hot: frozenset[str],
) -> DataFrame:
    """Join all ``lookups`` on the same key, salting ``hot`` keys and shuffling ``df`` only once."""
    if hot:
        df = add_salt(df, is_hot_key(on, hot))
    for lookup in lookups:
        if fits_broadcast(lookup):
            df = df.join(broadcast(lookup), list(on), how)
        elif hot:
            replicated = _replicate_across_salts(lookup, is_hot_key(on, hot), lit(0))
            df = df.join(_hint_hash_join_if_small(replicated), [*on, SALT_COLUMN], how)
        else:
            df = df.join(_hint_hash_join_if_small(lookup), list(on), how)
    return df.drop(SALT_COLUMN) if hot else df


def join_many_to_many(
    df: DataFrame, others: Sequence[DataFrame], key: str, how: str, hot: frozenset[str]
) -> DataFrame:
    """Join tables that may be skewed on either side; ``hot`` holds the hot keys of ``df``.

    ``how`` is left or inner, and the join key must not be null. For each hot key, the skewed side
    is salted and the other side is replicated.
    """
    hot_keys_per_table = [find_hot_keys(other, [key]) - hot for other in others]
    if not any(hot_keys_per_table):
        return salted_join(df, others, [key], how, hot)
    for other, other_hot_keys in zip(others, hot_keys_per_table):
        is_left_hot = is_hot_key([key], hot)
        is_right_hot = is_hot_key([key], other_hot_keys - hot)
        left = _replicate_across_salts(
            add_salt(df, is_left_hot), is_right_hot, col(SALT_COLUMN)
        )
        right = _replicate_across_salts(
            add_salt(other, is_right_hot), is_left_hot, col(SALT_COLUMN)
        )
        joined = left.join(
            right.withColumn("_found", lit(True)), [key, SALT_COLUMN], how
        )
        # A replicated row matches under at least one salt, so its unmatched replicas must be dropped.
        df = joined.where(col("_found") | ~is_right_hot).drop(SALT_COLUMN, "_found")
        hot |= other_hot_keys
    return df


def _hint_hash_join_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if partitions are small. It avoids sorting but cannot spill."""
    max_bytes = settings.HASH_JOIN_BYTES.of(
        lookup.sparkSession
    ) * get_shuffle_partitions(lookup)
    return (
        lookup.hint("shuffle_hash") if get_input_bytes(lookup) <= max_bytes else lookup
    )


def add_salt(df: DataFrame, condition: Column) -> DataFrame:
    """Salt rows matching ``condition`` by their partition ID, and all other rows with 0.

    Unlike a random salt, this is deterministic across task retries. Unlike a row hash, it also
    distributes exact duplicates.
    """
    salt = expr(f"spark_partition_id() % {get_shuffle_partitions(df)}")
    return df.withColumn(SALT_COLUMN, when(condition, salt).otherwise(0))


def _replicate_across_salts(
    df: DataFrame, condition: Column, default_salt: Column
) -> DataFrame:
    """Replicate rows matching ``condition`` once per salt value."""
    all_salts = expr(f"sequence(0, {get_shuffle_partitions(df) - 1})")
    return df.withColumn(
        SALT_COLUMN, explode(when(condition, all_salts).otherwise(array(default_salt)))
    )
