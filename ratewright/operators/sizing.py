"""DataFrame size estimation and hot key detection ahead of a shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from ratewright import settings
from ratewright.functions.sql import is_in
from ratewright.sources.storage import stage

# A key is hot only if it fills at least this fraction of an average shuffle partition, which limits
# the number of hot keys to a few per partition.
HOT_PARTITION_SHARE = 0.25

# Expected number of sampled rows for a key exactly at the hot key threshold.
SAMPLE_HITS = 100


def get_input_bytes(rows: DataFrame) -> int:
    """Return the stored size of all inputs to ``rows``. Unknown sizes are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(rows: DataFrame) -> bool:
    return get_input_bytes(rows) <= settings.SMALL_INPUT_BYTES.of(rows.sparkSession)


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, capped at the stored size of its inputs."""
    estimate = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return min(estimate, get_input_bytes(rows))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits the broadcast threshold, assuming it is no larger than its input."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    # Check the input size first to avoid running the optimizer for small inputs.
    return get_input_bytes(rows) <= threshold or estimate_bytes(rows) <= threshold


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Stage a summary of a large input so that it is computed once and its actual size is known."""
    return summary if is_small(summary) else stage(summary)


def _key_to_string(key_cols: Sequence[str]) -> str:
    return rf"concat_ws('\t', {', '.join(f'STRING({name})' for name in key_cols)})"


def find_hot_keys(rows: DataFrame, key_cols: Sequence[str]) -> frozenset[str]:
    """Return the keys with too many rows for one task, in the format that ``is_hot_key`` expects.

    Detection uses a sample of the key columns. This only affects how rows are distributed across
    tasks: all rows are processed whether or not their key is detected.
    """
    if is_small(rows):
        return frozenset()
    hot_key_threshold = settings.HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, SAMPLE_HITS / hot_key_threshold)
    sample = rows.select(*key_cols).sample(fraction, seed=0)
    key_counts = (
        sample.selectExpr(f"{_key_to_string(key_cols)} AS key").groupBy("key").count()
    )
    rows_per_partition = key_counts.selectExpr(
        "sum(count)"
    ).scalar() / get_shuffle_partitions(rows)
    min_count = greatest(
        lit(hot_key_threshold * fraction), HOT_PARTITION_SHARE * rows_per_partition
    )
    return frozenset(
        row.key for row in key_counts.where(col("count") >= min_count).collect()
    )


def is_hot_key(key_cols: Sequence[str], hot_keys: Collection[str]) -> Column:
    return expr(
        is_in(_key_to_string(key_cols), *sorted(hot_keys)) if hot_keys else "false"
    )
