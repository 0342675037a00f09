"""Exact percentiles of groups that are too large to sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratewright.functions.sql import any_of, all_not_null
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.sizing import materialize_summary


def compute_exact_percentiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
    frequency: str = "1",
) -> DataFrame:
    """Return each group's ``size`` and the named percentiles of the integer column ``value_col``.

    The p-th percentile is the value at rank ceil(size * p / 100), without interpolation. The first
    pass builds a histogram to find the bin containing each percentile. The second pass counts
    individual values in only those bins. Both aggregate before the shuffle, so for any group a task
    sees at most its histogram or ``bin_width`` distinct values. Each row is weighted by the SQL
    expression ``frequency``.
    """
    # Wrap the key in a struct to make the join null-safe.
    binned = df.where(all_not_null(value_col)).selectExpr(
        f"struct({', '.join(key_cols)}) AS group_key",
        f"floor({value_col} / {bin_width}) AS bin",
        value_col,
        f"{frequency} AS copies",
    )
    ranks = {
        name: f"(size * {percent} + 99) DIV 100"
        for name, percent in percentiles.items()
    }

    histogram = derive(
        summarize(binned, ["group_key", "bin"], in_bin="sum(copies)"),
        size="sum(in_bin) OVER (PARTITION BY group_key)",
        below="sum(in_bin) OVER (PARTITION BY group_key ORDER BY bin) - in_bin",
    )
    contains_percentile = any_of(
        *(f"{rank} - below BETWEEN 1 AND in_bin" for rank in ranks.values())
    )
    target_bins = materialize_summary(histogram.where(contains_percentile))

    value_counts = summarize(
        join_lookup(binned, target_bins, ["group_key", "bin"], "inner"),
        ["group_key", "bin", "size", "below", value_col],
        repeats="sum(copies)",
    )
    value_counts = derive(
        value_counts,
        reached=f"below + sum(repeats) OVER (PARTITION BY group_key, bin ORDER BY {value_col})",
    )
    percentile_exprs = {
        name: f"min(IF(reached >= {rank}, {value_col}, NULL))"
        for name, rank in ranks.items()
    }
    groups = summarize(value_counts, ["group_key", "size"], **percentile_exprs)
    return groups.select("group_key.*", "size", *percentiles)
