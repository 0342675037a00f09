"""Tests that skew-handling operators match standard Spark results and balance partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ratewright import settings
from ratewright.operators.joins import (
    join_dimension,
    join_lookup,
    join_many_to_many,
    prefilter_lookup,
)
from ratewright.operators.ordering import (
    apply_window_by_group,
    make_neighbour_transform,
    with_running_total,
)
from ratewright.operators.percentiles import compute_exact_percentiles
from ratewright.operators.sizing import find_hot_keys
from tests.support import assert_same_rows, collect_rows, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def numbers(spark, num_rows: int, *exprs: str) -> DataFrame:
    return spark.range(0, num_rows, 1, 16).selectExpr(*exprs)


def compute_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 10 = 0 THEN id WHEN id % 10 > 2 THEN 6 END"
    return numbers(spark, 2000, f"{key_expr} AS k", "id")


@pytest.fixture
def lookup(spark):
    return numbers(spark, 60, "nullif(id DIV 2, 1) AS k", "id AS found")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert find_hot_keys(skewed, ["k"]) == {"6", ""}
    salted_df = join_lookup(skewed, lookup, ["k"], how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup, "k", how))
    )


def test_join_lookup_spreads_hot_key_across_partitions(spark, skewed, lookup):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert compute_max_partition_fraction(skewed.join(lookup, "k", "left")) > 0.7
        assert compute_max_partition_fraction(join_lookup(skewed, lookup, ["k"])) < 0.3


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_many_to_many_handles_lookup_side_skew(spark, skewed, how):
    left_df = numbers(spark, 30, "id AS k")
    skewed_lookup_df = skewed.dropna()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_many_to_many(
            left_df, [skewed_lookup_df], "k", how, hot=frozenset()
        )
        assert compute_max_partition_fraction(joined_df) < 0.3
        assert_same_rows(
            collect_rows(joined_df),
            collect_rows(left_df.join(skewed_lookup_df, "k", how)),
        )


def test_dimension_over_size_limit_is_not_broadcast(spark, skewed, lookup, plan_of):
    with session_settings(spark, {settings.DIMENSION_BYTES.key: "0"}):
        joined_df = join_dimension(skewed, lookup, ["k"])
    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(join_dimension(skewed, lookup, ["k"]))
    )


def test_large_lookup_is_prefiltered_only_by_small_key_set(spark):
    lookup_df = numbers(spark, 10_000, "id AS k")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert (
            prefilter_lookup(lookup_df, numbers(spark, 10, "id DIV 2 AS k")).count()
            == 5
        )
        assert prefilter_lookup(lookup_df, numbers(spark, 5000, "id AS k")) is lookup_df


@pytest.mark.parametrize("offset", [-1, 1])
def test_lag_and_lead_cross_slice_boundaries_in_hot_group(skewed, offset):
    transform = make_neighbour_transform("near", ["id"], offset)
    actual_df = apply_window_by_group(
        skewed, ["k"], ["id"], untie=lambda df: df, step=transform
    )
    expected_df = skewed.selectExpr(
        "id", f"lead(id, {offset}) OVER (PARTITION BY k ORDER BY id)"
    )
    assert_same_rows(
        collect_rows(actual_df.selectExpr("id", "near.id AS near")),
        collect_rows(expected_df),
    )


def test_running_total_continues_across_slices(spark):
    totals_df = with_running_total(numbers(spark, 500, "id + 1 AS n"), ["n"], "n")
    assert sorted(collect_rows(totals_df)) == [
        (n, n, n * (n + 1) // 2, 125250) for n in range(1, 501)
    ]


@pytest.mark.parametrize("bin_width", [1, 7, 10**6])
def test_percentiles_are_independent_of_bin_width(spark, bin_width):
    df = numbers(spark, 201, "IF(id = 200, 'one', NULL) AS k", "id DIV 2 - 20 AS n")
    percentiles_df = compute_exact_percentiles(
        df, ["k"], "n", {"p1": 1, "p50": 50, "p100": 100}, bin_width
    )
    assert_same_rows(
        collect_rows(percentiles_df), [(None, 200, -20, 29, 79), ("one", 1, 80, 80, 80)]
    )


def test_hot_key_count_is_uncapped_given_enough_partitions(spark):
    df = numbers(spark, 1500 * 50, "id % 1500 AS k")
    assert find_hot_keys(df, ["k"]) == set()
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "400",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, many_partitions_conf):
        assert len(find_hot_keys(df, ["k"])) == 1500
