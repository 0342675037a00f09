"""Tests that the approximate jobs match exact results within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ratewright.operators import heavy_hitters
from ratewright.plans.audits import approx_weight_quantiles
from ratewright.plans.intake import approx_source_profile
from ratewright.plans.network import approx_heavy_lanes
from ratewright.plans.sellers import approx_seller_reach
from tests.support import run_duckdb_query, collect_rows, shipment, write_tables


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_source_profile_is_within_error_bounds(spark, source):
    shipments = run_duckdb_query(source, "SELECT * FROM shipment")
    profile = collect_rows(approx_source_profile(spark, source))
    assert sorted(name for name, *_ in profile) == sorted(shipments.column_names)
    for name, row_count, null_count, approx_distinct in profile:
        assert (row_count, null_count) == (len(shipments), shipments[name].null_count)
        exact_distinct = len(shipments[name].drop_null().unique())
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.03)


def test_seller_reach_is_within_error_bounds(spark, source, tmp_path):
    bookings = run_duckdb_query(
        source,
        """
        SELECT seller_id, date_trunc('week', created_ts)::DATE AS week_start, list(dest_pin)
        FROM $billable_shipments
        WHERE seller_id IS NOT NULL AND dest_pin IS NOT NULL AND created_ts IS NOT NULL
        GROUP BY ALL
        """,
    )
    weekly_pins = defaultdict(
        list, {(seller, week): pins for seller, week, pins in collect_rows(bookings)}
    )
    reach = collect_rows(approx_seller_reach(spark, source, tmp_path))
    assert sorted(row[:2] for row in reach) == sorted(weekly_pins)
    for seller, week, row_count, weekly_reach, four_week_reach in reach:
        four_week_pins = {
            pin
            for lag in range(4)
            for pin in weekly_pins[seller, week - timedelta(weeks=lag)]
        }
        assert row_count == len(weekly_pins[seller, week])
        assert weekly_reach == pytest.approx(
            len(set(weekly_pins[seller, week])), rel=0.05
        )
        assert four_week_reach == pytest.approx(len(four_week_pins), rel=0.05)
    assert spark.read.parquet(str(tmp_path / "weekly_pin_sketches")).count() == len(
        reach
    )


def test_weight_quantiles_are_within_rank_error_bounds(spark, source):
    sorted_weights_sql = """
        SELECT seller_id, list_sort(list(estimated_weight_g))
        FROM $weighed_shipments WHERE estimated_weight_g > 0 GROUP BY ALL
    """
    weights = dict(collect_rows(run_duckdb_query(source, sorted_weights_sql)))
    seller_quantiles = collect_rows(approx_weight_quantiles(spark, source))
    assert len(seller_quantiles) == len(weights)
    for seller, count, *quantiles in seller_quantiles:
        assert count == len(weights[seller])
        for probability, grams in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(weights[seller], grams) + 1
            max_rank = bisect_right(weights[seller], grams)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.002 * count - 1
                <= probability * count
                <= max_rank + 0.002 * count + 1
            )


def assert_heavy_lanes(spark, source, share: float) -> None:
    lanes = run_duckdb_query(
        source, "SELECT source_pin, dest_pin FROM $billable_shipments"
    ).drop_null()
    exact_counts = Counter(collect_rows(lanes))
    max_error = share * len(lanes) / 2
    approx_counts = {
        (src, dst): count
        for src, dst, count in collect_rows(approx_heavy_lanes(spark, source, share))
    }
    assert {
        lane for lane, count in exact_counts.items() if count >= 2 * max_error
    } <= set(approx_counts)
    for lane, count in approx_counts.items():
        assert (
            max(max_error, exact_counts[lane] - max_error)
            <= count
            <= exact_counts[lane]
        )


def test_heavy_lanes_are_within_error_bounds(spark, source):
    assert_heavy_lanes(spark, source, share=0.0002)


def test_heavy_lanes_are_within_error_bounds_after_repeated_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(heavy_hitters, "BUFFERED_ROWS", 1)
    rng = random.Random(0)
    rows = [
        shipment(dest_pin=int(rng.paretovariate(0.4)) % 10**6) for _ in range(70_000)
    ]
    assert_heavy_lanes(
        spark, write_tables(tmp_path, files=2, shipment=rows), share=0.02
    )
