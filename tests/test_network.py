"""Tests for the iterative jobs against brute-force Python reference implementations."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean, median_low

import pytest

from ratewright.operators import effects
from ratewright.plans.network import (
    delay_attribution,
    fastest_city_routes,
    return_chains,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    shipment,
    write_tables,
)


def compute_reference_routes(source) -> list[tuple]:
    trips = run_duckdb_query(
        source,
        """
        WITH cities AS (SELECT pin, min(upper(trim(city, ' '))) AS city FROM geo GROUP BY ALL)
        SELECT a.city AS origin, b.city AS target,
            list((epoch_us(delivered_ts) - epoch_us(dispatch_ts)) // 1000000)
        FROM shipment JOIN cities AS a ON a.pin = source_pin JOIN cities AS b ON b.pin = dest_pin
        WHERE carrier = 'FSD' AND delivered_ts > dispatch_ts AND a.city <> b.city
        GROUP BY ALL HAVING count(*) >= 3
        """,
    )
    lane_seconds = {
        (origin, target): median_low(durations)
        for origin, target, durations in collect_rows(trips)
    }
    cities = {city for lane in lane_seconds for city in lane}
    shortest_paths = {lane: (seconds, 1) for lane, seconds in lane_seconds.items()}
    for via, origin, target in product(cities, repeat=3):
        if (
            origin != target
            and (origin, via) in shortest_paths
            and (via, target) in shortest_paths
        ):
            candidate = tuple(
                map(sum, zip(shortest_paths[origin, via], shortest_paths[via, target]))
            )
            shortest_paths[origin, target] = min(
                candidate, shortest_paths.get((origin, target), candidate)
            )
    return [
        (*pair, *route, lane_seconds.get(pair))
        for pair, route in shortest_paths.items()
    ]


def test_routes_match_reference_on_sample_data(spark, sample_dir):
    routes_df = fastest_city_routes(spark, sample_dir)
    assert_same_rows(collect_rows(routes_df), compute_reference_routes(sample_dir))


def test_routes_match_reference_on_edge_cases(spark, awkward_dir, as_if_large):
    routes_df = fastest_city_routes(spark, awkward_dir)
    assert_same_rows(collect_rows(routes_df), compute_reference_routes(awkward_dir))


def test_routes_prefer_faster_multi_hop_paths_and_break_ties_by_fewest_legs(
    spark, tmp_path
):
    start = datetime(2024, 1, 1)
    lane_seconds = {(pin, pin + 1): 10 for pin in range(11)} | {
        (0, 11): 111,
        (0, 2): 20,
        (11, 0): 0.5,
    }
    trips = [
        shipment(source_pin=src, dest_pin=dst, dispatch_ts=start)
        | {"delivered_ts": start + timedelta(seconds=duration)}
        for (src, dst), duration in lane_seconds.items()
    ]
    geo = [{"pin": pin, "pin_key": pin, "city": f"C{pin}"} for pin in range(12)]
    source = write_tables(tmp_path, shipment=trips * 3, geo=geo)

    routes = collect_rows(fastest_city_routes(spark, source))
    assert ("C0", "C11", 110, 10, 111) in routes
    assert_same_rows(routes, compute_reference_routes(source))


def test_return_chains_resolves_deep_chains_and_flags_cycles_and_descendants(
    spark, tmp_path
):
    parents = {f"CHAIN-{depth}": f"CHAIN-{depth - 1}" for depth in range(70)}
    parents |= {f"LOOP-{index}": f"LOOP-{(index + 1) % 4}" for index in range(4)}
    parents |= {"TAIL-1": "LOOP-0", "TAIL-2": "TAIL-1", "ITSELF": "ITSELF"}
    rows = [shipment(parcel, merchant_ref=parent) for parcel, parent in parents.items()]

    expected = [(f"CHAIN-{depth}", "CHAIN-0", depth, 70, False) for depth in range(70)]
    expected += [
        (parcel, None, None, None, True) for parcel in parents if parcel[0] in "LT"
    ]
    expected += [("ITSELF", "ITSELF", 0, 1, False)]
    assert_same_rows(
        collect_rows(return_chains(spark, write_tables(tmp_path, shipment=rows))),
        expected,
    )


def compute_reference_delays(source, num_iterations: int) -> list[tuple]:
    trips = run_duckdb_query(
        source,
        """
        SELECT seller_id AS seller, delivery_hub_id AS hub,
            (epoch_us(delivered_ts) - epoch_us(created_ts)) / 86400e6 AS days
        FROM $billable_shipments
        WHERE seller IS NOT NULL AND hub IS NOT NULL AND days BETWEEN 0 AND 60
        """,
    ).to_pylist()
    global_mean = fmean(trip["days"] for trip in trips)
    level_effects, counts = defaultdict(float), {}
    for factor, other_factor in [("seller", "hub"), ("hub", "seller")] * num_iterations:
        residuals = defaultdict(list)
        for trip in trips:
            residuals[factor, trip[factor]].append(
                trip["days"]
                - global_mean
                - level_effects[other_factor, trip[other_factor]]
            )
        for level, values in residuals.items():
            level_effects[level], counts[level] = sum(values) / (len(values) + 10), len(
                values
            )
    return [
        (*level, count, global_mean + level_effects[level])
        for level, count in counts.items()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_delay_attribution_matches_reference(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_same_rows(
        collect_rows(delay_attribution(spark, source)),
        compute_reference_delays(source, 10),
    )


def test_delay_attribution_with_too_many_hubs_to_broadcast(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(effects, "BROADCAST_LEVELS", 0)
    delays_df = delay_attribution(spark, awkward_dir, sweeps=3)
    assert_same_rows(collect_rows(delays_df), compute_reference_delays(awkward_dir, 3))
