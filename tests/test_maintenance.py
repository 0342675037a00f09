"""Tests that shipments and revenue match the change log regardless of batching or interruptions."""

import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ratewright import Tables, settings
from ratewright.plans.maintenance import (
    lookup_refresh,
    revenue_incremental_refresh,
    shipment_merge,
)
from tests.support import (
    Stop,
    add_file,
    assert_matches_reference_sql,
    make_change_event,
    make_rate_line,
    filter_runs_by_scan_path,
    recording_runs,
    recording_writes,
    collect_rows,
    session_settings,
    shipment,
    stopping_before_write,
    list_parquet_files,
    write_tables,
)


@pytest.mark.parametrize("job", [shipment_merge, revenue_incremental_refresh])
def test_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path, in_sections, job
):
    tables = Tables.open(spark, awkward_dir)
    for batch_filter in (
        "change_ts >= TIMESTAMP_NTZ '2024-03-10'",
        "true",
        "op = 'delete'",
    ):
        batch_tables = tables.using(
            shipment_change=tables.shipment_change.where(batch_filter)
        )
        result_df = job(spark, batch_tables, tmp_path)
    assert_matches_reference_sql(result_df, job.__name__, awkward_dir)


@pytest.fixture
def day_on_the_threshold(tmp_path):
    """Write tables where a change adds seller 1's 71st pickup of a day; seller 2 is unaffected."""
    return write_tables(
        tmp_path / "source",
        shipment=[
            shipment(f"FMP{n:04d}", seller_id=1 if n < 70 else 2) for n in range(71)
        ],
        shipment_change=[make_change_event(7, datetime(2024, 3, 1), "FMP-NEW")],
        rate_card=[make_rate_line()],
    )


def test_refresh_writes_only_affected_parcels(spark, day_on_the_threshold, tmp_path):
    revenue_incremental_refresh(spark, day_on_the_threshold, tmp_path)

    refresh_dir = tmp_path / "refreshed_revenue"
    update_df = spark.read.parquet(
        str(refresh_dir / "revenue_fact" / "0000000001-update")
    )
    repriced = collect_rows(
        update_df.where("NOT clears_key"), "seller_id", "first_mile_revenue"
    )
    assert repriced == [(1, 4.0)] * 71
    assert collect_rows(
        spark.read.parquet(str(refresh_dir / "applied_changes" / "*")), "change_id"
    ) == [(7,)]


def test_refresh_recovers_from_repeated_failures(spark, day_on_the_threshold, tmp_path):
    for failing_path in (
        "revenue_fact/0000000000",
        "revenue_fact/0000000001",
        "applied_changes",
    ):
        with stopping_before_write(failing_path), pytest.raises(Stop):
            revenue_incremental_refresh(spark, day_on_the_threshold, tmp_path)
    result_df = revenue_incremental_refresh(spark, day_on_the_threshold, tmp_path)
    assert_matches_reference_sql(
        result_df, "revenue_incremental_refresh", day_on_the_threshold
    )


@pytest.mark.parametrize("job", [shipment_merge, revenue_incremental_refresh])
def test_batch_io_is_proportional_to_changed_data(spark, tmp_path, in_sections, job):
    parcels = [shipment(f"FMP{n:04d}", seller_id=n) for n in range(200)]
    source = write_tables(
        tmp_path / "source", shipment=parcels, rate_card=[make_rate_line()]
    )
    add_file(
        source,
        "shipment_change",
        [make_change_event(1, datetime(2024, 3, 1), "FMP0001")],
    )
    job(spark, source, tmp_path / "out")
    files_before = list_parquet_files(tmp_path / "out")
    job(spark, source, tmp_path / "out")
    assert list_parquet_files(tmp_path / "out") == files_before

    add_file(
        source,
        "shipment_change",
        [make_change_event(2, datetime(2024, 3, 2), "FMP0001", status="lost")],
    )
    with recording_writes() as written_dfs:
        job(spark, source, tmp_path / "out")
    files_read = {
        Path(urlparse(file).path) for df in written_dfs for file in df.inputFiles()
    }
    assert 0 < len(files_read & files_before) <= len(files_before) / 4


def test_refresh_computes_each_shipment_subset_once(
    spark, day_on_the_threshold, tmp_path
):
    with recording_runs() as runs:
        revenue_incremental_refresh(spark, day_on_the_threshold, tmp_path)
    # One scan each for changed parcels, IDs on days that cross a threshold, and those IDs' rows.
    assert len(filter_runs_by_scan_path("/shipment_state/0000000000", runs)) == 3


def test_refresh_broadcasts_small_sets_of_days_and_indirectly_affected_ids(
    spark, day_on_the_threshold, plan_of
):
    source = day_on_the_threshold
    other_ids = {n: f"FMP-OTHER-{n}" for n in range(10, 5000)}
    add_file(
        source,
        "shipment",
        [shipment(tracking_id, seller_id=n) for n, tracking_id in other_ids.items()],
    )
    changes = [
        make_change_event(n, datetime(2024, 3, 1), tracking_id, op="delete")
        for n, tracking_id in other_ids.items()
    ]
    add_file(source, "shipment_change", changes)
    # The full set of seller-days, the changed days and the changed IDs each exceed this threshold.
    low_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with session_settings(spark, low_broadcast_conf), recording_writes() as written_dfs:
        revenue_incremental_refresh(spark, source)

    initial_pricing_df = filter_runs_by_scan_path("/rate_card.", written_dfs)[0]
    assert "Exchange hashpartitioning(seller_id" not in plan_of(initial_pricing_df)
    _, by_day_df, by_id_df = filter_runs_by_scan_path(
        "/shipment_state/0000000000", written_dfs
    )
    for subset_df in (by_day_df, by_id_df):
        assert re.findall(r"\w+Join", plan_of(subset_df)) == ["BroadcastHashJoin"]


@pytest.mark.parametrize("small_input_bytes", [0, settings.SMALL_INPUT_BYTES.default])
def test_indirectly_affected_parcel_is_repriced_with_all_rows_and_readings(
    spark, day_on_the_threshold, small_input_bytes
):
    source = day_on_the_threshold
    change_ts = datetime(2024, 3, 2)
    null_seller_day = {"seller_id": None, "origin_ts": None}
    ids = ["FMP0001", "FMP0001", "FMP-GONE", "", None]
    add_file(
        source,
        "shipment",
        [shipment(tracking_id, **null_seller_day) for tracking_id in ids],
    )
    for table, values in (
        ("weight_estimate", {"volumetric_weight_g": 700}),
        ("air_hops", {"air_hops": 1, "carrier": "FSD"}),
    ):
        add_file(
            source,
            table,
            [
                {"tracking_id": tracking_id, **values}
                for tracking_id in [*ids, "FMP-NEW"]
            ],
        )
    changes = [
        make_change_event(8, change_ts, "FMP-GONE", op="delete"),
        make_change_event(9, change_ts, "", **null_seller_day),
    ]
    add_file(source, "shipment_change", changes * 2)

    with session_settings(
        spark, {settings.SMALL_INPUT_BYTES.key: str(small_input_bytes)}
    ):
        result_df = revenue_incremental_refresh(spark, source)
    assert_matches_reference_sql(result_df, "revenue_incremental_refresh", source)


def test_lookup_refresh_handles_partial_batches_and_recovers_from_failure(
    spark, awkward_dir, tmp_path
):
    tables = Tables.open(spark, awkward_dir)
    batch_tables = tables.using(
        weight_estimate_late=tables.weight_estimate_late.where("reading_id % 2 = 1"),
        air_hops_late=tables.air_hops_late.where("routing_id % 3 = 0"),
    )
    lookup_refresh(spark, batch_tables, tmp_path)
    with stopping_before_write("applied_lookups"), pytest.raises(Stop):
        lookup_refresh(spark, tables, tmp_path)
    lookup_refresh(spark, tables, tmp_path)
    files_before = list_parquet_files(tmp_path)
    assert_matches_reference_sql(
        lookup_refresh(spark, batch_tables, tmp_path), "lookup_refresh", awkward_dir
    )
    assert list_parquet_files(tmp_path) == files_before


def test_first_late_reading_replaces_charge_and_second_adds_to_it(spark, tmp_path):
    reading = {"tracking_id": "FMP-LATE", "volumetric_weight_g": 1200}
    source = write_tables(
        tmp_path / "source",
        shipment=[shipment("FMP-LATE"), shipment("FMP-OTHER")],
        weight_estimate_late=[
            {"reading_id": reading_id, **reading} for reading_id in (1, 1, 2)
        ],
        rate_card=[
            make_rate_line(),
            make_rate_line(bucket_min_g=1000, forward_rate=55),
        ],
    )
    revenue = collect_rows(
        lookup_refresh(spark, source, tmp_path), "tracking_id", "forward_revenue"
    )
    assert sorted(revenue) == [("FMP-LATE", 110), ("FMP-OTHER", 40)]
    update_df = spark.read.parquet(
        str(tmp_path / "lookup_refresh/revenue_fact/0000000001-update")
    )
    assert collect_rows(update_df, "tracking_id") == [("FMP-LATE",)]
