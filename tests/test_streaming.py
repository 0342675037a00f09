"""Streams resume after a stop, and late rows correct what was stored before."""

import os
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from ratewright import settings, streaming
from ratewright.streaming.runner import ROCKSDB_STATE_CONF, StreamFolder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stop,
    add_file,
    assert_matches_reference_sql,
    make_change_event,
    make_rate_line,
    recording_reads,
    collect_rows,
    session_settings,
    shipment,
    list_parquet_files,
    write_tables,
)

NOON = datetime(2024, 3, 1, 12)


def hours_after_noon(count: float) -> datetime:
    return NOON + timedelta(hours=count)


def fail_before_commit():
    """Let a batch store all of its results, and stop before Spark has recorded it as done."""
    run = StreamFolder.run

    def interrupted(folder, stream, store):
        def store_and_stop(rows, batch):
            store(rows, batch)
            raise Stop

        run(folder, stream, store_and_stop)

    return mock.patch.object(StreamFolder, "run", interrupted)


@pytest.mark.parametrize("name", streaming.__all__)
def test_a_batch_that_runs_twice_loses_and_doubles_nothing(spark, tmp_path, name):
    job = getattr(streaming, name)
    tables = generate_edge_case_tables(seed=2)
    streamed = ["shipment", "shipment_change"]
    if job is streaming.stream_weight_match:
        streamed.append("weight_estimate")
    first_half = {table: tables[table][::2] for table in streamed}
    source = write_tables(tmp_path / "source", **tables | first_half)
    job(spark, source, tmp_path)

    for table in streamed:
        add_file(source, table, tables[table][1::2])
    with session_settings(spark, {settings.UPDATES_PER_SNAPSHOT.key: "0"}):
        with fail_before_commit(), pytest.raises(StreamingQueryException, match="Stop"):
            job(spark, source, tmp_path)
        assert_matches_reference_sql(job(spark, source, tmp_path), name, source)


@pytest.fixture
def feed(spark, tmp_path):
    """Add rows to a source table, let a job catch up, and give some columns of its result."""
    source = write_tables(tmp_path / "source", rate_card=[make_rate_line()])

    def catch_up(job, table: str, rows: list[dict], *columns: str) -> list[tuple]:
        add_file(source, table, rows)
        return sorted(collect_rows(job(spark, source, tmp_path), *columns))

    return catch_up


def test_an_older_change_does_not_revive_a_deleted_parcel(feed):
    def state_after(*changes):
        return feed(
            streaming.stream_latest_state, "shipment_change", changes, "change_id"
        )

    assert (
        state_after(
            make_change_event(1, hours_after_noon(0)),
            make_change_event(2, hours_after_noon(2), op="delete"),
        )
        == []
    )
    assert state_after(make_change_event(3, hours_after_noon(1))) == []
    assert state_after(make_change_event(4, hours_after_noon(2))) == [(4,)]


def test_a_deletion_takes_back_the_revenue_and_the_zone(feed):
    def zones_after(*changes):
        return feed(streaming.stream_zone_revenue, "shipment_change", changes)

    assert zones_after(make_change_event(1, hours_after_noon(0))) == [
        ("LOCAL", 1, 40, 0)
    ]
    assert zones_after(make_change_event(2, hours_after_noon(1), op="delete")) == []


def test_a_late_arrival_joins_two_loads(feed):
    def loads_after(*times):
        arrivals = [shipment(origin_ts=time) for time in times]
        return feed(
            streaming.stream_pickup_sessions,
            "shipment",
            arrivals,
            "first_ts",
            "parcels",
        )

    assert loads_after(hours_after_noon(0), hours_after_noon(2)) == [
        (hours_after_noon(0), 1),
        (hours_after_noon(2), 1),
    ]
    assert loads_after(hours_after_noon(1), hours_after_noon(-1)) == [
        (hours_after_noon(-1), 4)
    ]


def test_other_parcels_move_the_clock_and_a_late_change_withdraws_the_alert(feed):
    def alerts_after(*changes):
        return feed(
            streaming.stream_stalled_parcels, "shipment_change", changes, "silent_since"
        )

    moving = make_change_event(1, hours_after_noon(0), status="in_transit")
    assert (
        alerts_after(moving, make_change_event(2, hours_after_noon(48), "FMP-OTHER"))
        == []
    )
    assert alerts_after(make_change_event(3, hours_after_noon(49), "FMP-OTHER")) == [
        (hours_after_noon(0),)
    ]
    assert alerts_after(make_change_event(4, hours_after_noon(30))) == []


def test_a_late_change_is_set_aside_once(spark, feed, tmp_path):
    late = make_change_event(1, hours_after_noon(0), arrived_ts=hours_after_noon(25))
    for _ in range(2):
        counts = feed(
            streaming.stream_status_counts,
            "shipment_change",
            [late] * 3,
            "late_changes",
        )
    assert counts == [(1,)]
    side_table = spark.read.parquet(str(tmp_path / "status_counts" / "late_changes"))
    assert collect_rows(side_table, "change_id", "carrier") == [(1, "FSD")]


def test_a_file_that_looks_years_old_still_counts(spark, tmp_path):
    source = write_tables(tmp_path / "source", shipment=[shipment()])
    streaming.stream_seller_daily_volume(spark, source, tmp_path)
    add_file(source, "shipment", [shipment()])
    os.utime(source / "shipment.parquet" / "part-1.parquet", (10**9, 10**9))

    days = streaming.stream_seller_daily_volume(spark, source, tmp_path)
    assert collect_rows(days, "daily_volume") == [(2,)]


def test_state_goes_to_disk_and_the_session_is_left_as_it_was(spark, feed, tmp_path):
    feed(streaming.stream_seller_daily_volume, "shipment", [shipment()])
    assert list(
        (tmp_path / "seller_daily_volume" / "progress" / "state").rglob("*.changelog")
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_pickup_sessions,
        streaming.stream_stalled_parcels,
        streaming.stream_tier_alerts,
        streaming.stream_weight_match,
        streaming.stream_zone_revenue,
    ],
)
def test_a_batch_does_not_read_unrelated_history(spark, tmp_path, job):
    def deliver(parcels: dict[str, datetime]) -> None:
        add_file(
            source,
            "shipment",
            [shipment(name, origin_ts=at) for name, at in parcels.items()],
        )
        changes = [
            make_change_event(int(at.timestamp()), at, name)
            for name, at in parcels.items()
        ]
        add_file(source, "shipment_change", changes)

    source = write_tables(tmp_path / "source", rate_card=[make_rate_line()])
    deliver({f"FMP-WEEK-{ago}": NOON - timedelta(weeks=ago) for ago in range(20)})
    job(spark, source, tmp_path / "out")
    history = list_parquet_files(tmp_path / "out")
    run = StreamFolder.run

    def watched(folder, stream, store):
        with recording_reads() as opened:
            run(folder, stream, store)
        assert len(history) >= 20 and 0 < len(opened & history) <= 3

    deliver({"FMP-WEEK-0": hours_after_noon(0.5)})
    with mock.patch.object(StreamFolder, "run", watched):
        assert_matches_reference_sql(
            job(spark, source, tmp_path / "out"), job.__name__, source
        )


def test_a_load_that_lasts_for_weeks_is_still_found(feed):
    def loads_after(*counts):
        arrivals = [shipment(origin_ts=hours_after_noon(count)) for count in counts]
        return feed(
            streaming.stream_pickup_sessions,
            "shipment",
            arrivals,
            "first_ts",
            "parcels",
        )

    assert loads_after(*range(500)) == [(hours_after_noon(0), 500)]
    assert loads_after(500) == [(hours_after_noon(0), 501)]


def test_an_alert_that_is_older_than_the_horizon_is_closed_and_corrected(feed):
    def ends_after(*changes):
        return feed(
            streaming.stream_stalled_parcels, "shipment_change", changes, "resumed_ts"
        )

    moving = make_change_event(1, hours_after_noon(0), status="in_transit")
    assert ends_after(
        moving, make_change_event(2, hours_after_noon(900), "FMP-OTHER")
    ) == [(None,)]
    assert ends_after(make_change_event(3, hours_after_noon(901))) == [
        (hours_after_noon(901),)
    ]
    assert ends_after(make_change_event(4, hours_after_noon(400))) == [
        (hours_after_noon(400),)
    ]


def test_a_late_arrival_moves_the_moment_at_which_the_tier_was_reached(feed):
    def alerts_after(*counts):
        arrivals = [shipment(origin_ts=hours_after_noon(count)) for count in counts]
        return feed(
            streaming.stream_tier_alerts, "shipment", arrivals, "tier", "reached_ts"
        )

    assert alerts_after(*[0] * 69, 1, 2, 13) == [("BW_70_300", hours_after_noon(2))]
    assert alerts_after(-1, *[3] * 228) == [
        ("BW_70_300", hours_after_noon(1)),
        ("GTE_300", hours_after_noon(3)),
    ]


def test_a_collection_lies_in_four_windows(feed):
    paid = {"payment_type": "COD", "delivery_hub_id": 1}
    deliveries = [
        shipment(delivered_ts=hours_after_noon(-0.1), amount_collected=5, **paid),
        shipment(
            delivered_ts=hours_after_noon(0),
            amount_collected=20,
            payment_mode="POS",
            **paid,
        ),
    ]
    assert feed(streaming.stream_hub_collections, "shipment", deliveries) == [
        (1, hours_after_noon(-24), 1, 5, 0),
        *((1, hours_after_noon(start), 2, 25, 20) for start in (-18, -12, -6)),
        (1, hours_after_noon(0), 1, 20, 20),
    ]
