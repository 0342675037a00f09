"""Streaming jobs that track parcel state from the shipment change log."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import times
from ratewright.functions.sql import all_of, is_in
from ratewright.operators.changes import (
    IS_DELETE,
    STATUS_COLUMNS,
    get_latest_states,
    one_change_per_moment,
)
from ratewright.operators.enrichment import PARCEL_KEY
from ratewright.operators.frames import derive, summarize
from ratewright.operators.impact import filter_by_parcels
from ratewright.operators.ordering import (
    apply_window_by_group,
    make_neighbour_transform,
)
from ratewright.sources.schemas import PARCEL, SHIPMENT_CHANGE
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables
from ratewright.streaming.runner import BatchLog, StreamFolder

IS_LATE = "(arrived_ts - change_ts > INTERVAL 24 HOUR)"
HOURLY_COUNTS_SCHEMA = "hour_start timestamp_ntz, op string, status string, timely_changes bigint, late_changes bigint"

IS_MOVING = all_of(
    f"NOT {IS_DELETE}",
    is_in("status", "in_transit", "out_for_delivery", "rto_in_transit"),
)
INACTIVITY_TIMEOUT = "INTERVAL 48 HOUR"
STALL_SCHEMA = (
    "tracking_id string, silent_since timestamp_ntz, status string, resumed_ts timestamp_ntz, "
    "ended_on date"
)

# Alerts are partitioned by the date the stall ended. Open alerts use the maximum date as a sentinel.
ENDED_ON = f"coalesce(DATE(resumed_ts), {times.date_literal(date.max)})"


def stream_latest_state(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each parcel's latest state by upserting from the change log.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore a parcel.
    """
    states = get_latest_states(
        Tables.open(spark, source).stream("shipment_change").drop("arrived_ts")
    )
    columns = ["tracking_id", "change_id", "change_ts", *PARCEL.names[1:]]
    stream_dir = StreamFolder(spark, output_dir, "latest_state")
    snapshot = stream_dir.keep_current(
        "parcels", states, PARCEL_KEY, "first_day", is_deletion=IS_DELETE
    )
    return snapshot.selectExpr(*columns)


def stream_status_counts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count changes per hour, operation and status, deduplicating redelivered events.

    Changes that arrive over 24 hours late are counted separately and written to ``late_changes``.
    """
    stream_dir = StreamFolder(spark, output_dir, "status_counts")
    late_changes = stream_dir.log("late_changes", SHIPMENT_CHANGE)
    counts = stream_dir.table(
        "hourly_counts", HOURLY_COUNTS_SCHEMA, ["hour_start"], dated_by="hour_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = stage(batch_df)
        late_changes.append(
            batch_id, changes.where("if_late IS NOT NULL").select("if_late.*")
        )
        increments = changes.selectExpr(
            "hour_start",
            "op",
            "status",
            "INT(if_late IS NULL)",
            "INT(if_late IS NOT NULL)",
        )
        updated_counts = summarize(
            counts.read(before=batch_id, among=changes.select("hour_start")).union(
                increments
            ),
            ["hour_start", "op", "status"],
            timely_changes="sum(timely_changes)",
            late_changes="sum(late_changes)",
        )
        counts.update(batch_id, updated_counts)

    raw_changes = Tables.open(spark, source).stream("shipment_change")
    projected_changes = raw_changes.selectExpr(
        "change_id",
        f"{times.hour_start('change_ts')} AS hour_start",
        "op",
        "status",
        f"IF({IS_LATE}, struct(*), NULL) AS if_late",
    )
    stream_dir.run(_deduplicate_stream(projected_changes), process_batch)
    return counts.read()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle. In a
    streaming query, ``now()`` is the recorded batch timestamp, so it identifies the micro-batch.
    """
    aggregated = summarize(
        derive(stream_df, batch_ts="now()"),
        stream_df.columns,
        is_first="min(batch_ts) = max(batch_ts)",
    )
    return aggregated.where("is_first").drop("is_first")


def stream_stalled_parcels(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Raise alerts for moving parcels with no change for over 48 hours and record when they resume.

    The event-time clock is the latest change timestamp seen so far. Each batch re-evaluates parcels
    with new changes, which may retract an alert, and parcels whose timeout expires in that batch.
    It reads the log only back to a horizon: 48 hours before the earlier of the batch's oldest change
    and the previous clock. Any relevant stall that began before the horizon already has an alert,
    which is used in place of the original change.
    """
    changes = (
        Tables.open(spark, source).stream("shipment_change").select(*STATUS_COLUMNS)
    )
    stream_dir = StreamFolder(spark, output_dir, "stalled_parcels")
    change_log = stream_dir.table(
        "changes", changes.schema, key=[], dated_by="change_ts"
    )
    alert_key = ["tracking_id", "silent_since", "ended_on"]
    alerts = stream_dir.table("alerts", STALL_SCHEMA, alert_key, dated_by="ended_on")
    clock_log = stream_dir.log(
        "clock", ", ".join(f"{name} timestamp_ntz" for name in BatchTimes._fields)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes = change_log.update(batch_id, batch_df)
        if not (bounds := _advance_clock(clock_log, batch_id, new_changes)):
            return
        recent_changes = change_log.read(since=bounds.horizon).where(
            f"change_ts >= {bounds.horizon}"
        )
        timeout_expires = f"change_ts + {INACTIVITY_TIMEOUT} BETWEEN {bounds.last_clock} AND {bounds.clock}"
        candidates = new_changes.union(
            recent_changes.where(all_of(IS_MOVING, timeout_expires))
        )
        affected_parcels = stage(candidates.select(*PARCEL_KEY).distinct())
        prior_alerts = filter_by_parcels(
            alerts.read(before=batch_id, since=bounds.horizon), affected_parcels
        )
        prior_alerts = prior_alerts.where(
            f"resumed_ts IS NULL OR resumed_ts >= {bounds.horizon}"
        )
        synthetic_changes = derive(
            prior_alerts, change_ts="silent_since", change_id="0L", op="'upsert'"
        )
        before_horizon = synthetic_changes.where(
            f"change_ts < {bounds.horizon}"
        ).select(*STATUS_COLUMNS)
        history = filter_by_parcels(recent_changes, affected_parcels).unionByName(
            before_horizon
        )
        alerts.update(
            batch_id, _detect_stalls(history, bounds.clock), cleared=prior_alerts
        )

    stream_dir.run(changes, process_batch)
    return alerts.read().drop("ended_on")


class BatchTimes(NamedTuple):
    """Event-time bounds of a micro-batch, as SQL literals."""

    clock: str
    last_clock: str
    horizon: str


def _advance_clock(
    clock_log: BatchLog, batch_id: int, new_changes: DataFrame
) -> BatchTimes | None:
    """Store the batch's time bounds as one row and return them, or None until a change has arrived."""
    previous_clock = clock_log.of(batch_id - 1).selectExpr(
        "clock AS moment", "clock AS last_clock"
    )
    bounds = summarize(
        previous_clock.union(new_changes.selectExpr("change_ts", "NULL")),
        [],
        clock="max(moment)",
        last_clock="coalesce(max(last_clock), max(moment))",
        horizon=f"min(moment) - {INACTIVITY_TIMEOUT}",
    )
    stored_bounds = clock_log.append(batch_id, bounds)
    timestamps = stored_bounds.selectExpr(
        *(f"STRING({name})" for name in BatchTimes._fields)
    ).first()
    return (
        BatchTimes(*(f"TIMESTAMP_NTZ '{ts}'" for ts in timestamps))
        if all(timestamps)
        else None
    )


def _detect_stalls(changes: DataFrame, clock: str) -> DataFrame:
    with_next_change = apply_window_by_group(
        changes,
        PARCEL_KEY,
        ["change_ts"],
        untie=one_change_per_moment,
        step=make_neighbour_transform("next", ["change_ts"], 1),
    )
    gaps = derive(
        with_next_change.where(IS_MOVING),
        silent_since="change_ts",
        resumed_ts="next.change_ts",
    )
    exceeds_timeout = (
        f"coalesce(resumed_ts, {clock}) - silent_since > {INACTIVITY_TIMEOUT}"
    )
    return derive(gaps.where(exceeds_timeout), ended_on=ENDED_ON)
