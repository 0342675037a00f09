"""Parcel status history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.changes import (
    IS_DELETE,
    STATUS_COLUMNS,
    one_change_per_moment,
)
from ratewright.operators.frames import derive, summarize
from ratewright.operators.ordering import apply_window_by_group, over
from ratewright.sources.storage import resolve_output_dir, write_table
from ratewright.sources.tables import Source, Tables

HISTORY_TABLE = "status_history"


def status_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``status_history`` with the validity intervals of each parcel's statuses.

    The table supports point-in-time queries to explain a bill. An interval ends when the status
    changes or the parcel is deleted, and ``valid_to`` is null while it is open.
    """
    intervals = build_status_history(Tables.open(spark, source).shipment_change)
    return write_table(
        intervals, f"{resolve_output_dir(spark, output_dir)}/{HISTORY_TABLE}"
    )


def build_status_history(changes: DataFrame) -> DataFrame:
    intervals = apply_window_by_group(
        changes.select(*STATUS_COLUMNS),
        ["tracking_id"],
        ["valid_from"],
        _to_open_intervals,
        _merge_intervals,
    )
    return intervals.where("NOT deleted").select(
        "tracking_id", "valid_from", "valid_to", "status", "changes"
    )


def _to_open_intervals(changes: DataFrame) -> DataFrame:
    return one_change_per_moment(changes).selectExpr(
        "tracking_id",
        f"{IS_DELETE} AS deleted",
        "status",
        "change_ts AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        "1 AS changes",
    )


def _merge_intervals(spans: DataFrame, partition: list[str]) -> DataFrame:
    """Close each open interval at the start of the next, merging the two if their state matches."""
    window = over(partition, ["valid_from"])
    state = "struct(deleted, status)"
    flagged = derive(
        spans,
        continues=f"lag(IF(valid_to IS NULL, {state}, NULL)) {window} <=> {state}",
        valid_to=f"coalesce(valid_to, lead(valid_from) {window})",
    )
    return summarize(
        derive(flagged, period=f"count_if(NOT continues) {window}"),
        [*partition, "period", "deleted", "status"],
        valid_from="min(valid_from)",
        valid_to="max_by(valid_to, valid_from)",
        changes="sum(changes)",
    )
