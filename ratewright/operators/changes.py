"""Process the shipment change log, whose events can be late, duplicated or out of order.

Changes are ordered only by ``change_ts``, with ``change_id`` as the tiebreaker, so results do not
depend on arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.sources.schemas import PARCEL

CHANGE_ORDER = "struct(change_ts, change_id)"
IS_DELETE = "(op <=> 'delete')"

# Columns needed to track a parcel's status history.
STATUS_COLUMNS = ["tracking_id", "change_ts", "change_id", "op", "status"]


def _get_latest_per_key(
    changes: DataFrame, keys: list[str], **extra_aggs: str
) -> DataFrame:
    value_cols = ", ".join(name for name in changes.columns if name not in keys)
    latest = summarize(
        changes,
        keys,
        newest=f"max_by(struct({value_cols}), {CHANGE_ORDER})",
        **extra_aggs,
    )
    return latest.select(*keys, "newest.*", *extra_aggs)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each parcel, including deletes."""
    return _get_latest_per_key(changes, ["tracking_id"])


def get_latest_states(stream: DataFrame) -> DataFrame:
    """Return the latest change per parcel in a stream, with an immutable ``first_day`` column.

    ``first_day`` is the date of the parcel's earliest change in the first micro-batch containing
    it, so it can be used to partition stored rows. In a streaming query, ``now()`` is the recorded
    batch timestamp.
    """
    first_day = "DATE(min(struct(batch_ts, change_ts)).change_ts)"
    timestamped = derive(stream, batch_ts="now()")
    return _get_latest_per_key(timestamped, ["tracking_id"], first_day=first_day).drop(
        "batch_ts"
    )


def one_change_per_moment(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by parcel and timestamp, keeping the highest ``change_id``."""
    return _get_latest_per_key(changes, ["tracking_id", "change_ts"])


def filter_newer_changes(latest_changes: DataFrame, states: DataFrame) -> DataFrame:
    """Keep changes that are newer than the parcel's stored change in ``states``, if it has one."""
    stored = states.where("change_id IS NOT NULL").selectExpr(
        "tracking_id", f"{CHANGE_ORDER} AS held"
    )
    joined = latest_changes.join(stored, "tracking_id", "left")
    return joined.where(f"held IS NULL OR {CHANGE_ORDER} > held").drop("held")


def states_to_shipments(
    states: DataFrame, columns: Sequence[str] = PARCEL.names
) -> DataFrame:
    """Convert parcel states to shipment rows, dropping deleted parcels."""
    return states.where(f"NOT {IS_DELETE}").selectExpr(*columns)


def apply_changes(shipments: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply each parcel's latest change as an upsert or delete, replacing all its shipment rows."""
    unchanged = join_lookup(
        shipments, latest_changes.select("tracking_id"), ["tracking_id"], "anti"
    )
    return unchanged.selectExpr(*PARCEL.names).unionByName(
        states_to_shipments(latest_changes)
    )
