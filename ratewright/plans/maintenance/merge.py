"""Merge the change log into a persisted shipment state table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.operators.changes import (
    get_latest_changes,
    states_to_shipments,
    filter_newer_changes,
)
from ratewright.operators.frames import derive
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.schemas import PARCEL, SHIPMENT_CHANGE
from ratewright.sources.storage import resolve_output_dir, short_lived_scratch, stage
from ratewright.sources.tables import Source, Tables

CHANGE_METADATA_COLUMNS = ["op", "change_ts", "change_id"]


def open_shipment_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of shipments and the metadata of their last applied change, if any.

    Deleted parcels are kept as tombstones so that late-arriving older changes cannot restore them.
    """
    schema = StructType(
        PARCEL.fields + [SHIPMENT_CHANGE[name] for name in CHANGE_METADATA_COLUMNS]
    )
    path = f"{folder}/shipment_state"
    return KeyedTable(spark, path, schema, key=["tracking_id"], sorted_by=["origin_ts"])


def to_initial_states(shipments: DataFrame) -> DataFrame:
    return derive(shipments, **dict.fromkeys(CHANGE_METADATA_COLUMNS, "NULL"))


def shipment_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the shipment state table and return the merged shipments.

    The first run writes the initial snapshot. Each run reads only the sections containing changed
    parcels and writes only parcels whose latest change is newer than the stored one. Reruns are
    therefore cheap and idempotent, and the log can be split into arbitrary batches.
    """
    tables = Tables.open(spark, source)
    state_table = open_shipment_state_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    changes = tables.shipment_change
    if state_table.latest_version() is None:
        state_table.write_snapshot(0, to_initial_states(tables.shipment))
    version = state_table.next_version()
    updates = get_latest_changes(changes)
    with short_lived_scratch():
        # The first batch needs no filtering: every change is newer than the initial snapshot.
        if version > 1:
            current_states = state_table.read(among=changes.select("tracking_id"))
            changes = updates = stage(filter_newer_changes(updates, current_states))
        if not changes.isEmpty():
            state_table.update(version, updates)
    return states_to_shipments(state_table.read())
