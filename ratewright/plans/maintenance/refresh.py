"""Incrementally refresh the revenue fact table from the change log."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import times
from ratewright.operators import fact, impact
from ratewright.operators.changes import (
    get_latest_changes,
    states_to_shipments,
    filter_newer_changes,
)
from ratewright.operators.enrichment import PARCEL_KEY
from ratewright.operators.frames import derive
from ratewright.operators.joins import join_lookup
from ratewright.operators.sizing import materialize_summary
from ratewright.operators.volumes import (
    SELLER_DAY_KEY,
    filter_above_lowest_tier,
    compute_daily_volumes,
    with_origin_date,
)
from ratewright.plans.maintenance.merge import (
    CHANGE_METADATA_COLUMNS,
    to_initial_states,
    open_shipment_state_table,
)
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.storage import resolve_output_dir, short_lived_scratch, stage
from ratewright.sources.tables import Source, Tables

VOLUMES_SCHEMA = (
    "seller_id bigint, origin_date date, volume_before bigint, daily_volume bigint"
)

# Columns that determine which seller-day volume a shipment counts towards, if any.
PICKUP_COLUMNS = ["tracking_id", "carrier", "seller_type", "seller_id", "origin_ts"]


def revenue_incremental_refresh(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed changes to the stored revenue fact table.

    The first run prices all shipments. Later runs reprice only changed parcels and those whose
    pickup price they affect. The result matches a full refresh on the merged shipments.
    """
    tables = Tables.open(spark, source)
    store = RevenueStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/refreshed_revenue"
    )
    with short_lived_scratch():
        if not store.is_built():
            store.build(tables)
        store.apply(tables.shipment_change, tables)
    return store.read()


class RevenueStore:
    """Versioned storage for the revenue fact table and its input shipments and volumes.

    All four tables share one version per batch of changes. The applied-changes table is written
    last and acts as the commit marker. An uncommitted version is overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.shipments = open_shipment_state_table(spark, folder)
        self.volumes = KeyedTable(
            spark, f"{folder}/seller_daily_volume", VOLUMES_SCHEMA, SELLER_DAY_KEY
        )
        self.fact = KeyedTable(
            spark, f"{folder}/revenue_fact", fact.FACT_SCHEMA, PARCEL_KEY
        )
        self.applied = KeyedTable(
            spark, f"{folder}/applied_changes", "change_id bigint", ["change_id"]
        )

    def is_built(self) -> bool:
        return self.fact.latest_version() is not None

    def read(self) -> DataFrame:
        return self.fact.read(before=self.applied.next_version())

    def build(self, tables: Tables) -> None:
        """Price all shipments and write the initial snapshots as version 0."""
        self.shipments.write_snapshot(0, to_initial_states(tables.shipment))
        volumes = derive(compute_daily_volumes(tables.shipment), volume_before="0")
        volumes = self.volumes.write_snapshot(0, volumes)
        # Stage the few busy days, or Spark uses the unfiltered size estimate and won't broadcast.
        busy_days = stage(filter_above_lowest_tier(volumes))
        self.fact.write_snapshot(0, fact.revenue_fact(tables, busy_days))

    def apply(self, changes: DataFrame, lookups: Tables) -> None:
        """Apply a batch of changes using the weights, geography and rate card in ``lookups``."""
        version = self.applied.next_version()
        applied = self.applied.read(among=changes.select("change_id"))
        pending = materialize_summary(
            join_lookup(changes, applied, ["change_id"], "anti")
        )
        if pending.isEmpty():
            return
        current_states = self.shipments.read(
            before=version, among=pending.select(*PARCEL_KEY)
        )
        current_states = stage(
            current_states.select(*PICKUP_COLUMNS, *CHANGE_METADATA_COLUMNS)
        )
        updates = self.shipments.update(
            version, filter_newer_changes(get_latest_changes(pending), current_states)
        )

        volumes = self.volumes.read(
            before=version,
            among=_select_seller_days(current_states).union(
                _select_seller_days(updates)
            ),
        )
        changed_volumes = impact.get_changed_volumes(
            states_to_shipments(current_states, PICKUP_COLUMNS), volumes, updates
        )
        changed_volumes = self.volumes.update(version, changed_volumes)
        # Staging lets Spark broadcast the threshold crossings and the IDs of indirectly affected
        # parcels even when the batch itself is too large to broadcast.
        crossings = stage(impact.filter_threshold_crossings(changed_volumes))
        candidates = self._on_crossing_days(crossings, version)
        affected = stage(impact.find_affected_parcels(candidates, updates, crossings))
        unchanged_ids = stage(affected.where("NOT in_change_log").select(*PARCEL_KEY))
        indirectly_affected = self.shipments.read(before=version, among=unchanged_ids)
        to_price = stage(
            states_to_shipments(indirectly_affected).union(states_to_shipments(updates))
        )

        busy_days = filter_above_lowest_tier(
            self.volumes.read(among=_select_seller_days(to_price))
        )
        repriced = fact.revenue_fact(lookups.using(shipment=to_price), busy_days)
        self.fact.update(version, repriced, cleared=affected)
        self.applied.update(version, pending.select("change_id").distinct())

    def _on_crossing_days(self, crossings: DataFrame, version: int) -> DataFrame:
        """Return shipments in the date range spanned by the volume threshold crossings.

        Reads nothing if there are no crossings. Otherwise, the sort order of the files lets the
        scan skip data outside the range.
        """
        min_date, max_date = crossings.selectExpr(
            "min(origin_date)", "max(origin_date)"
        ).first()
        shipments = states_to_shipments(self.shipments.read(before=version))
        if min_date is None:
            return shipments.limit(0)
        end = f"{times.midnight_literal(max_date)} + INTERVAL 1 DAY"
        return shipments.where(
            f"origin_ts >= {times.midnight_literal(min_date)} AND origin_ts < {end}"
        )


def _select_seller_days(shipments: DataFrame) -> DataFrame:
    return with_origin_date(shipments).select(*SELLER_DAY_KEY)
