"""Incremental refresh of the revenue fact table for late-arriving scanner readings and routings."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import fact
from ratewright.operators.enrichment import PARCEL_KEY
from ratewright.operators.impact import filter_by_parcels
from ratewright.operators.late_lookups import (
    LATE_LOOKUP_SCHEMA,
    LOOKUP_KEY,
    get_late_lookups,
    with_late_lookups,
)
from ratewright.operators.sizing import materialize_summary
from ratewright.operators.volumes import find_busy_days
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.schemas import PARCEL
from ratewright.sources.storage import (
    resolve_output_dir,
    read_table,
    short_lived_scratch,
    stage,
    write_table,
)
from ratewright.sources.tables import Source, Tables


def lookup_refresh(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reprice the stored parcels whose scanner reading or routing arrived after they were billed.

    The first run prices all shipments. Later runs reprice only parcels with an unapplied reading or
    routing, using all of their lookup rows received so far. The result matches a full refresh on
    the combined lookups, regardless of how the late rows are batched or redelivered.

    The applied lookups table is written last and commits the batch, so an interrupted run can
    safely be retried.
    """
    tables = Tables.open(spark, source)
    folder = f"{resolve_output_dir(spark, output_dir)}/lookup_refresh"
    fact_table = KeyedTable(
        spark, f"{folder}/revenue_fact", fact.FACT_SCHEMA, PARCEL_KEY
    )
    applied_table = KeyedTable(
        spark, f"{folder}/applied_lookups", LATE_LOOKUP_SCHEMA, LOOKUP_KEY
    )

    # Lookups do not affect daily volumes, so compute them only on the first run.
    volumes = find_busy_days(tables.shipment)
    volumes_path = f"{folder}/busy_days"
    if fact_table.latest_version() is None:
        fact_table.write_snapshot(
            0, fact.revenue_fact(tables, write_table(volumes, volumes_path))
        )
    volumes = read_table(spark, volumes_path, volumes.schema)

    with short_lived_scratch():
        version = applied_table.next_version()
        late_lookups = get_late_lookups(tables)
        applied_lookups = materialize_summary(
            applied_table.read(among=late_lookups.select(*PARCEL_KEY))
        )
        new_lookups = stage(late_lookups.join(applied_lookups, LOOKUP_KEY, "anti"))
        if not new_lookups.isEmpty():
            affected_parcels = new_lookups.select(*PARCEL_KEY).distinct()
            shipments = materialize_summary(
                filter_by_parcels(
                    tables.shipment.select(*PARCEL.names), affected_parcels
                )
            )
            updated_tables = with_late_lookups(
                tables.using(shipment=shipments),
                applied_lookups.unionByName(new_lookups),
            )
            fact_table.update(version, fact.revenue_fact(updated_tables, volumes))
            applied_table.update(version, new_lookups)
    return fact_table.read(before=applied_table.next_version())
