"""Validation rules that a shipment row must pass before it is billed."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope, service
from ratewright.functions.sql import quoted
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_dimension, join_lookup
from ratewright.operators.sizing import materialize_summary
from ratewright.sources.storage import resolve_output_dir, write_table
from ratewright.sources.tables import Source, Tables

CHECKED_TABLE = "checked_shipments"
REPORT_TABLE = "rows_per_rule"

# Maps each rule name to its failure condition.
VALIDATION_RULES = {
    "bad_id": f"{scope.HAS_PARCEL_ID} IS NOT TRUE",
    "repeated_id": "rows_with_id > 1",
    "no_carrier": "carrier IS NULL",
    "no_seller": "seller_id IS NULL",
    "bad_value": "shipment_value IS NULL OR shipment_value < 0",
    "unknown_pin": "source_pin_listed IS NULL OR dest_pin_listed IS NULL",
    "no_start": f"{service.START_TS} IS NULL",
    "no_end": f"{service.END_TS} IS NULL",
    "time_order": "delivered_ts < dispatch_ts",
}


def shipment_validation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split the shipments into clean and quarantined rows in one pass.

    Writes the ``outcome=clean`` and ``outcome=quarantined`` partitions of ``checked_shipments``.
    Quarantined rows are stored in full with the names of all failed rules; only their identifying
    columns and reasons are returned. Failure counts are written to ``rows_per_rule``. A source that
    does not match its declared schema is rejected.
    """
    tables = Tables.open(spark, source)
    tables.verify("shipment")
    tables.verify("geo")
    folder = resolve_output_dir(spark, output_dir)
    outcome = "IF(reasons = '', 'clean', 'quarantined')"
    checked = derive(with_failure_reasons(tables.shipment, tables.geo), outcome=outcome)
    stored = write_table(checked, f"{folder}/{CHECKED_TABLE}", partition_by=["outcome"])
    quarantined = stored.where("outcome = 'quarantined'")
    write_table(rows_per_rule(quarantined), f"{folder}/{REPORT_TABLE}")
    return quarantined.select("tracking_id", "seller_id", "created_ts", "reasons")


def with_failure_reasons(shipments: DataFrame, geo: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the failed rules, empty for a valid row."""
    # Shuffle only the ids to find duplicates. If the duplicate ids can be broadcast, the wide rows
    # are not shuffled.
    id_counts = summarize(
        shipments.where(scope.HAS_PARCEL_ID), ["tracking_id"], rows_with_id="count(*)"
    )
    joined = join_lookup(
        shipments,
        materialize_summary(id_counts.where("rows_with_id > 1")),
        ["tracking_id"],
    )
    known_pins = geo.selectExpr("pin", "true").distinct()
    for pin_col in ("source_pin", "dest_pin"):
        joined = join_dimension(
            joined, known_pins.toDF(pin_col, f"{pin_col}_listed"), [pin_col]
        )
    reason_exprs = ", ".join(
        f"IF({condition}, {quoted(name)}, NULL)"
        for name, condition in VALIDATION_RULES.items()
    )
    return joined.selectExpr(
        *shipments.columns, f"concat_ws(',', {reason_exprs}) AS reasons"
    )


def rows_per_rule(quarantined: DataFrame) -> DataFrame:
    counts = {
        name: f"count_if(find_in_set({quoted(name)}, reasons) > 0)"
        for name in VALIDATION_RULES
    }
    return summarize(quarantined, [], **counts).unpivot(
        [], None, "rule", "failing_rows"
    )
