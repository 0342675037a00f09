"""Ingestion of shipment text dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ratewright.operators.frames import derive
from ratewright.sources import schemas
from ratewright.sources.dumps import parse_lines
from ratewright.sources.storage import resolve_output_dir, read_table, stage
from ratewright.sources.tables import Source, Tables

LOADED_TABLE = "loaded_shipments"
QUARANTINE_TABLE = "quarantined_lines"

LOADED_SCHEMA = StructType([schemas.SHIPMENT_EXPORT["line_id"], *schemas.PARCEL])
QUARANTINE_SCHEMA = StructType(
    [*schemas.SHIPMENT_EXPORT, StructField("problem", schemas.TEXT)]
)


def shipment_export_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append valid dump lines to ``loaded_shipments`` and malformed ones to ``quarantined_lines``.

    Quarantined lines include their parse error. Lines whose ``line_id`` is already in either table
    are skipped, so the load is idempotent and resumable. Returns the load result of every line in
    the two tables.
    """
    folder = resolve_output_dir(spark, output_dir)
    lines = Tables.open(spark, source).shipment_export
    new_lines = lines.join(
        _read_load_results(spark, folder).select("line_id"), "line_id", "anti"
    )
    # Parse once for both tables. Only malformed lines need their raw text.
    parsed = stage(
        derive(parse_lines(new_lines), line="IF(problem IS NULL, NULL, line)")
    )
    valid = parsed.where("problem IS NULL").selectExpr(*LOADED_SCHEMA.names)
    malformed = parsed.where("problem IS NOT NULL").selectExpr(*QUARANTINE_SCHEMA.names)
    valid.write.parquet(f"{folder}/{LOADED_TABLE}", mode="append")
    malformed.write.parquet(f"{folder}/{QUARANTINE_TABLE}", mode="append")
    return _read_load_results(spark, folder)


def _read_load_results(spark: SparkSession, folder: str) -> DataFrame:
    loaded = read_table(spark, f"{folder}/{LOADED_TABLE}", LOADED_SCHEMA)
    quarantined = read_table(spark, f"{folder}/{QUARANTINE_TABLE}", QUARANTINE_SCHEMA)
    return quarantined.select("line_id", "problem").unionByName(
        loaded, allowMissingColumns=True
    )
