"""Jobs that price shipments and write the revenue fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.functions import times
from ratewright.operators import fact
from ratewright.operators.frames import derive
from ratewright.operators.volumes import find_busy_days
from ratewright.sources.storage import (
    list_committed_dirs,
    resolve_output_dir,
    qualify_path,
    write_table,
)
from ratewright.sources.tables import Source, Tables

FACT_TABLE = "revenue_fact"
MONTHLY_FACT_TABLE = "revenue_fact_by_month"


def shipment_revenue(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Price every billable shipment and overwrite ``revenue_fact`` with the result."""
    revenue = fact.revenue_fact(Tables.open(spark, source))
    return write_table(revenue, f"{resolve_output_dir(spark, output_dir)}/{FACT_TABLE}")


def fact_write(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    table: str = FACT_TABLE,
) -> DataFrame:
    """Price every billable shipment and overwrite the rows of a catalog table with the result.

    Columns are matched by position, so an existing table may use different column names. If the
    table does not exist, it is created under ``output_dir``. Raises ``ValueError`` if
    ``output_dir`` does not match an existing table's location.
    """
    if not spark.catalog.tableExists(table):
        path = f"{resolve_output_dir(spark, output_dir)}/{FACT_TABLE}"
        spark.catalog.createTable(
            table, path, "parquet", StructType.fromDDL(fact.FACT_SCHEMA)
        )
    elif output_dir:
        _require_location(
            spark, table, f"{resolve_output_dir(spark, output_dir)}/{FACT_TABLE}"
        )
    fact.revenue_fact(Tables.open(spark, source)).write.insertInto(
        table, overwrite=True
    )
    return spark.table(table)


def _require_location(spark: SparkSession, table: str, path: str) -> None:
    metadata = {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    if qualify_path(spark, metadata["Location"]) != qualify_path(spark, path):
        raise ValueError(
            f"the table {table} lies at {metadata['Location']}, not at {path}"
        )


def revenue_month_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    month: int = 202402,
    rate_card: str = "rate_card_next",
) -> DataFrame:
    """Reprice one dispatch month with another rate card, overwriting only that partition.

    ``revenue_fact_by_month`` is partitioned by yyyyMM, with partition 0 for parcels that have not
    been dispatched. If the table does not exist yet, it is first built with the current rate card.
    """
    tables = Tables.open(spark, source)
    folder = resolve_output_dir(spark, output_dir)
    path = f"{folder}/{MONTHLY_FACT_TABLE}"
    if MONTHLY_FACT_TABLE not in list_committed_dirs(spark, folder):
        dispatch_month = times.date_key_to_month_key("dispatch_date_key")
        monthly_fact = derive(fact.revenue_fact(tables), dispatch_month=dispatch_month)
        write_table(monthly_fact, path, partition_by=["dispatch_month"])

    month_tables = tables.where(
        f"coalesce({times.month_key('dispatch_ts')}, 0) = {month:d}"
    )
    repriced = fact.revenue_fact(
        month_tables.using(rate_card=tables.read(rate_card)),
        # A day's pickups can be dispatched in different months, so volumes count all shipments.
        volumes=find_busy_days(tables.shipment),
    )
    # Unlike a dynamic partition overwrite, this also clears a month that no longer has any rows.
    write_table(repriced, f"{path}/dispatch_month={month:d}")
    return spark.read.schema(f"{fact.FACT_SCHEMA}, dispatch_month int").parquet(path)
