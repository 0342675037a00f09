"""Bucketing of source tables to avoid large shuffles during pricing."""

from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ratewright.functions.sql import quoted
from ratewright.operators.enrichment import PARCEL_KEY
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import SALT_COLUMN, add_salt
from ratewright.operators.sizing import (
    find_hot_keys,
    is_hot_key,
    get_shuffle_partitions,
)
from ratewright.operators.volumes import find_busy_days, with_daily_volume
from ratewright.sources.schemas import SHIPMENT, STORED_VOLUME
from ratewright.sources.storage import resolve_output_dir
from ratewright.sources.tables import Source, Tables

PARCEL_KEYED_TABLES = ("shipment", "weight_estimate", "air_hops")
DIMENSION_TABLES = ("geo", "rate_card", "rate_card_next")


def bucket_sources(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    target_database: str = "ratewright_bucketed",
) -> DataFrame:
    """Copy the pricing sources into a catalog database, bucketed by tracking id.

    Jobs that read this database can join shipments, weights and routings and aggregate per parcel
    without a shuffle, except for rows with hot keys. Shipments are stored with their seller's daily
    volume, which would otherwise need its own shuffle. The copy is worthwhile when many jobs read
    the same load and the network is the bottleneck. There is one bucket per shuffle partition.
    Returns the row count per table and bucket.
    """
    tables = Tables.open(spark, source)
    with_volume = with_daily_volume(tables.shipment, find_busy_days(tables.shipment))
    tables = tables.using(
        shipment=with_volume.selectExpr(
            *SHIPMENT.names, f"daily_volume AS {STORED_VOLUME.name}"
        )
    )
    folder = f"{resolve_output_dir(spark, output_dir)}/bucketed_sources"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {target_database} LOCATION {quoted(folder)}"
    )
    for name in (*PARCEL_KEYED_TABLES, *DIMENSION_TABLES):
        df = tables.read(name)
        writer = _build_bucketed_writer(df) if name in PARCEL_KEYED_TABLES else df.write
        writer.format("parquet").mode("overwrite").option("path", f"{folder}/{name}")
        writer.saveAsTable(f"{target_database}.{name}")

    bucketed = Tables(spark, database=target_database)
    return reduce(
        DataFrame.union,
        (
            _count_rows_per_bucket(name, bucketed.read(name))
            for name in PARCEL_KEYED_TABLES
        ),
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return derive(df, bucket=f"pmod(hash(tracking_id), {get_shuffle_partitions(df)})")


def _build_bucketed_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer that uses one task and file per bucket, except for hot keys.

    Hot keys, such as the placeholder id, are salted across several tasks and files. Files are
    sorted, so a scan for a bucket's other ids skips the pages that hold its hot keys.
    """
    salted = add_salt(
        _with_bucket(df), is_hot_key(PARCEL_KEY, find_hot_keys(df, PARCEL_KEY))
    )
    repartitioned = salted.repartition("bucket", SALT_COLUMN).drop(
        "bucket", SALT_COLUMN
    )
    return repartitioned.write.bucketBy(
        get_shuffle_partitions(df), "tracking_id"
    ).sortBy("tracking_id")


def _count_rows_per_bucket(table_name: str, df: DataFrame) -> DataFrame:
    with_table_name = derive(_with_bucket(df), table_name=quoted(table_name))
    return summarize(with_table_name, ["table_name", "bucket"], row_count="count(*)")
