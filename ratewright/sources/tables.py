"""Access to source tables backed by a directory, a catalog or DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright import settings
from ratewright.sources.schemas import TABLE_SCHEMAS, STORED_VOLUME, validate_schema

# By default, file streams skip files a week older than the newest. Late data must not be dropped.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Tables:
    """Exposes each source table as an attribute, such as ``tables.shipment``.

    Tables are resolved from the overrides in ``given``, then from the catalog ``database`` if set,
    and otherwise from ``<folder>/<table>.parquet``, which may be a file or a directory.
    """

    spark: SparkSession
    folder: str | None = None
    database: str | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Tables:
        return (
            source
            if isinstance(source, Tables)
            else cls(spark, str(source).rstrip("/"))
        )

    def using(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, as in ``using(rate_card=draft)``."""
        return replace(self, given={**self.given, **overrides})

    def where(self, condition: str) -> Tables:
        """Return a copy with the shipment table filtered by a SQL condition."""
        return self.using(shipment=self.shipment.where(condition))

    def read(self, table: str) -> DataFrame:
        if table in self.given:
            return self.given[table]
        if self.database:
            df = self.spark.table(f"{self.database}.{table}")
            extra_fields = [STORED_VOLUME] if STORED_VOLUME.name in df.columns else []
            return df.to(StructType([*TABLE_SCHEMAS[table], *extra_fields]))
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream. An override must already be a streaming DataFrame."""
        if table in self.given:
            return self.given[table]
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=settings.STREAM_BATCH_BYTES.of(self.spark),
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        if self.database:
            return reader.table(f"{self.database}.{table}").to(TABLE_SCHEMAS[table])
        # A file stream rejects a path to a single file, but accepts a glob that matches one.
        return reader.schema(TABLE_SCHEMAS[table]).parquet(
            self._path("{" + table + "}")
        )

    def verify(self, table: str) -> None:
        """Raise ``SchemaMismatchError`` if the table does not match its declared schema."""
        if table in self.given:
            df = self.given[table]
        elif self.database:
            df = self.spark.table(f"{self.database}.{table}")
        else:
            df = self.spark.read.parquet(self._path(table), mergeSchema=True)
        validate_schema(table, df.schema)

    def _path(self, table: str) -> str:
        if self.folder is None:
            raise LookupError(
                f"table {table} was not given, and there is no folder or database"
            )
        return f"{self.folder}/{table}.parquet"

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise AttributeError(table)
        return self.read(table)


Source = str | PathLike | Tables
