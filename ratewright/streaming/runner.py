"""Run streaming queries that can stop and resume at any point without data loss or duplicates.

Spark logs each micro-batch's input before running it, and retries an unfinished batch with the same
batch ID. Every job therefore writes its results under that ID and reads its own tables as they were
before that batch. This makes retries idempotent: they write the same rows to the same location.

No job uses a watermark, because billing must count every row however late it arrives. Instead,
state tables are partitioned by date, and each batch reads only the dates it can affect.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ratewright import settings
from ratewright.session import is_local_mode
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.storage import (
    list_committed_dirs,
    resolve_output_dir,
    read_table,
    short_lived_scratch,
    write_table,
)

# Keys are never evicted, so streaming state is unbounded and cannot be held in memory.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchLog:
    """An append-only Parquet table partitioned by batch ID (the ``batch`` column)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` to the batch's partition and return the written rows."""
        return write_table(df.to(self.schema), f"{self.path}/batch={batch_id}")

    def of(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        return read_table(self.spark, f"{self.path}/batch={batch_id}", self.schema)

    def latest(self) -> DataFrame:
        batch_ids = (
            int(name.split("=")[1])
            for name in list_committed_dirs(self.spark, self.path)
        )
        return self.of(max(batch_ids, default=0))

    def read(self) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        return read_table(self.spark, self.path, schema)


class StreamFolder:
    """The directory that holds one streaming query's tables and checkpoint."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.path = f"{resolve_output_dir(spark, output_dir)}/{name}"

    def table(
        self, name: str, schema: StructType | str, key: list[str], dated_by: str
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, key, dated_by)

    def log(self, name: str, schema: StructType | str) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/{name}", schema)

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each batch and its ID. Aggregates emit only changed groups."""
        seconds = settings.STREAM_INTERVAL_SECONDS.of(self.spark)
        trigger = (
            {"processingTime": f"{seconds} seconds"}
            if seconds
            else {"availableNow": True}
        )
        process_with_cleanup = short_lived_scratch()(process_batch)
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .trigger(**trigger)
        )
        with _apply_state_store_defaults(self.spark):
            query = writer.start(checkpointLocation=f"{self.path}/progress")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self,
        name: str,
        agg_df: DataFrame,
        key: list[str],
        dated_by: str,
        is_deletion: str = "false",
    ) -> DataFrame:
        """Run a streaming aggregate, upsert its changed groups into a table, and read the table."""
        table = self.table(name, agg_df.schema, key, dated_by)
        self.run(
            agg_df,
            lambda df, batch_id: table.update(batch_id, df, is_deletion=is_deletion),
        )
        return table.read()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs, which a query copies at startup."""
    defaults = dict(ROCKSDB_STATE_CONF)
    if is_local_mode(spark):
        # Each partition has its own state store, and Spark cannot coalesce the small ones.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
