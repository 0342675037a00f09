"""Session settings that tune how jobs process large inputs. None of them affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession

MIB = 1024 * 1024


class Setting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size for broadcasting the geography table or a rate card.
DIMENSION_BYTES = Setting("spark.ratewright.dimensionBytes", 8 * MIB)

# Inputs up to this on-disk size fit in one task, so hot key detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.ratewright.smallInputBytes", 8 * MIB)

# Maximum on-disk lookup size per shuffle partition for using a hash join over a sort-merge join.
HASH_JOIN_BYTES = Setting("spark.ratewright.hashJoinBytes", 16 * MIB)

# Row count at which a key is treated as hot and spread over several tasks.
HOT_KEY_ROWS = Setting("spark.ratewright.hotKeyRows", 50_000)

# Number of updates after which a segment of a keyed table is compacted.
UPDATES_PER_SNAPSHOT = Setting("spark.ratewright.updatesPerSnapshot", 20)

# Days per segment for date-partitioned keyed tables, and segment count for hash-partitioned ones
# (0 means one per eight shuffle partitions). An existing table keeps its original value.
SEGMENT_DAYS = Setting("spark.ratewright.sectionDays", 7)
HASH_SEGMENTS = Setting("spark.ratewright.hashSections", 0)

# Maximum source bytes per micro-batch; a batch always reads at least one file.
STREAM_BATCH_BYTES = Setting("spark.ratewright.stream.batchBytes", 8192 * MIB)

# Trigger interval in seconds for a long-running stream; with 0 it stops once it has caught up.
STREAM_INTERVAL_SECONDS = Setting("spark.ratewright.stream.intervalSeconds", 0)
