"""A Parquet table with merge-on-read upserts, whose cost scales with the number of changed keys.

Each update writes a new directory containing only the new rows, and reads resolve each key to the
latest version that contains it. The caller assigns version numbers, and rerunning an update
overwrites the same version, so updates are idempotent and a failed job can safely be restarted.

All directories are partitioned into the same segments, by date or by a hash of the key. Reads that
filter on keys scan only the matching segments, and each segment is compacted independently once it
has accumulated enough updates.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ratewright import settings
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.sources.storage import (
    WRITE_OPTIONS,
    create_empty_table,
    list_committed_dirs,
    glob_paths,
)

# A snapshot supersedes all earlier versions; a compaction supersedes only the segments it contains.
UPDATE = "update"
COMPACTION = "compaction"
SNAPSHOT = "snapshot"

# Stored with every row. ``clears_key`` marks a tombstone, which deletes earlier rows for its key.
METADATA_FIELDS = [
    StructField("table_version", LongType()),
    StructField("clears_key", BooleanType()),
]

PARTITIONS_PER_SEGMENT = 8


class SegmentPart(NamedTuple):
    """One segment of a version directory.

    ``section`` is the segment ID. ``grain`` is the days per segment or the number of hash buckets.
    """

    version: int
    kind: str
    grain: int
    section: int


class KeyedTable:
    """A versioned table at ``path``. Keys need not be unique, but must be non-null in updates.

    Rows are partitioned by the date of the ``dated_by`` column, which must never vary for a given
    key, or otherwise by a hash of the first key column. Without a key, updates are append-only.
    Each segment's files are sorted by ``sorted_by`` to enable data skipping on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        dated_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.dated_by = dated_by
        self.sorted_by = list(sorted_by)

    def latest_version(self) -> int | None:
        dir_names = list_committed_dirs(self.spark, self.path)
        return int(dir_names[-1].split("-")[0]) if dir_names else None

    def next_version(self) -> int:
        """Return the version for the next update. Version 0 is reserved for the initial state."""
        return (self.latest_version() or 0) + 1

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        since: str | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before version ``before`` was written.

        ``among`` holds values of some key columns, including the one used for partitioning, and
        ``since`` is a SQL date expression. Both filter rows and prune the segments scanned.
        """
        parts = self._live_parts(before)
        if among is not None and len({part.section for part in parts}) > 1:
            segments = (
                among.selectExpr(self._section(parts[0].grain)).distinct().collect()
            )
            parts = _filter_by_segments(parts, (segment for (segment,) in segments))
        if parts and since:
            (min_segment,) = self.spark.sql(
                f"SELECT {_period_index(since, parts[0].grain)}"
            ).first()
            parts = [part for part in parts if part.section >= min_segment]
        df = self._content(self._current(parts, among))
        return df.where(f"DATE({self.dated_by}) >= DATE({since})") if since else df

    def write_snapshot(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as a full snapshot at ``version`` and return the stored rows."""
        return self._save(
            version, SNAPSHOT, self._marked(df, self.schema.names, "false")
        )

    def update(
        self,
        version: int,
        df: DataFrame,
        cleared: DataFrame | None = None,
        is_deletion: str = "false",
    ) -> DataFrame:
        """Upsert ``df``, replacing all rows for its keys, and delete old rows for ``cleared`` keys.

        Rows matching ``is_deletion`` are written as tombstones. Returns the other rows as stored.
        """
        changes_df = self._marked(df, self.schema.names, is_deletion)
        if cleared is not None:
            tombstones_df = self._marked(cleared, self.key, "true")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._compact(before=version)
        return self._save(version, UPDATE, changes_df)

    def superseded_folders(self) -> list[str]:
        """List directories no longer needed by reads or reruns. Cleanup is handled separately."""
        required_parts = {
            *self._live_parts(),
            *self._live_parts(before=self.latest_version()),
        }
        return [
            self._folder(part) for part in self._parts() if part not in required_parts
        ]

    def _section(self, grain: int) -> str:
        if self.dated_by:
            return _period_index(self.dated_by, grain)
        key_type = self.schema[self.key[0]].dataType.simpleString()
        return f"pmod(xxhash64(CAST({self.key[0]} AS {key_type})), {grain})"

    def _grain(self) -> int:
        if parts := self._parts():
            return parts[0].grain
        if self.dated_by:
            return settings.SEGMENT_DAYS.of(self.spark)
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return settings.HASH_SEGMENTS.of(self.spark) or -(
            -shuffle_partitions // PARTITIONS_PER_SEGMENT
        )

    def _folder(self, part: SegmentPart) -> str:
        return f"{self.path}/{part.version:010d}-{part.kind}/section_{part.grain}={part.section}"

    def _parts(self) -> list[SegmentPart]:
        committed_dirs = set(list_committed_dirs(self.spark, self.path))
        parts = []
        for path in glob_paths(self.spark, f"{self.path}/*/section_*"):
            version_dir, partition_dir = path.split("/")[-2:]
            if version_dir in committed_dirs:
                version, kind = version_dir.split("-")
                grain, segment = partition_dir.removeprefix("section_").split("=")
                parts.append(SegmentPart(int(version), kind, int(grain), int(segment)))
        return parts

    def _live_parts(self, before: int | None = None) -> list[SegmentPart]:
        """Return each segment's latest snapshot or compaction, plus any subsequent updates."""

        def is_visible(version: int) -> bool:
            return before is None or version < before

        commits = (
            name.split("-") for name in list_committed_dirs(self.spark, self.path)
        )
        snapshot_versions = (
            int(version) for version, kind in commits if kind == SNAPSHOT
        )
        last_snapshot = max(filter(is_visible, snapshot_versions), default=-1)
        parts = [part for part in self._parts() if is_visible(part.version)]
        base_versions = defaultdict(lambda: last_snapshot)
        for part in parts:
            if part.kind == COMPACTION:
                base_versions[part.section] = max(
                    base_versions[part.section], part.version
                )
        return [
            part
            for part in parts
            if part.version > base_versions[part.section]
            or (part.version == base_versions[part.section] and part.kind != UPDATE)
        ]

    def _compact(self, before: int) -> None:
        """Compact segments that have reached the update threshold.

        The latest tombstones are retained so that a fully deleted segment is still written.
        """
        parts = self._live_parts(before)
        update_counts = defaultdict(int)
        for part in parts:
            update_counts[part.section] += part.kind == UPDATE
        threshold = max(1, settings.UPDATES_PER_SNAPSHOT.of(self.spark))
        parts_to_compact = _filter_by_segments(
            parts,
            (segment for segment, count in update_counts.items() if count >= threshold),
        )
        if parts_to_compact and not any(
            part[:2] == (before - 1, COMPACTION) for part in parts
        ):
            self._save(before - 1, COMPACTION, self._current(parts_to_compact))

    def _marked(
        self, df: DataFrame, names: Sequence[str], tombstone_expr: str
    ) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {self.schema[name].dataType.simpleString()})"
            for name in names
        )
        return df.selectExpr(*cast_exprs, f"{tombstone_expr} AS clears_key")

    def _save(self, version: int, kind: str, df: DataFrame) -> DataFrame:
        grain = self._grain()
        partition_col = f"section_{grain}"
        output_df = derive(
            df, table_version=f"{version}L", **{partition_col: self._section(grain)}
        )
        if self.dated_by or grain > 1:
            # Rebalance to write one file per small segment and split large segments across tasks.
            output_df = output_df.hint("rebalance", partition_col)
        output_df = output_df.sortWithinPartitions(partition_col, *self.sorted_by)
        output_path = f"{self.path}/{version:010d}-{kind}"
        output_df.write.options(**WRITE_OPTIONS).parquet(
            output_path, "overwrite", partition_col
        )
        written_parts = [part for part in self._parts() if part[:2] == (version, kind)]
        return self._content(self._load(written_parts))

    def _current(
        self, parts: Sequence[SegmentPart], among: DataFrame | None = None
    ) -> DataFrame:
        df = self._load(parts, among)
        if not self.key or len({part.section for part in parts}) == len(parts):
            return df
        updates_df = self._load([part for part in parts if part.kind == UPDATE], among)
        latest_versions_df = summarize(
            updates_df, self.key, newest="max(table_version)"
        )
        df = join_lookup(df, latest_versions_df, self.key)
        return df.where("coalesce(table_version = newest, NOT clears_key)").drop(
            "newest"
        )

    def _load(
        self, parts: Sequence[SegmentPart], among: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType(self.schema.fields + METADATA_FIELDS)
        if not parts:
            return create_empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*map(self._folder, parts))
        return (
            df
            if among is None
            else join_lookup(df, among.distinct(), among.columns, "semi")
        )

    def _content(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.where("NOT clears_key").selectExpr(*self.schema.names)


def _period_index(date_expr: str, days: int) -> str:
    """Build SQL for the index of the ``days``-day period containing a date. Nulls map to 0."""
    return f"coalesce(floor(unix_date(DATE({date_expr})) / {days}), 0)"


def _filter_by_segments(
    parts: Iterable[SegmentPart], segments: Iterable[int]
) -> list[SegmentPart]:
    segments = set(segments)
    return [part for part in parts if part.section in segments]
