"""Tests for keyed tables, scratch directories and catalog sources."""

from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from ratewright import Tables, settings
from ratewright.jobs import JOBS
from ratewright.sources import storage
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    session_settings,
)


@pytest.fixture
def table(spark, tmp_path, in_sections):
    return KeyedTable(spark, str(tmp_path), "k int, v string", key=["k"])


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"SELECT * FROM VALUES {values} AS given (k, v)")


def test_update_replaces_or_deletes_all_rows_per_key(table, rows):
    assert collect_rows(table.read()) == []
    table.write_snapshot(0, rows("(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e')"))
    table.update(
        1, rows("(1, 'f'), (4, 'g'), (4, 'g')"), cleared=rows("(1, ''), (2, '')")
    )

    assert_same_rows(
        collect_rows(table.read()),
        [(1, "f"), (3, "d"), (4, "g"), (4, "g"), (None, "e")],
    )
    assert_same_rows(
        collect_rows(table.read(before=1, among=rows("(1, '')").select("k"))),
        [(1, "a"), (1, "b")],
    )


def test_uncommitted_update_is_ignored_and_can_be_retried(table, rows, tmp_path):
    table.update(0, rows("(1, 'a')"))
    (tmp_path / "0000000001-update").mkdir()
    # Simulate the partial output of a failed write.
    (tmp_path / "0000000001-update" / "part-0.parquet").write_text("cut off")
    assert (table.latest_version(), collect_rows(table.read())) == (0, [(1, "a")])

    table.update(1, rows("(1, 'b')"))
    assert collect_rows(table.read()) == [(1, "b")]


def test_only_partitions_over_update_threshold_are_compacted(spark, table, rows):
    table.write_snapshot(0, spark.range(100).selectExpr("id AS k", "'old' AS v"))
    with session_settings(spark, {settings.UPDATES_PER_SNAPSHOT.key: "2"}):
        for version in range(1, 7):
            table.update(version, rows(f"(7, 'v{version}')"))

    assert sorted(collect_rows(table.read())) == [
        (k, "v6" if k == 7 else "old") for k in range(100)
    ]
    input_dirs = {
        Path(urlparse(file_uri).path).parent for file_uri in table.read().inputFiles()
    }
    counts_by_kind = Counter(
        input_dir.parent.name.split("-")[1] for input_dir in input_dirs
    )
    assert counts_by_kind == {"snapshot": 7, "compaction": 1, "update": 2}
    superseded_dirs = set(map(Path, table.superseded_folders()))
    assert len(superseded_dirs) == 6 and not input_dirs & superseded_dirs


def test_emptied_partition_stays_empty_after_compaction(spark, table, rows):
    table.write_snapshot(0, rows("(1, 'a')"))
    with session_settings(spark, {settings.UPDATES_PER_SNAPSHOT.key: "1"}):
        for version in (1, 2):
            table.update(version, rows("(1, '')"), is_deletion="true")
    assert collect_rows(table.read(before=2)) == collect_rows(table.read()) == []


def test_table_keeps_partitioning_when_setting_changes(spark, tmp_path):
    daily_table = KeyedTable(
        spark, str(tmp_path), "day date, n int", ["day"], dated_by="day"
    )
    daily_table.update(
        0, spark.range(20).selectExpr("DATE '2024-01-01' + INT(id) AS day", "0 AS n")
    )
    with session_settings(spark, {settings.SEGMENT_DAYS.key: "1"}):
        updated_df = daily_table.update(
            1, spark.sql("SELECT DATE '2024-01-20' AS day, 1 AS n")
        )
        assert collect_rows(daily_table.read(among=updated_df.select("day")), "n") == [
            (1,)
        ]
        assert sorted(
            collect_rows(daily_table.read(since="DATE '2024-01-19'"), "n")
        ) == [(0,), (1,)]


def test_short_lived_scratch_deletes_only_its_own_dirs(spark):
    def create_scratch_path() -> Path:
        return Path(urlparse(storage.create_scratch_dir(spark)).path)

    existing_dir = create_scratch_path()
    with storage.short_lived_scratch():
        scoped_dir = create_scratch_path()
        assert scoped_dir.exists()
    assert (
        existing_dir.exists()
        and create_scratch_path().exists()
        and not scoped_dir.exists()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(mock_spark)


@pytest.mark.parametrize("name", ["shipment_validation", "stream_shipment_rating"])
def test_jobs_read_from_a_catalog(spark, awkward_dir, name):
    spark.sql(f"CREATE DATABASE {name}")
    for source_table in TABLE_SCHEMAS:
        path = str(awkward_dir / f"{source_table}.parquet")
        spark.catalog.createTable(f"{name}.{source_table}", path)
    assert_matches_reference_sql(
        JOBS[name](spark, Tables(spark, database=name)), name, awkward_dir
    )
