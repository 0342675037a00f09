"""Test helpers for building source tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ratewright import crosscheck
from ratewright.sources.schemas import TABLE_SCHEMAS


def shipment(tracking_id: str | None = "FMP000001", **changed) -> dict:
    """Build a default shipment row: prepaid, in-house carrier, delivered intracity in two days."""
    return {
        "tracking_id": tracking_id,
        "carrier": "FSD",
        "seller_id": 1,
        "seller_type": "Non-FA",
        "fa_flag": 0,
        "shipment_type": "forward",
        "status": "delivered",
        "priority": "Normal",
        "payment_type": "PREPAID",
        "shipment_value": Decimal(1000),
        "fin_zone": "INTRACITY",
        "source_pin": 1,
        "dest_pin": 2,
        "created_ts": datetime(2024, 1, 9, 9),
        "origin_ts": datetime(2024, 1, 10, 8),
        "dispatch_ts": datetime(2024, 1, 10, 12),
        "delivered_ts": datetime(2024, 1, 12, 15),
        **changed,
    }


def make_rate_line(**changed) -> dict:
    """Build the rate card line matching a ``shipment`` with no weight. All rates are distinct."""
    return {
        "zone_code": "LOCAL",
        "rate_month": 1,
        "bucket_min_g": 500,
        "sla_min": 0,
        "sla_max": 20000,
        "forward_rate": 40,
        "rto_rate": 30,
        "rvp_rate": 35,
        "ndd_charge": 60,
        "ndd_charge_air": 80,
        "sdd_charge": 100,
        "cod_lt_20k": 20,
        "cod_gte_20k": 50,
        "first_mile_rate_300": 3,
        "first_mile_rate_70_300": 4,
        "first_mile_rate_70": 6,
        **changed,
    }


def make_change_event(
    change_id: int, change_ts: datetime, tracking_id: str = "FMP000001", **changed
) -> dict:
    """Build a ``shipment`` upsert event with no arrival lag, or a delete if ``op="delete"``."""
    is_delete = changed.get("op") == "delete"
    payload = {"tracking_id": tracking_id} if is_delete else shipment(tracking_id)
    header = {"change_id": change_id, "op": "upsert", "change_ts": change_ts}
    return {**header, "arrived_ts": change_ts, **payload, **changed}


def add_file(folder: Path, table: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to a source table, filling missing columns with nulls."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(folder: Path, files: int = 1, **rows_by_table: Sequence[dict]) -> Path:
    """Write all source tables, splitting rows round-robin over files. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        for file_index in range(files):
            add_file(folder, table, rows_by_table.get(table, [])[file_index::files])
    return folder


def run_duckdb_query(folder: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = folder / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(crosscheck.expand_query_references(sql)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not all(map(_values_match, actual_row, expected_row)) or len(
            actual_row
        ) != len(expected_row):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, folder: Path
) -> None:
    """Assert that the result's columns, types and rows match the job's DuckDB reference query."""
    actual = result.toArrow()
    expected = run_duckdb_query(folder, crosscheck.load_query(query_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | None)]
    floats = [value for value in row if isinstance(value, float)]
    return (
        exact,
        [value is None for value in row],
        [round(value, 5) for value in floats],
        floats,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return found == wanted


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before_write(part_of_path: str):
    """Raise ``Stop`` instead of writing Parquet to any path containing ``part_of_path``."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, *args, **kwargs):
        if part_of_path in path:
            raise Stop(path)
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", write_or_fail):
        yield


@contextmanager
def recording_writes() -> Iterator[list[DataFrame]]:
    """Record every written DataFrame, since their query plans cover most of a job's work."""
    written_dfs = []
    get_writer = ClassicDataFrame.write.fget

    def record_write(df: DataFrame) -> DataFrameWriter:
        written_dfs.append(df)
        return get_writer(df)

    with mock.patch.object(ClassicDataFrame, "write", property(record_write)):
        yield written_dfs


@contextmanager
def recording_runs() -> Iterator[list[DataFrame]]:
    """Record every written or collected DataFrame, including hot key detection queries."""
    original_collect = ClassicDataFrame.collect
    with recording_writes() as executed_dfs:

        def record_collect(df: DataFrame) -> list:
            executed_dfs.append(df)
            return original_collect(df)

        with mock.patch.object(ClassicDataFrame, "collect", record_collect):
            yield executed_dfs


def filter_runs_by_scan_path(
    part_of_path: str, executed_dfs: Iterable[DataFrame]
) -> list[DataFrame]:
    """Return the DataFrames that scan a file whose path contains ``part_of_path``."""
    return [
        df
        for df in executed_dfs
        if any(part_of_path in file for file in df.inputFiles())
    ]


@contextmanager
def recording_reads() -> Iterator[set[Path]]:
    """Record the Parquet files under every path that a job reads."""
    input_files = set()
    original_read = DataFrameReader.parquet

    def record_read(reader, *paths, **kwargs):
        input_files.update(
            file for path in paths for file in list_parquet_files(Path(path))
        )
        return original_read(reader, *paths, **kwargs)

    with mock.patch.object(DataFrameReader, "parquet", record_read):
        yield input_files


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*.snappy.parquet"))
