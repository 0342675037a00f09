"""Tests for dump ingestion and shipment validation."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from ratewright import Tables
from ratewright.plans.intake import shipment_export_load, shipment_validation
from ratewright.sources import schemas
from tests.support import (
    Stop,
    add_file,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    shipment,
    stopping_before_write,
    write_tables,
)


def make_dump_line(**texts: str) -> str:
    row = shipment() | texts
    return "\t".join(str(row.get(name, "\\N")) for name in schemas.PARCEL.names)


def parse_field(text: str, data_type) -> object:
    """Parse a field in plain Python, raising ``ValueError`` if it is invalid."""
    if text == "\\N":
        return None
    if data_type == schemas.TEXT:
        return text
    timestamp_match = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.A)
    if data_type == schemas.LOCAL_TIME and timestamp_match:
        return datetime(*map(int, re.split("[-: ]", text)))
    if data_type == schemas.MONEY and re.fullmatch(
        r"-?\d{1,14}(\.\d{1,4})?", text, re.A
    ):
        return Decimal(text)
    limit = {schemas.INT: 2**31, schemas.BIGINT: 2**63}.get(data_type, 0)
    if re.fullmatch(r"-?\d+", text, re.A) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def parse_line(line: str | None) -> tuple:
    null_values = [None] * len(schemas.PARCEL)
    if line is None or line.count("\t") != len(schemas.PARCEL) - 1:
        return "field_count", *null_values
    values = []
    for field, text in zip(schemas.PARCEL, line.split("\t")):
        try:
            values.append(parse_field(text, field.dataType))
        except ValueError:
            return field.name, *null_values
    return None, *values


# Synthetic dump lines, most of them deliberately malformed.
EDGE_CASE_FIELDS = {
    "status": ["", " padded ", '"quoted', "\\n", "\\N ", "two\nlines", "स्थिति"],
    "fa_flag": [
        "",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "-0",
        "0" * 30 + "7",
        "१",
        str(2**31),
        str(-(2**31)),
    ],
    "seller_id": [str(2**63 - 1), str(2**63), str(-(2**63)), "1e3", "-"],
    "shipment_value": [
        "1.",
        ".5",
        "1.00001",
        "1e2",
        "NaN",
        "-0.01",
        "9" * 14 + ".9999",
        "1" * 15,
    ],
    "created_ts": [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-03-10 02:30:00",
        "1582-10-10 00:00:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01",
    ],
}
EDGE_CASE_LINES = [
    *(
        make_dump_line(**{name: text})
        for name, texts in EDGE_CASE_FIELDS.items()
        for text in texts
    ),
    make_dump_line(fa_flag="x", origin_ts="y"),
    make_dump_line(),
    make_dump_line(),
    make_dump_line() + "\t",
    make_dump_line()[:40],
    "\t".join(schemas.PARCEL.names),
    "\t" * 21,
    "",
    None,
]


def make_export_rows(lines: list[str | None], first_id: int = 0) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "dump.tsv", "line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def assert_loaded(result_df, source) -> None:
    lines = collect_rows(
        run_duckdb_query(source, "SELECT line_id, line FROM shipment_export")
    )
    assert_same_rows(
        collect_rows(result_df),
        [(line_id, *parse_line(line)) for line_id, line in lines],
    )


def test_export_load_matches_reference_parser_on_sample_data(spark, sample_dir):
    assert_loaded(shipment_export_load(spark, sample_dir), sample_dir)


def test_edge_case_lines_load_exactly_once_across_retries_and_incremental_loads(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "source", shipment_export=make_export_rows(EDGE_CASE_LINES)
    )
    with stopping_before_write("quarantined_lines"), pytest.raises(Stop):
        shipment_export_load(spark, source, tmp_path)
    assert_loaded(shipment_export_load(spark, source, tmp_path), source)

    add_file(
        source,
        "shipment_export",
        make_export_rows([make_dump_line(), "junk"], first_id=1000),
    )
    assert_loaded(shipment_export_load(spark, source, tmp_path), source)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_lines"))
    newly_quarantined = collect_rows(quarantined_df.where("line_id >= 1000"))
    assert newly_quarantined == [(1001, "dump.tsv", "junk", "field_count")]


def test_union_of_clean_and_quarantined_rows_equals_source(
    spark, awkward_dir, tmp_path
):
    shipment_validation(spark, awkward_dir, tmp_path)
    clean_df, quarantined_df, report_df = (
        spark.read.parquet(str(tmp_path / table))
        for table in (
            "checked_shipments/outcome=clean",
            "checked_shipments/outcome=quarantined",
            "rows_per_rule",
        )
    )

    combined_df = clean_df.union(quarantined_df).drop("reasons")
    assert_same_rows(
        collect_rows(combined_df),
        collect_rows(run_duckdb_query(awkward_dir, "SELECT * FROM shipment")),
    )
    reasons = [
        name
        for (text,) in collect_rows(quarantined_df, "reasons")
        for name in text.split(",")
    ]
    assert all(
        reasons.count(rule) == failure_count
        for rule, failure_count in collect_rows(report_df)
    )
    assert report_df.count() == 9


def test_validation_raises_on_schema_mismatch(spark, awkward_dir):
    tables = Tables.open(spark, awkward_dir)
    mismatched_df = tables.shipment.selectExpr(
        "* EXCEPT (status, seller_id)", "STRING(seller_id)"
    )
    with pytest.raises(
        schemas.SchemaMismatchError, match="seller_id is string .* status is absent"
    ):
        shipment_validation(spark, tables.using(shipment=mismatched_df))
