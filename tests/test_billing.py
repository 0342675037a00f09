"""Tests for the billing jobs' output tables and rerun behaviour."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ratewright.operators import fact
from ratewright.plans import audits, billing
from ratewright.plans.billing import close, controls
from ratewright.plans.billing.ledger import ledger_lines
from ratewright.sources.schemas import PARCEL
from tests.support import (
    add_file,
    assert_same_rows,
    make_change_event,
    make_rate_line,
    filter_runs_by_scan_path,
    recording_runs,
    collect_rows,
    shipment,
    list_parquet_files,
    write_tables,
)


def make_shipment_for_month(year: int, month: int, **changed) -> dict:
    timestamps = {
        "dispatch_ts": datetime(year, month, 5),
        "delivered_ts": datetime(year, month, 6),
    }
    return shipment(f"FMP{year}{month:02d}", **timestamps, **changed)


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "source",
        shipment=[
            make_shipment_for_month(2023, 2),
            make_shipment_for_month(2024, 1, shipment_value=Decimal(5)),
            make_shipment_for_month(2024, 2),
            shipment("FMP-NOBODY", seller_id=None, dispatch_ts=None),
        ],
        rate_card=[make_rate_line(rate_month=month) for month in (1, 2)],
        rate_card_next=[
            make_rate_line(rate_month=month, forward_rate=44) for month in (1, 2)
        ],
    )


def test_shipment_revenue_overwrites_fact_table(spark, source, tmp_path):
    billing.shipment_revenue(spark, source, tmp_path / "out")
    new_source = write_tables(tmp_path / "later", shipment=[shipment("FMP-LATER")])
    billing.shipment_revenue(spark, new_source, tmp_path / "out")

    fact_df = spark.read.parquet(str(tmp_path / "out" / "revenue_fact"))
    assert fact_df.dtypes == list(fact.FACT_COLUMNS.items())
    assert collect_rows(fact_df, "tracking_id") == [("FMP-LATER",)]


def test_hot_key_in_every_table_is_counted_without_join_explosion(
    spark, tmp_path, as_if_large
):
    hot_key = {"tracking_id": "FMP-FLOOD"}
    num_rows = 30_000
    source = write_tables(
        tmp_path,
        shipment=[shipment(**hot_key)] * num_rows
        + [shipment("FMP-SINGLE", seller_id=2)],
        weight_estimate=[
            {**hot_key, "volumetric_weight_g": 500 + n % 500} for n in range(num_rows)
        ],
        air_hops=[{**hot_key, "carrier": "FSD"}] * num_rows,
        rate_card=[make_rate_line()],
    )
    revenue = collect_rows(
        billing.shipment_revenue(spark, source), "tracking_id", "forward_revenue"
    )
    assert sorted(revenue) == [("FMP-FLOOD", 40 * num_rows**3 / 500)] * 500 + [
        ("FMP-SINGLE", 40)
    ]
    assert collect_rows(audits.approx_weight_quantiles(spark, source)) == [
        (1, num_rows**2, 749, 949, 994)
    ]


def test_fact_write_inserts_into_catalog_table_by_position(spark, source):
    columns = ", ".join(
        f"c{index} {dtype}" for index, dtype in enumerate(fact.FACT_COLUMNS.values())
    )
    spark.sql(f"CREATE TABLE renamed_fact ({columns}) USING parquet")
    for _ in range(2):
        fact_df = billing.fact_write(spark, source, table="renamed_fact")
    assert fact_df.columns[0] == "c0"
    assert_same_rows(
        collect_rows(fact_df), collect_rows(billing.shipment_revenue(spark, source))
    )


def test_backfill_overwrites_only_target_month_partition(spark, source, tmp_path):
    def get_file_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "out").rglob("*.parquet")
        }

    billing.revenue_month_backfill(spark, source, tmp_path / "out", month=209901)
    mtimes_before = get_file_mtimes()
    for _ in range(2):
        fact_df = billing.revenue_month_backfill(
            spark, source, tmp_path / "out", month=202402
        )

    assert {
        file.parent.name
        for file, _ in mtimes_before.items() ^ get_file_mtimes().items()
    } == {"dispatch_month=202402"}
    revenue_by_month = dict(collect_rows(fact_df, "dispatch_month", "forward_revenue"))
    assert (revenue_by_month, fact_df.count()) == (
        {0: 40, 202302: 40, 202401: 40, 202402: 44},
        4,
    )


def test_statements_are_partitioned_by_month_and_idempotent(spark, source, tmp_path):
    for _ in range(2):
        statements_df = billing.seller_statements(spark, source, tmp_path / "out")

    # January's total is 46.005, which rounds half up to 46.01.
    assert sorted(
        collect_rows(statements_df, "statement_month", "amount_due", "due_to_date")
    ) == [
        (202302, 47.0, 47.0),
        (202401, 46.01, 93.01),
        (202402, 47.0, 140.01),
    ]
    assert (
        len(list((tmp_path / "out" / "seller_statements").glob("statement_month=*")))
        == 3
    )
    missing_seller_df = spark.read.parquet(
        str(tmp_path / "out" / "ledger_without_seller")
    )
    assert set(collect_rows(missing_seller_df, "tracking_id")) == {("FMP-NOBODY",)}


def test_reconciliation_fails_when_fact_is_missing_a_parcel(
    spark, source, tmp_path, monkeypatch
):
    def build_incomplete_fact(tables):
        return fact.revenue_fact(tables).where("tracking_id <> 'FMP202402'")

    billing.revenue_control_totals(spark, source, tmp_path / "out")
    published_files = list_parquet_files(tmp_path / "out" / "revenue_fact")
    monkeypatch.setattr(controls, "revenue_fact", build_incomplete_fact)
    with pytest.raises(
        controls.ReconciliationError, match="3 parcels, but 4 .* freight of 160.0"
    ):
        billing.revenue_control_totals(spark, source, tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out" / "revenue_control_totals")).count()
        == 5
    )
    assert (
        published_files
        and list_parquet_files(tmp_path / "out" / "revenue_fact") == published_files
    )


def test_fact_write_rejects_mismatched_table_location(spark, source, tmp_path):
    for _ in range(2):
        billing.fact_write(spark, source, tmp_path / "first out", table="placed_fact")
    with pytest.raises(ValueError, match="lies at .*first out"):
        billing.fact_write(spark, source, tmp_path / "second", table="placed_fact")


def test_ledger_preserves_precision_at_decimal_limits(spark, tmp_path):
    values = [Decimal("99999999999999.9999"), Decimal("-99999999999999.9990")]
    source = write_tables(
        tmp_path, shipment=[shipment(shipment_value=value) for value in values]
    )
    ledger_df = billing.revenue_ledger(spark, source)
    assert collect_rows(ledger_df, "charge", "amount") == [
        ("risk_surcharge", 0.0000009)
    ]


def test_settlement_carries_debt_forward_until_offset_by_collections(spark, tmp_path):
    def make_cod_shipment(day: int, amount: str, **changed) -> dict:
        timestamps = dict.fromkeys(
            ["dispatch_ts", "delivered_ts"], datetime(2024, 1, day)
        )
        cod_fields = {
            "payment_type": "COD",
            "amount_collected": Decimal(amount),
            "carrier": "3PL",
        }
        return shipment(f"FMP-DAY-{day}", **timestamps | cod_fields | changed)

    # Each row is charged the handover fee of 10, but a duplicated row's COD amount counts only once.
    rows = [
        make_cod_shipment(1, "4", dispatch_ts=None),
        *[make_cod_shipment(14, "1")] * 2,
        make_cod_shipment(22, "99.995"),
    ]
    source = write_tables(
        tmp_path / "source",
        shipment=[*rows, make_cod_shipment(23, "7", seller_id=None)],
    )
    for _ in range(2):
        settlement_df = billing.seller_settlement(spark, source, tmp_path)
    assert collect_rows(settlement_df.orderBy("week_start")) == [
        (1, None, 0, 10, 0, 10),
        (1, date(2024, 1, 1), 4, 0, 0, 6),
        (1, date(2024, 1, 8), 1, 20, 0, 25),
        (1, date(2024, 1, 22), 100, 10, 65, 0),
    ]
    missing_seller_df = spark.read.parquet(str(tmp_path / "unsettled_without_seller"))
    assert collect_rows(missing_seller_df, "tracking_id", "collected", "charges") == [
        ("FMP-DAY-23", 7, 10)
    ]


def test_billing_close_quarantines_invalid_parcels_and_publishes_atomically(
    spark, tmp_path, monkeypatch
):
    dump_line = "\t".join(
        str(shipment("FMP-DUMPED").get(name, "\\N")) for name in PARCEL.names
    )
    source = write_tables(
        tmp_path / "source",
        shipment=[shipment("FMP-GOOD"), shipment("FMP-FAULTY", dest_pin=9)],
        shipment_export=[
            {"line_id": n, "line": line} for n, line in enumerate([dump_line, "junk"])
        ],
        geo=[{"pin": pin, "pin_key": pin} for pin in (1, 2)],
        rate_card=[make_rate_line()],
    )
    assert collect_rows(billing.billing_close(spark, source, tmp_path)) == [
        (1, 202401, 2, 0, 94, 1, 47)
    ]
    first_close_dir = close.get_current_close_dir(spark, tmp_path)
    assert (
        spark.read.parquet(f"{first_close_dir}/quarantined_lines").first().problem
        == "field_count"
    )
    assert (
        spark.read.parquet(f"{first_close_dir}/quarantined_shipments").first().reasons
        == "unknown_pin"
    )

    add_file(
        source,
        "shipment_change",
        [make_change_event(1, datetime(2024, 3, 1), "FMP-FAULTY")] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(
        controls.ReconciliationError, match="risk"
    ):
        patch.setattr(
            close, "ledger_lines", lambda df: ledger_lines(df).where("amount > 1")
        )
        billing.billing_close(spark, source, tmp_path)
    assert close.get_current_close_dir(spark, tmp_path) == first_close_dir

    assert collect_rows(billing.billing_close(spark, source, tmp_path)) == [
        (1, 202401, 3, 0, 141, 0, 0)
    ]
    statements_df = spark.read.parquet(
        f"{close.get_current_close_dir(spark, tmp_path)}/seller_statements"
    )
    assert collect_rows(statements_df, "amount_due") == [(141,)]


def test_billing_close_avoids_redundant_ledger_posting_and_scans(
    spark, tmp_path, as_if_large, plan_of
):
    # Synthetic skew: many sellers share one tracking ID, making it a hot key in the ledger.
    parcels = [shipment("FMP-HOT", seller_id=n) for n in range(50)]
    source = write_tables(
        tmp_path / "source",
        shipment=[*parcels, shipment()],
        rate_card=[make_rate_line()],
    )
    with recording_runs() as runs:
        billing.billing_close(spark, source, tmp_path).collect()

    posting_plans = [plan for plan in map(plan_of, runs) if "in_full" in plan]
    assert len(posting_plans) == 1
    assert "FMP-HOT" in posting_plans[0] and "_salt" in posting_plans[0]
    # One scan for the seller totals and one for reconciliation against the fact table.
    assert len(filter_runs_by_scan_path("/revenue_ledger/", runs)) == 2


def test_held_ledger_lines_are_unrounded_and_excluded_from_statements(spark, tmp_path):
    value_override = {"shipment_value": Decimal("1004.5")}
    undispatched = {"dispatch_ts": None, "received_ts": datetime(2024, 1, 10)}
    parcels = [
        make_shipment_for_month(2022, 1, **value_override),
        *[make_shipment_for_month(2023, 1, **value_override)] * 2,
        make_shipment_for_month(2024, 1, **value_override),
        shipment("FMP-BAD-PIN", dest_pin=9, **value_override),
        shipment("FMP-NO-SELLER", seller_id=None, **undispatched, **value_override),
        shipment(None),
        shipment(""),
    ]
    source = write_tables(
        tmp_path / "source",
        shipment=parcels,
        geo=[{"pin": pin, "pin_key": pin} for pin in (1, 2)],
        rate_card=[make_rate_line()],
    )
    assert_same_rows(
        collect_rows(billing.billing_close(spark, source, tmp_path)),
        [
            (1, 202201, 1, 0, 47.0, 0, 0.0),
            (1, 202301, 0, 0, 0.0, 1, 94.009),
            (1, 202401, 1, 0, 47.0, 1, 47.0045),
            (None, 0, 0, 0, 0.0, 1, 47.0045),
        ],
    )
    statements_df = spark.read.parquet(
        f"{close.get_current_close_dir(spark, tmp_path)}/seller_statements"
    )
    assert sorted(collect_rows(statements_df)) == [
        (1, 1, 0, 47, 0, 47, 47, 202201),
        (1, 1, 0, 47, 0, 47, 94, 202401),
    ]
