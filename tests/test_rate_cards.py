"""Tests for rate card repricing and redesign."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pandas as pd
import pytest

from ratewright import Tables
from ratewright.plans.rate_cards import rate_card_redesign, rate_card_repricing
from ratewright.plans.rate_cards.designs import (
    BUCKETS,
    RateCardDesign,
    find_optimal_slab_starts,
)
from tests.support import make_rate_line, collect_rows, shipment, write_tables


def test_identical_rate_cards_leave_bills_unchanged(spark, awkward_dir):
    tables = Tables.open(spark, awkward_dir)
    repriced_df = rate_card_repricing(
        spark, tables.using(rate_card_next=tables.rate_card)
    )
    assert set(collect_rows(repriced_df, "dearer", "cheaper", "delta")) == {(0, 0, 0)}


def test_small_rate_change_keeps_precision_at_max_shipment_value(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        shipment=[shipment(shipment_value=Decimal("99999999999999.9999"))] * 3,
        rate_card=[make_rate_line()],
        rate_card_next=[make_rate_line(forward_rate=Decimal("40.0001"))],
    )
    assert collect_rows(rate_card_repricing(spark, source_dir), "dearer", "delta") == [
        (1, 0.0003)
    ]


def test_repricing_with_proposed_card_matches_projected_bills(
    spark, sample_dir, tmp_path
):
    rate_lines_df = rate_card_redesign(spark, sample_dir, tmp_path)
    tables = Tables.open(spark, sample_dir)
    proposed_card_df, projected_bills_df = (
        spark.read.parquet(str(tmp_path / table))
        for table in ("proposed_rate_card", "proposed_bills")
    )
    repriced_pdf = (
        rate_card_repricing(spark, tables.using(rate_card_next=proposed_card_df))
        .toArrow()
        .to_pandas()
    )

    assert rate_lines_df.count() < tables.rate_card.count() / 20
    assert rate_lines_df.where("(forward_rate > 0) IS NOT TRUE").isEmpty()
    assert abs(repriced_pdf.delta.sum()) < 0.0001 * repriced_pdf.current_total.sum()
    assert repriced_pdf.delta.abs().sum() < 0.03 * repriced_pdf.current_total.sum()
    current_bills = sorted(
        bill for (bill,) in collect_rows(projected_bills_df, "current_bill") if bill
    )
    assert current_bills == pytest.approx(
        sorted(repriced_pdf.current_total[repriced_pdf.current_total != 0])
    )
    projected_deltas = collect_rows(
        projected_bills_df.selectExpr("proposed_bill - current_bill")
    )
    assert sorted(repriced_pdf.delta[repriced_pdf.delta != 0]) == pytest.approx(
        sorted(delta for (delta,) in projected_deltas if abs(delta) > 1e-6), abs=1e-5
    )


def test_edge_case_card_is_redesigned_without_gaps_or_overlaps(
    spark, awkward_dir, as_if_large
):
    lines_pdf = rate_card_redesign(spark, awkward_dir).toArrow().to_pandas()
    assert lines_pdf.proposed_revenue.sum() == pytest.approx(
        lines_pdf.current_revenue.sum(), rel=1e-4
    )
    coverage = (lines_pdf.slab_max_g - lines_pdf.slab_min_g + 1) * (
        lines_pdf.sla_max - lines_pdf.sla_min + 1
    )
    assert coverage.groupby(lines_pdf.zone_code).sum().tolist() == [15500 * 20001] * 8


def test_redesign_can_reuse_any_existing_sla_band_boundary(spark, tmp_path):
    slow_shipment = shipment(
        "FMP-SLOW", seller_id=2, delivered_ts=datetime(2024, 1, 30)
    )
    source_dir = write_tables(
        tmp_path,
        shipment=[shipment(), slow_shipment],
        rate_card=[
            make_rate_line(sla_max=10),
            make_rate_line(sla_min=11, forward_rate=5),
        ],
    )
    rate_lines_df = rate_card_redesign(spark, source_dir)
    assert set(collect_rows(rate_lines_df, "sla_min", "sla_max")) == {
        (0, 10),
        (11, 20000),
    }


def test_redesign_returns_no_rows_for_empty_input(spark, empty_dir):
    assert rate_card_redesign(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("slabs", [2, 3])
def test_optimal_slab_starts_minimize_squared_price_change(slabs):
    rng = random.Random(slabs)
    cells_pdf = pd.DataFrame(
        {"zone_code": zone, "rate": "forward_rate", "days": 0, "bucket_min_g": grams}
        for zone in ("LOCAL", "ZONAL")
        for grams in rng.sample(BUCKETS, 20)
    )
    cells_pdf["uses"] = [rng.randrange(1, 500) for _ in cells_pdf.index]
    cells_pdf["list_price"] = [
        30 + grams * rng.uniform(0.02, 0.03) for grams in cells_pdf.bucket_min_g
    ]
    cells_pdf["revenue"] = cells_pdf.uses * cells_pdf.list_price

    def compute_squared_error(slab_starts: tuple[int, ...]) -> float:
        priced_pdf = RateCardDesign(slab_starts, (0,)).prices(cells_pdf)
        return (priced_pdf.uses * (priced_pdf.price - priced_pdf.list_price) ** 2).sum()

    min_error = min(
        compute_squared_error((0, *boundaries))
        for boundaries in combinations(BUCKETS[1:], slabs - 1)
    )
    assert compute_squared_error(
        find_optimal_slab_starts(cells_pdf, slabs)[slabs]
    ) == pytest.approx(min_error)
