"""Grid search for a simpler rate card."""

from collections.abc import Iterable
from itertools import combinations, product

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ratewright import tariff
from ratewright.functions import money
from ratewright.functions.sql import is_in
from ratewright.operators.frames import derive, summarize
from ratewright.operators.sizing import materialize_summary
from ratewright.plans.rate_cards.designs import (
    BUCKETS,
    RateCardDesign,
    find_optimal_slab_starts,
)
from ratewright.plans.rate_cards.usage import (
    CELL_KEY,
    IS_BANDED,
    UNCHANGED,
    band_starts,
    compute_usage_per_cell,
    compute_usage_per_seller,
)
from ratewright.sources.schemas import RATE_CARD
from ratewright.sources.storage import resolve_output_dir, stage, write_table
from ratewright.sources.tables import Source, Tables

CARD_TABLE = "proposed_rate_card"
TRIALS_TABLE = "rate_card_trials"
BILLS_TABLE = "proposed_bills"

# Candidate weight slab counts.
SLAB_COUNTS = (2, 3, 4, 6, 8, 10, 12, 16)


def rate_card_redesign(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    tolerance: float = 0.01,
    max_bands: int = 2,
) -> DataFrame:
    """Return the lines of a rate card with few weight slabs and SLA bands, valid for all months.

    Each candidate design has up to ``max_bands`` bands, with start days taken from the current
    card, and is priced to be revenue-neutral per zone. Designs are scored by ``mean_bill_change``:
    the total absolute change in seller bills, as a fraction of current bills. The design with the
    fewest lines within ``tolerance`` of the best score is selected. Shipments are priced only once.

    Writes metrics for all designs to ``rate_card_trials``, per-seller bills to ``proposed_bills``
    and the card to ``proposed_rate_card``, in the standard schema used for pricing. The written
    card keeps the current coverage gaps, because filling them would itself be a price increase.
    """
    tables = Tables.open(spark, source)
    base_dir = resolve_output_dir(spark, output_dir)
    sla_starts = band_starts(tables.rate_card)
    usage = stage(compute_usage_per_seller(tables, sla_starts))
    cells = compute_usage_per_cell(usage, tables.rate_card, sla_starts)
    slab_starts = find_optimal_slab_starts(cells, max(SLAB_COUNTS))
    band_layouts = [
        (0, *splits)
        for n in range(max_bands)
        for splits in combinations(sla_starts[1:], n)
    ]
    designs = [
        RateCardDesign(slab_starts[n], bands)
        for n, bands in product(SLAB_COUNTS, band_layouts)
    ]

    bills = materialize_summary(_compute_seller_bills(usage, cells, designs))
    trials = write_table(
        _evaluate_designs(bills, designs), f"{base_dir}/{TRIALS_TABLE}"
    ).collect()
    changes = {trial.design: trial.mean_bill_change or 0.0 for trial in trials} or {
        0: 0.0
    }
    eligible = [
        idx
        for idx, change in changes.items()
        if change <= min(changes.values()) + tolerance
    ]
    selected_idx = min(
        eligible, key=lambda idx: (designs[idx].lines_per_zone, changes[idx], idx)
    )

    proposed_bills = bills.selectExpr(
        "seller_id", "current_bill", f"bills[{selected_idx}] AS proposed_bill"
    )
    write_table(proposed_bills, f"{base_dir}/{BILLS_TABLE}")
    lines = _build_card_lines(spark, designs[selected_idx], cells)
    write_table(_to_rate_card(lines, tables.rate_card), f"{base_dir}/{CARD_TABLE}")
    return derive(lines, mean_bill_change=f"{changes[selected_idx]}D")


def _compute_seller_bills(
    usage: DataFrame, cells: pd.DataFrame, designs: list[RateCardDesign]
) -> DataFrame:
    """Compute each seller's current bill and a ``bills`` array with one entry per design."""
    prices = {
        f"price_{n}": design.prices(cells)["price"] for n, design in enumerate(designs)
    }
    # Safe to broadcast: there is one row per cell, so the tariff bounds the table size.
    price_table = usage.sparkSession.createDataFrame(
        pa.table(cells[CELL_KEY].assign(**prices))
    )
    is_unchanged = is_in("rate", UNCHANGED)
    return summarize(
        usage.join(broadcast(price_table), CELL_KEY, "left"),
        ["seller_id"],
        current_bill="sum(revenue)",
        bills=_array_expr(
            f"sum(IF({is_unchanged}, revenue, uses * {price_col}))"
            for price_col in prices
        ),
    )


def _evaluate_designs(bills: DataFrame, designs: list[RateCardDesign]) -> DataFrame:
    abs_change = "abs(bill - current_bill)"
    return summarize(
        bills.selectExpr("current_bill", "posexplode(bills) AS (design, bill)"),
        ["design"],
        slab_starts=_array_expr(_array_expr(design.slab_starts) for design in designs)
        + "[design]",
        band_starts=_array_expr(_array_expr(design.band_starts) for design in designs)
        + "[design]",
        revenue_change=money.safe_divide(
            "sum(bill - current_bill)", "sum(current_bill)"
        ),
        mean_bill_change=money.safe_divide(
            f"sum({abs_change})", "sum(abs(current_bill))"
        ),
        sellers_within_5_percent=f"count_if({abs_change} <= 0.05 * abs(current_bill)) / count(*)",
    )


def _build_card_lines(
    spark: SparkSession, design: RateCardDesign, cells: pd.DataFrame
) -> DataFrame:
    def upper_bound_expr(start_col: str, *boundaries: int) -> str:
        return f"array_min(filter({_array_expr(boundaries)}, later -> later > {start_col})) - 1"

    def price_expr(rate: str) -> str:
        price = f"max(price) FILTER (WHERE {is_in('rate', rate)})"
        return price if IS_BANDED[rate] else f"IF(sla_min = 0, {price}, 0)"

    lines = summarize(
        spark.createDataFrame(pa.table(design.prices(cells))),
        ["zone_code", "slab_min_g", "sla_min"],
        **{rate: price_expr(rate) for rate in IS_BANDED},
        current_revenue="round(sum(revenue), 2)",
        proposed_revenue="round(sum(uses * price), 2)",
    )
    last_slab_end = BUCKETS[-1] + BUCKETS.step
    return lines.selectExpr(
        "zone_code",
        "INT(slab_min_g)",
        f"{upper_bound_expr('slab_min_g', *design.slab_starts, last_slab_end)} AS slab_max_g",
        "INT(sla_min)",
        f"{upper_bound_expr('sla_min', *design.band_starts, tariff.OPEN_BAND_DAYS + 1)} AS sla_max",
        *IS_BANDED,
        "current_revenue",
        "proposed_revenue",
    )


def _to_rate_card(lines: DataFrame, current_card: DataFrame) -> DataFrame:
    """Expand the lines to each month and weight bucket covered by the current card.

    Current lines for negative weights, which only match faulty readings, are kept unchanged.
    """
    monthly = derive(lines, rate_month="explode(sequence(1, 12))")
    buckets = f"explode(sequence(slab_min_g, slab_max_g, {tariff.WEIGHT_BUCKET_G}))"
    card = derive(monthly, bucket_min_g=buckets).to(RATE_CARD)
    covered = card.join(
        current_card, ["zone_code", "rate_month", "bucket_min_g"], "semi"
    )
    return covered.unionByName(current_card.where("bucket_min_g < 0"))


def _array_expr(elements: Iterable[object]) -> str:
    return f"array({', '.join(map(str, elements))})"
