"""Usage and revenue per rate, aggregated at a grain fine enough to simulate other rate cards."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame

from ratewright import tariff
from ratewright.functions import charges, service
from ratewright.functions.charges import Charge
from ratewright.functions.sql import (
    ALWAYS,
    all_of,
    case_when_label,
    case_when,
    is_in,
    all_not_null,
    quoted,
    stack_rows,
)
from ratewright.operators.frames import derive, summarize
from ratewright.operators.ordering import over
from ratewright.operators.rating import IS_FIRST_LINE, get_numbered_lines
from ratewright.operators.volumes import find_busy_days
from ratewright.plans.rate_cards.designs import BUCKETS, FEES
from ratewright.sources.schemas import RATE_CARD
from ratewright.sources.tables import Tables

CELL_KEY = ["zone_code", "bucket_min_g", "days", "rate"]

# Placeholder rate for charges on shipments with no rate line or a negative weight. These are never
# repriced, so the amount is the same on a seller's current bill and under every design.
UNCHANGED = "unchanged"

# Whether each rate is billed only in the SLA band that contains the delivery days. Unbanded rates
# would be billed again in a second band, so a design assigns their full price to the first band.
IS_BANDED = {
    rate: charge.gate == charges.IN_SLA_BAND
    for charge in charges.BILLED_CHARGES.values()
    for rate in (charge.price, *charge.special)
    if rate in RATE_CARD.names
}

IN_WEIGHT_RANGE = f"bucket_min_g IN {tuple(BUCKETS)}"


def band_starts(rate_card: DataFrame) -> list[int]:
    """Return the distinct start days of the card's SLA bands, sorted and beginning with 0."""
    starts = rate_card.where(f"sla_min BETWEEN 1 AND {tariff.OPEN_BAND_DAYS}").select(
        "sla_min"
    )
    return [0, *sorted(row.sla_min for row in starts.distinct().collect())]


def compute_usage_per_seller(tables: Tables, sla_starts: Sequence[int]) -> DataFrame:
    """Aggregate how often each rate applies (``uses``) and its ``revenue``, by seller and cell.

    Revenue sums to the seller's current total bill. ``days`` is the largest value in ``sla_starts``
    that does not exceed the delivery days.
    """
    signed_charges = {
        name: (1, charge) for name, charge in charges.BILLED_CHARGES.items()
    }
    signed_charges[charges.DISCOUNT_NAME] = (-1, charges.REPLACEMENT_DISCOUNT)
    charge_exprs = {
        name: f"{_charge_usage_expr(charge, sign, sla_starts)}, {sign} * {name}"
        for name, (sign, charge) in signed_charges.items()
    }
    lines = derive(
        get_numbered_lines(tables, find_busy_days(tables.shipment)),
        **{name: f"DOUBLE({charges.AMOUNTS[name]})" for name in signed_charges},
    )
    charge_rows = lines.selectExpr(
        "seller_id",
        "zone_code",
        "bucket_min_g",
        "line_number",
        "copies",
        f"{stack_rows(charge_exprs)} AS (charge, is_due, rate, days, one_use, amount)",
    )
    is_redesigned = all_of(IN_WEIGHT_RANGE, all_not_null("zone_code"))
    charge_rows = derive(
        charge_rows.where("is_due"),
        rate=f"IF({is_redesigned}, rate, {quoted(UNCHANGED)})",
        bucket_min_g=f"IF({is_redesigned}, bucket_min_g, NULL)",
    )
    return summarize(
        charge_rows,
        ["seller_id", *CELL_KEY],
        uses=f"coalesce(sum(one_use * copies) FILTER (WHERE {IS_FIRST_LINE}), 0)",
        revenue="coalesce(sum(amount * copies), 0)",
    )


def _charge_usage_expr(charge: Charge, sign: int, sla_starts: Sequence[int]) -> str:
    """Build SQL expressions for whether a charge is due, its rate, days and quantity per use."""
    depends_on_sla = charge.gate != ALWAYS
    is_due = all_of(
        charge.due, f"sla <= {tariff.OPEN_BAND_DAYS}" if depends_on_sla else ALWAYS
    )
    band_start = case_when(
        {str(start): f"sla >= {start}" for start in reversed(sla_starts)}
    )
    days = band_start if depends_on_sla else sla_starts[-1]
    if charge.price in IS_BANDED:
        rate = case_when_label(charge.special, charge.price)
        quantity = "1D"
        days = days if IS_BANDED[charge.price] else 0
    else:
        rate = quoted(FEES)
        quantity = f"{sign} * DOUBLE({charge.applicable_price})"
    return f"{is_due}, {rate}, {days}, {quantity}"


def compute_usage_per_cell(
    usage: DataFrame, rate_card: DataFrame, sla_starts: Sequence[int]
) -> pd.DataFrame:
    """Aggregate usage across sellers into 8 zones x 31 buckets x 12 rates per band start."""
    redesigned = usage.where(f"rate <> {quoted(UNCHANGED)}")
    totals = summarize(redesigned, CELL_KEY, uses="sum(uses)", revenue="sum(revenue)")
    cells = totals.join(
        _compute_list_prices(rate_card, sla_starts), CELL_KEY, "full"
    ).fillna(0, ["uses", "revenue"])
    return cells.toArrow().to_pandas()


def _compute_list_prices(rate_card: DataFrame, sla_starts: Sequence[int]) -> DataFrame:
    """Average each rate's list price, forward-filling missing buckets from the next lighter one."""
    rate_exprs = {
        rate: f"{rate}, {sla_starts[-1] if is_banded else 0}"
        for rate, is_banded in IS_BANDED.items()
    }
    list_prices = (
        rate_card.where(all_of(IN_WEIGHT_RANGE, is_in("zone_code", *service.ZONES)))
        .selectExpr(
            "zone_code",
            "bucket_min_g",
            f"{stack_rows(rate_exprs)} AS (rate, price, last_day)",
        )
        .where(all_not_null("price"))
    )
    avg_prices = summarize(
        list_prices,
        ["zone_code", "rate", "last_day", "bucket_min_g"],
        list_price="DOUBLE(avg(price))",
    )
    bucket_window = over(["zone_code", "rate"], ["bucket_min_g"])
    avg_prices = derive(
        avg_prices, up_to_g=f"lead(bucket_min_g - 1, 1, {BUCKETS[-1]}) {bucket_window}"
    )
    buckets = f"explode(sequence(bucket_min_g, up_to_g, {BUCKETS.step}))"
    days = f"explode(array({', '.join(map(str, sla_starts))}))"
    exploded = derive(derive(avg_prices, bucket_min_g=buckets), days=days)
    return exploded.where("days <= last_day").select(*CELL_KEY, "list_price")
