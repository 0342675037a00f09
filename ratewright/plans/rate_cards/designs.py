"""Simplified rate card designs and their revenue-neutral prices.

The input is ``cells``: the ``uses``, ``revenue`` and ``list_price`` of each rate per zone, weight
bucket and delivery day. The tariff bounds it to roughly 10,000 rows, regardless of shipment volume.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from ratewright import tariff

BUCKETS = range(0, tariff.OVERSIZED_THRESHOLD_G + 1, tariff.WEIGHT_BUCKET_G)

# Placeholder rate for charges that are not on the rate card. They are billed once per rate line
# reached, so their ``uses`` holds the amount per line and their price is the number of lines.
FEES = "fees"


@dataclass(frozen=True)
class RateCardDesign:
    """Lower bounds of a rate card's weight slabs (in grams) and SLA bands (in delivery days)."""

    slab_starts: tuple[int, ...]
    band_starts: tuple[int, ...]

    @property
    def lines_per_zone(self) -> int:
        return len(self.slab_starts) * len(self.band_starts)

    def prices(self, cells: pd.DataFrame) -> pd.DataFrame:
        """Assign each cell its slab, its band and a ``price`` that preserves its zone's revenue.

        Each rate is its current usage-weighted average, plus a share of the fees its slab loses by
        having fewer lines. Rates with no current revenue fall back to the average list price.
        """
        slab_idx = (
            np.searchsorted(self.slab_starts, cells["bucket_min_g"], side="right") - 1
        )
        band_idx = np.searchsorted(self.band_starts, cells["days"], side="right") - 1
        uses = cells["uses"]
        revenue = cells["revenue"]
        is_card_rate = cells["rate"] != FEES

        def group_ratio(
            numerator: pd.Series, denominator: pd.Series, *group_keys: object
        ) -> pd.Series:
            numerator, denominator = (
                amounts.groupby([cells["zone_code"], *group_keys]).transform("sum")
                for amounts in (numerator, denominator)
            )
            return (numerator / denominator).where((numerator > 0) & (denominator > 0))

        line_keys = (cells["rate"], slab_idx, band_idx)
        avg_list_price = group_ratio(
            cells["list_price"], cells["list_price"].notna(), *line_keys
        )
        target_revenue = revenue - ~is_card_rate * uses * (band_idx + 1)
        effective_price = group_ratio(revenue, uses, *line_keys) * group_ratio(
            target_revenue, is_card_rate * revenue, slab_idx
        )
        price = effective_price.fillna(avg_list_price)
        price *= group_ratio(target_revenue, is_card_rate * uses * price).fillna(1)
        return cells.assign(
            slab_min_g=np.take(self.slab_starts, slab_idx),
            sla_min=np.take(self.band_starts, band_idx),
            price=price.round(2).where(is_card_rate, band_idx + 1),
        )


def find_optimal_slab_starts(
    cells: pd.DataFrame, max_slabs: int
) -> dict[int, tuple[int, ...]]:
    """For each slab count, find the slab boundaries that minimize per-parcel price changes.

    Uses dynamic programming for optimal one-dimensional partitioning. Minimizing the squared change
    is equivalent to maximizing the sum of ``revenue ** 2 / uses`` across all rate lines.
    """
    rates = cells[cells["rate"] != FEES]
    cum_uses = _compute_prefix_sums(rates, "uses")
    cum_revenue = _compute_prefix_sums(rates, "revenue")

    def score_slab(start: int, end: int) -> float:
        counts = cum_uses[:, end] - cum_uses[:, start]
        sums = cum_revenue[:, end] - cum_revenue[:, start]
        return float(np.sum(sums[counts > 0] ** 2 / counts[counts > 0]))

    ends = range(1, len(BUCKETS) + 1)
    scores = {
        (start, end): score_slab(start, end) for end in ends for start in range(end)
    }
    # best[end] holds the best score for the first `end` buckets and the slab starts that give it.
    best = {end: (scores[0, end], (0,)) for end in ends}
    starts_by_count = {1: (0,)}
    for slab_count in range(2, max_slabs + 1):
        best = {
            end: max(
                (best[split][0] + scores[split, end], (*best[split][1], BUCKETS[split]))
                for split in range(slab_count - 1, end)
            )
            for end in ends[slab_count - 1 :]
        }
        starts_by_count[slab_count] = best[len(BUCKETS)][1]
    return starts_by_count


def _compute_prefix_sums(cells: pd.DataFrame, column: str) -> np.ndarray:
    """Return one row per zone and rate, where entry n sums ``column`` over the first n buckets."""
    sums = cells.groupby(["zone_code", "rate", "bucket_min_g"])[column].sum()
    per_bucket = sums.unstack().reindex(columns=BUCKETS).fillna(0)
    return np.pad(per_bucket, [(0, 0), (1, 0)]).cumsum(axis=1)
