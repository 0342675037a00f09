"""Rate card validation, comparison and design."""

from ratewright.plans.rate_cards.coverage import rate_coverage_gaps, rate_line_usage
from ratewright.plans.rate_cards.fitting import tariff_fit
from ratewright.plans.rate_cards.redesign import rate_card_redesign
from ratewright.plans.rate_cards.repricing import rate_card_repricing

__all__ = [
    "rate_card_redesign",
    "rate_card_repricing",
    "rate_coverage_gaps",
    "rate_line_usage",
    "tariff_fit",
]
