"""Seller activity, retention and geographic reach."""

from ratewright.plans.sellers.activity import first_mile_tier_spells, seller_cohorts
from ratewright.plans.sellers.reach import approx_seller_reach

__all__ = ["approx_seller_reach", "first_mile_tier_spells", "seller_cohorts"]
