"""Derive billable weight from scanner readings."""

from ratewright import tariff
from ratewright.functions.sql import case_when, quoted

# The greater of volumetric and dead weight. Null if the volumetric weight is missing.
ESTIMATED_G = "IF(volumetric_weight_g IS NULL, NULL, greatest(dead_weight_g, volumetric_weight_g))"

# Default weight for unweighed parcels.
_FROM_MARKETPLACE = f"startswith(tracking_id, {quoted(tariff.MARKETPLACE_ID_PREFIX)})"
DEFAULT_G = (
    f"IF({_FROM_MARKETPLACE}, {tariff.MARKETPLACE_DEFAULT_G}, {tariff.OTHER_DEFAULT_G})"
)

UNWEIGHED = "(coalesce(estimated_weight_g, 0) = 0)"
OVERSIZED = f"(estimated_weight_g > {tariff.OVERSIZED_THRESHOLD_G})"

BILLABLE_G = case_when(
    {DEFAULT_G: UNWEIGHED, str(tariff.OVERSIZED_BILLED_G): OVERSIZED},
    otherwise="estimated_weight_g",
)
BILLABLE_KG = "(billable_weight_g / 1000)"

# Weight bucket lower bound and label, e.g. 1000-1500. The upper bound is exclusive.
BUCKET_MIN_G = (
    f"(floor(billable_weight_g / {tariff.WEIGHT_BUCKET_G}) * {tariff.WEIGHT_BUCKET_G})"
)
BUCKET_LABEL = (
    f"(STRING(bucket_min_g) || '-' || STRING(bucket_min_g + {tariff.WEIGHT_BUCKET_G}))"
)


def slab_count(grams: str) -> str:
    """Return the number of buckets up to and including the one that contains the weight."""
    return f"(floor({grams} / {tariff.WEIGHT_BUCKET_G}) + 1)"
