"""Predictions, forecasts, segments and anomaly scores."""

from ratewright.plans.models.anomalies import billing_anomalies
from ratewright.plans.models.forecast import seller_volume_forecast
from ratewright.plans.models.parcels import (
    missing_weight_model,
    rto_risk_model,
    transit_days_model,
)
from ratewright.plans.models.segments import seller_segments

__all__ = [
    "billing_anomalies",
    "missing_weight_model",
    "rto_risk_model",
    "seller_segments",
    "seller_volume_forecast",
    "transit_days_model",
]
