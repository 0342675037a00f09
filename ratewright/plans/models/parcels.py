"""Parcel-level models for weight, transit time and return-to-origin (RTO) risk.

Each job trains on the shipments booked before ``cutoff``, saves its model in ``output_dir``, and
scores the remaining shipments with the saved model. Actuals are returned alongside the predictions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope, times, weights
from ratewright.functions.sql import all_of, clamp, case_when, all_not_null
from ratewright.operators.enrichment import (
    PARCEL_KEY,
    filter_billable,
    get_weight_readings,
)
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.learning import LinearModel
from ratewright.operators.places import normalize_location_names, with_source_and_dest
from ratewright.sources.storage import resolve_output_dir
from ratewright.sources.tables import Source, Tables

CUTOFF = date(2024, 2, 1)

BOOKED_WEIGHTS = (
    "sender_weight_g",
    "system_weight_g",
    "booked_weight_g",
    "booked_volumetric_g",
)

# Log of the highest-priority weight known at booking. Non-positive weights are skipped because
# their log is null.
_WEIGHTS_BY_PRIORITY = ("booked_billable_g", *BOOKED_WEIGHTS, weights.DEFAULT_G)
LOG_BASELINE_WEIGHT = (
    f"coalesce({', '.join(f'ln({grams})' for grams in _WEIGHTS_BY_PRIORITY)})"
)

# Predicts a log-scale correction to the baseline weight. The label is clipped so that faulty scans
# do not skew the fit.
MAX_LOG_CORRECTION = 1.5
WEIGHT_MODEL = LinearModel(
    label=clamp("ln(measured_g) - log_guess", -MAX_LOG_CORRECTION, MAX_LOG_CORRECTION),
    numbers={"guess": "log_guess"}
    | {name: f"ln({name}) - log_guess" for name in BOOKED_WEIGHTS},
    categories={
        "weights_known": f"array({', '.join(f'{name} > 0' for name in BOOKED_WEIGHTS)})",
        "weight_type": "booked_weight_type",
    },
    entities={
        "seller": "seller_id",
        "seller_without_size": "IF(booked_volumetric_g IS NULL, seller_id, NULL)",
    },
    shrinkage=5,
    slots=256,
)

# The label is log-transformed so that long-tail delays do not inflate the predicted typical time.
TRANSIT_MODEL = LinearModel(
    label="log1p(actual_days)",
    numbers={
        "days_left": f"log1p({times.plausible_elapsed_days('dispatch_ts', 'promise_ts')})"
    },
    categories={
        "days_promised": times.calendar_days_between("created_ts", "promise_ts"),
        "has_days_left": f"{times.plausible_elapsed_days('dispatch_ts', 'promise_ts')} IS NOT NULL",
        "courier": "array(carrier, STRING(courier_id))",
        "hub": "delivery_hub_id",
        "service": "array(left(priority, 3), zone_flag)",
        "handling": "array(dangerous_flag, surface_only_flag)",
        "distance": "fin_zone",
        "regions": "array(source_zone, dest_zone)",
        "dest_state": "dest_state",
        "dispatch_hour": "hour(dispatch_ts)",
    },
    shrinkage=5,
)

RETURN_MODEL = LinearModel(
    label="returned",
    numbers={
        "value": "ln(shipment_value / 1000)",
        "weight": "ln(booked_billable_g / 1000)",
    },
    categories={
        "payment": "upper(trim(payment_type))",
        "speed": "left(priority, 3)",
        "distance": "zone_flag",
        "dest_state": "dest_state",
        "dest_city": "dest_city",
    },
    entities={"seller": "seller_id", "dest_pin": "dest_pin"},
    shrinkage=15,
    is_probability=True,
)


def missing_weight_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict weight from booking data to improve on the flat default for unweighed parcels.

    Scores shipments booked on or after ``cutoff``, plus earlier ones that were never weighed.
    """
    tables = Tables.open(spark, source)
    model_path = f"{resolve_output_dir(spark, output_dir)}/missing_weight_model"
    readings = get_weight_readings(tables.weight_estimate).where(
        "estimated_weight_g > 0"
    )
    measured_weights = summarize(
        readings, PARCEL_KEY, measured_g="max(estimated_weight_g)"
    )
    shipments = derive(
        join_lookup(filter_billable(tables.shipment), measured_weights, PARCEL_KEY),
        log_guess=LOG_BASELINE_WEIGHT,
    )
    is_training_row = all_of(
        all_not_null("measured_g"), f"created_ts < {times.midnight_literal(cutoff)}"
    )
    WEIGHT_MODEL.train(shipments.where(is_training_row), model_path)
    correction = clamp("prediction", -MAX_LOG_CORRECTION, MAX_LOG_CORRECTION)
    return WEIGHT_MODEL.score(
        shipments.where(f"{is_training_row} IS NOT TRUE"), model_path
    ).selectExpr(
        "tracking_id",
        "created_ts",
        "measured_g",
        f"{weights.DEFAULT_G} AS default_g",
        f"exp(log_guess + {correction}) AS predicted_g",
    )


def transit_days_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict days from dispatch to delivery, to assign undelivered parcels a realistic band."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/transit_days_model"
    train_df, test_df = _split_train_test(
        Tables.open(spark, source),
        cutoff,
        actual_days=times.plausible_elapsed_days("dispatch_ts", "delivered_ts"),
    )
    TRANSIT_MODEL.train(train_df.where(all_not_null("actual_days")), model_path)
    return TRANSIT_MODEL.score(test_df, model_path).selectExpr(
        "tracking_id",
        "created_ts",
        "actual_days",
        f"{clamp('expm1(prediction)', 0, times.MAX_PLAUSIBLE_DAYS)} AS predicted_days",
    )


def rto_risk_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict a parcel's return-to-origin probability from features known at booking.

    Includes only parcels with a final outcome: returned to origin or delivered.
    """
    model_path = f"{resolve_output_dir(spark, output_dir)}/rto_risk_model"
    label_conditions = {
        "1": scope.RETURNED_TO_ORIGIN,
        "0": all_of(scope.FORWARD, scope.DELIVERED),
    }
    train_df, test_df = _split_train_test(
        Tables.open(spark, source), cutoff, returned=case_when(label_conditions)
    )
    RETURN_MODEL.train(train_df.where(all_not_null("returned")), model_path)
    return RETURN_MODEL.score(
        test_df.where(all_not_null("returned")), model_path
    ).selectExpr("tracking_id", "created_ts", "returned", "prediction AS risk")


def _split_train_test(
    tables: Tables, cutoff: date, **label_exprs: str
) -> tuple[DataFrame, DataFrame]:
    """Add locations and labels to billable shipments, then split by booking time at ``cutoff``."""
    shipments = derive(
        with_source_and_dest(
            filter_billable(tables.shipment), normalize_location_names(tables.geo)
        ),
        **label_exprs,
    )
    cutoff_ts = times.midnight_literal(cutoff)
    return shipments.where(f"created_ts < {cutoff_ts}"), shipments.where(
        f"created_ts >= {cutoff_ts}"
    )
