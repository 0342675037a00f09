"""Tests that the models beat their baselines on holdout data and handle edge-case input."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from ratewright import Tables
from ratewright.operators.frames import derive
from ratewright.plans import models
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    shipment,
    write_tables,
)

SCORING_FILTER = "created_ts >= '2024-02-01'"


def test_weight_model_beats_default_and_booked_weight_baselines(spark, sample_dir):
    scored = (
        models.missing_weight_model(spark, sample_dir).toArrow().to_pandas().dropna()
    )
    booking_error_sql = f"""
        SELECT median(abs(estimated_weight_g - coalesce(booked_billable_g, 0)))
        FROM $weighed_shipments WHERE estimated_weight_g > 0 AND {SCORING_FILTER}
    """
    median_abs_error = (scored.predicted_g - scored.measured_g).abs().median()
    assert (
        median_abs_error < 0.3 * (scored.default_g - scored.measured_g).abs().median()
    )
    assert (
        median_abs_error
        < 0.8 * collect_rows(run_duckdb_query(sample_dir, booking_error_sql))[0][0]
    )


def test_transit_model_beats_median_baseline(spark, sample_dir):
    scored = models.transit_days_model(spark, sample_dir).toArrow().to_pandas().dropna()
    mean_abs_error = (scored.predicted_days - scored.actual_days).abs().mean()
    assert (
        mean_abs_error
        < 0.6 * (scored.actual_days.median() - scored.actual_days).abs().mean()
    )


def test_rto_risk_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    scored = models.rto_risk_model(spark, sample_dir).toArrow().to_pandas()
    num_positive = scored.returned.sum()
    num_negative = (1 - scored.returned).sum()
    auc = (
        scored.risk.rank()[scored.returned == 1].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert auc > 0.65
    assert scored.risk.mean() == pytest.approx(scored.returned.mean(), abs=0.02)


@pytest.mark.parametrize(
    "job, outcome, other_value",
    [
        (models.transit_days_model, "delivered_ts", "dispatch_ts + INTERVAL 30 DAY"),
        (models.rto_risk_model, "shipment_type", "'approved_rto'"),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, awkward_dir, job, outcome, other_value
):
    tables = Tables.open(spark, awkward_dir).where(
        "status = 'delivered' AND shipment_type IN ('forward', 'approved_rto')"
    )
    perturbed_df = derive(
        tables.shipment, **{outcome: f"IF({SCORING_FILTER}, {other_value}, {outcome})"}
    )
    before, after = (
        sorted(row[-1] for row in collect_rows(job(spark, source)))
        for source in (tables, tables.using(shipment=perturbed_df))
    )
    assert len(set(before)) > 10
    assert after == pytest.approx(before, rel=1e-5)


def test_holdout_parcel_weights_do_not_leak_into_model(spark, awkward_dir):
    tables = Tables.open(spark, awkward_dir)
    train_ids_df = tables.shipment.where(f"NOT {SCORING_FILTER}").selectExpr(
        "tracking_id", "true AS trains"
    )
    readings_df = tables.weight_estimate.join(
        train_ids_df.distinct(), "tracking_id", "left"
    )
    perturbed_df = derive(
        readings_df, dead_weight_g="IF(trains, dead_weight_g, 77777)"
    ).drop("trains")
    before, after = (
        sorted(
            row[-1] for row in collect_rows(models.missing_weight_model(spark, source))
        )
        for source in (tables, tables.using(weight_estimate=perturbed_df))
    )
    assert len(set(before)) > 10
    assert after == pytest.approx(before, rel=1e-5)


@pytest.mark.parametrize(
    "job, is_scored, highest",
    [
        (
            models.missing_weight_model,
            f"""({SCORING_FILTER}) IS NOT FALSE OR tracking_id NOT IN
                (SELECT tracking_id FROM $weighed_shipments WHERE estimated_weight_g > 0)""",
            math.inf,
        ),
        (models.transit_days_model, SCORING_FILTER, math.inf),
        (
            models.rto_risk_model,
            f"""{SCORING_FILTER} AND
                (shipment_type ILIKE '%rto%'
                OR shipment_type = 'forward' AND status = 'delivered')""",
            1,
        ),
    ],
)
@pytest.mark.parametrize("with_history", [True, False])
def test_every_eligible_edge_case_row_gets_a_prediction(
    spark, awkward_dir, job, is_scored, highest, with_history
):
    input_filter = "true" if with_history else SCORING_FILTER
    scored = collect_rows(
        job(spark, Tables.open(spark, awkward_dir).where(input_filter))
    )
    expected = run_duckdb_query(
        awkward_dir, f"FROM $billable_shipments WHERE ({is_scored}) AND {input_filter}"
    )
    assert_same_rows(
        (row[:2] for row in scored), collect_rows(expected, "tracking_id", "created_ts")
    )
    assert all(0 <= prediction < highest for *_, prediction in scored)


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    daily_rows = collect_rows(
        run_duckdb_query(large_sample_dir, "FROM $stream_seller_daily_volume")
    )
    volume = Counter({(seller, day): parcels for seller, day, parcels, _ in daily_rows})
    active_sellers = {
        seller
        for seller, day in volume
        if date(2024, 1, 19) <= day <= date(2024, 2, 15)
    }
    horizon = [date(2024, 2, 16) + timedelta(offset) for offset in range(14)]

    rows = collect_rows(models.seller_volume_forecast(spark, large_sample_dir))
    expected = [
        (seller, day, volume[seller, day])
        for seller in sorted(active_sellers)
        for day in horizon
    ]
    assert sorted(row[:3] for row in rows) == expected
    baseline_dates = {
        day: day - timedelta(7 if day < horizon[7] else 14) for day in horizon
    }
    naive_error = sum(
        abs(volume[seller, baseline_dates[day]] - n) for seller, day, n in expected
    )
    assert (
        sum(abs(forecast - actual) for *_, actual, forecast in rows) < 0.9 * naive_error
    )
    assert sum(row[3] for row in rows) == pytest.approx(
        sum(row[2] for row in rows), rel=0.2
    )


def test_forecast_does_not_use_future_data(spark, awkward_dir):
    tables = Tables.open(spark, awkward_dir)
    with_future, without_future = (
        collect_rows(models.seller_volume_forecast(spark, source).drop("actual"))
        for source in (tables, tables.where("origin_ts < '2024-02-16'"))
    )
    assert sorted(with_future) == sorted(without_future)
    assert with_future and all(forecast >= 0 for *_, forecast in with_future)


def test_segments_are_compact_and_centroids_are_written(spark, sample_dir, tmp_path):
    sellers = np.array(
        sorted(collect_rows(models.seller_segments(spark, sample_dir, tmp_path)))
    )
    profiles_sql = """
        SELECT seller_id, avg(ln(shipment_value)), avg(ln(booked_billable_g)),
            avg(if(payment_type = 'COD', 1, 0))
        FROM $billable_shipments
        WHERE seller_id IS NOT NULL AND shipment_value > 0 AND booked_billable_g > 0
        GROUP BY ALL HAVING count(*) >= 10 ORDER BY seller_id
    """
    np.testing.assert_allclose(
        sellers[:, :4],
        collect_rows(run_duckdb_query(sample_dir, profiles_sql)),
        rtol=1e-12,
    )

    features = sellers[:, 1:4]
    labels = sellers[:, 4].astype(int)
    scaled_features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() > 0.97
    assert ((scaled_features - centroids[labels]) ** 2).sum() < 0.5 * (
        scaled_features**2
    ).sum()
    centroids_df = spark.read.parquet(str(tmp_path / "seller_segment_centres"))
    assert dict(collect_rows(centroids_df, "segment", "sellers")) == Counter(labels)


@pytest.mark.parametrize("sellers", [0, 1, 3])
def test_too_few_or_identical_sellers_share_one_segment(spark, tmp_path, sellers):
    rows = [
        shipment(seller_id=seller, booked_billable_g=700)
        for seller in range(sellers)
        for _ in range(10 + seller)
    ]
    segments_df = models.seller_segments(spark, write_tables(tmp_path, shipment=rows))
    assert collect_rows(segments_df, "segment") == [(0,)] * sellers


@pytest.mark.parametrize("factor", [10, 0])
def test_mistyped_rate_is_flagged_as_anomaly(spark, sample_dir, factor):
    tables = Tables.open(spark, sample_dir)
    rate_filter = "zone_code = 'ROI_BLENDED' AND rate_month = 1 AND bucket_min_g = 2000"
    mistyped_rates_df = derive(
        tables.rate_card, forward_rate=f"forward_rate * IF({rate_filter}, {factor}, 1)"
    )
    mispriced_sql = f"SELECT tracking_id FROM $rated_lines WHERE {rate_filter} AND forward_revenue > 0"

    scores_df = models.billing_anomalies(
        spark, tables.using(rate_card=mistyped_rates_df)
    )
    flagged_ids = set(collect_rows(scores_df.where("is_anomaly"), "tracking_id"))
    mispriced_ids = set(collect_rows(run_duckdb_query(sample_dir, mispriced_sql)))
    assert len(mispriced_ids & flagged_ids) > 0.9 * len(mispriced_ids) > 10
    assert len(flagged_ids) < 0.03 * scores_df.count()
    explained_df = scores_df.where(
        "billed_carriage = 0 AND score >= 5 AND NOT is_anomaly"
    )
    reasons = {reason for (reason,) in collect_rows(explained_df, "explained_by")}
    assert {"no_line", "no_sla", "null_price"} <= reasons and None not in reasons


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_billing_anomalies_scores_each_parcel_once_across_all_charges(
    spark, request, as_if_large, tables
):
    source = request.getfixturevalue(tables)
    totals_sql = """
        SELECT tracking_id, coalesce(sum(amount), 0)::DOUBLE
        FROM (SELECT DISTINCT tracking_id FROM $billable_shipments)
        LEFT JOIN $ledger_lines USING (tracking_id) GROUP BY ALL
    """
    total_expr = "billed_carriage + billed_returns + billed_fees"
    scores_df = derive(models.billing_anomalies(spark, source), bill=total_expr)
    rows = collect_rows(scores_df, "tracking_id", "bill", "score")
    expected = dict(collect_rows(run_duckdb_query(source, totals_sql)))
    assert len(rows) == len(expected)
    assert {tracking_id: total for tracking_id, total, _ in rows} == pytest.approx(
        expected, abs=1e-6
    )
    assert all(0 <= score < math.inf for *_, score in rows)
