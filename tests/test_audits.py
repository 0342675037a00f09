"""Tests for the revenue leakage audits, using hand-calculated expected results."""

from datetime import datetime

from ratewright.plans.audits import (
    late_delivery_cost,
    misspelt_code_cost,
    unbilled_legs,
)
from tests.support import (
    assert_same_rows,
    make_rate_line,
    collect_rows,
    shipment,
    write_tables,
)


def test_misspelt_code_cost_compares_original_and_corrected_revenue(spark, tmp_path):
    # With correct codes, each parcel is charged 40 for the leg, 6 for pickup and 1 for risk. A
    # return pickup is charged 35, plus 10 for handling and 1 for risk, less 10 for a replacement.
    source = write_tables(
        tmp_path,
        shipment=[
            shipment("FMP-RIGHT"),
            shipment("FMP-UNKNOWN", priority="economy", zone_flag=None),
            shipment(None, carrier="fsd"),
            shipment("FMP-CARRIER", carrier="fsd"),
            *[shipment("FMP-TWICE", priority="NORMAL")] * 2,
            shipment("FMP-ZONE", fin_zone="intracity ", payment_type=" cod"),
            shipment("FMP-STATUS", status="PICKUP_LEG_COMPLETE"),
            shipment("FMP-PADDED", shipment_type="rvp", reverse_type="replacement "),
            shipment("FMP-ANY-CASE", shipment_type="rvp", reverse_type="REPLACEMENT"),
        ],
        rate_card=[make_rate_line()],
    )
    assert_same_rows(
        collect_rows(misspelt_code_cost(spark, source)),
        [
            ("carrier", 1, 0.0, 47.0, 47.0, 0.0),
            ("priority", 1, 14.0, 94.0, 80.0, 0.0),
            ("payment_type,fin_zone", 1, 1.0, 67.0, 66.0, 0.0),
            ("status", 1, 47.0, 7.0, 0.0, 40.0),
            ("reverse_type", 1, 46.0, 36.0, 0.0, 10.0),
        ],
    )


def test_unbilled_legs_are_counted_once_at_applicable_rate(spark, tmp_path):
    june_timestamps = {
        "dispatch_ts": datetime(2024, 6, 1),
        "delivered_ts": datetime(2024, 6, 1),
    }
    source = write_tables(
        tmp_path,
        shipment=[
            shipment("FMP-BILLED"),
            *[shipment("FMP-SAME-DAY", priority="SDD", **june_timestamps)] * 2,
            shipment("FMP-NO-END", delivered_ts=None),
            shipment("FMP-SLOW", delivered_ts=datetime(2024, 1, 30)),
            shipment("FMP-ECONOMY", priority="Economy"),
            shipment("FMP-ODD", priority="sdd"),
            shipment("FMP-NEXT-DAY", priority="NDD"),
        ],
        weight_estimate=[
            *(
                {"tracking_id": "FMP-SAME-DAY", "volumetric_weight_g": g}
                for g in (600, 700, 700)
            ),
            *(
                {"tracking_id": "FMP-BILLED", "volumetric_weight_g": g}
                for g in (600, 9000)
            ),
        ],
        rate_card=[make_rate_line(sla_max=9, ndd_charge=None)],
    )
    assert sorted(collect_rows(unbilled_legs(spark, source).drop("service_zone"))) == [
        ("economy", 1, 1, 40),
        ("no_band", 1, 1, 40),
        ("no_line", 1, 1, 100),
        ("no_sla", 1, 1, 40),
        ("null_rate", 1, 0, 0),
        ("unknown_priority", 1, 1, 40),
    ]


def test_late_delivery_cost_reports_losses_and_gains_and_ignores_sentinel_dates(
    spark, tmp_path
):
    def make_delivered_shipment(delivered_ts: datetime) -> dict:
        return shipment(
            f"FMP-{delivered_ts}",
            promise_ts=datetime(2024, 1, 12),
            delivered_ts=delivered_ts,
        )

    delivery_times = [datetime(2024, 1, day, 23) for day in (12, 15, 25)] + [
        datetime(2099, 12, 31)
    ]
    source = write_tables(
        tmp_path,
        shipment=list(map(make_delivered_shipment, delivery_times)),
        rate_card=[
            make_rate_line(sla_max=3),
            make_rate_line(sla_min=4, sla_max=9, forward_rate=25),
            make_rate_line(sla_min=10, forward_rate=42),
        ],
    )
    assert collect_rows(late_delivery_cost(spark, source)) == [
        (None, 202401, 2, 1, 67, 80, 15, 2)
    ]
