"""Tests for reports and audits on small synthetic inputs, with hand-calculated expected values.

Unless a test overrides it, the freight charge per parcel is 40 in January and 50 in February.
"""

from datetime import date, datetime, timedelta

import pytest

from ratewright.plans import (
    audits,
    maintenance,
    network,
    rate_cards,
    reporting,
    sellers,
)
from tests.support import (
    make_change_event,
    make_rate_line,
    collect_rows,
    shipment,
    write_tables,
)

CARD = [
    make_rate_line(),
    make_rate_line(rate_month=2, forward_rate=50),
    make_rate_line(rate_month=2, bucket_min_g=1500, forward_rate=80),
]
GEO = [
    {"pin": pin, "pin_key": 100 + pin, "city": city, "zone": zone}
    for pin, city, zone in [
        (1, "PUNE", "WEST"),
        (2, "SURAT", "WEST"),
        (3, "AGRA", "NORTH"),
    ]
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects its rows, sorted and with floats rounded.

    The rate card and geo tables default to RATE_CARD and GEO.
    """

    def run_job(job, **tables: list[dict]) -> list[tuple]:
        result_df = job(
            spark, write_tables(tmp_path, **{"rate_card": CARD, "geo": GEO, **tables})
        )
        rounded_rows = (
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_rows(result_df)
        )
        return sorted(
            rounded_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job


def make_shipments(*row_overrides: dict) -> list[dict]:
    return [
        shipment(f"FMP-{index:03d}", **overrides)
        for index, overrides in enumerate(row_overrides)
    ]


def make_delivery_overrides(month: int, day: int, days: int = 1, **overrides) -> dict:
    dispatch_ts = datetime(2024, month, day)
    return {
        "dispatch_ts": dispatch_ts,
        "delivered_ts": dispatch_ts + timedelta(days),
        **overrides,
    }


def make_weight_readings(*grams_by_parcel: tuple[int, int]) -> list[dict]:
    return [
        {
            "tracking_id": f"FMP-{index:03d}",
            "dead_weight_g": grams,
            "volumetric_weight_g": 0,
        }
        for index, grams in grams_by_parcel
    ]


def test_revenue_restatement(run):
    change_ts = datetime(2024, 3, 1)
    changes = [
        make_change_event(1, change_ts, "FMP-COMES"),
        make_change_event(2, change_ts, "FMP-GOES", op="delete"),
    ]
    rows = run(
        maintenance.revenue_restatement,
        shipment=[shipment("FMP-STAYS")] * 70 + [shipment("FMP-GOES", seller_id=2)],
        shipment_change=changes,
    )
    assert rows == [
        ("FMP-COMES", "added", None, 40, None, 4, True),
        ("FMP-GOES", "removed", 40, None, 6, None, True),
        ("FMP-STAYS", "changed", 2800, 2800, 70 * 6, 70 * 4, False),
    ]


def test_revenue_cube(run):
    rows = run(
        reporting.revenue_cube,
        shipment=make_shipments(
            make_delivery_overrides(2, 1),
            make_delivery_overrides(1, 1, days=5, payment_type="COD"),
            make_delivery_overrides(6, 1),
        ),
        weight_estimate=make_weight_readings((0, 600), (0, 1600)),
    )
    assert rows[-1] == (15, None, None, None, None, 3, 50 + 80 + 40, 20, 18)
    assert [row[1:2] + row[5:7] for row in rows if row[0] == 7] == [
        (None, 1, 0),
        ("LOCAL", 2, 170),
    ]
    assert {
        sum(row[6] for row in rows if row[0] == grouping_id)
        for grouping_id in range(16)
    } == {170}


def test_revenue_bridge(run):
    rows = run(
        reporting.revenue_bridge,
        shipment=make_shipments(
            make_delivery_overrides(2, 1),
            make_delivery_overrides(2, 1),
            make_delivery_overrides(2, 1),
            make_delivery_overrides(1, 1),
        ),
        weight_estimate=make_weight_readings((0, 1600)),
    )
    assert rows == [("LOCAL", 202402, 40, 180, 2 * 40, 2 * 10, 40)]


def test_revenue_accrual(run):
    assert run(
        reporting.revenue_accrual,
        shipment=make_shipments(make_delivery_overrides(1, 31, days=3)),
    ) == [
        ("LOCAL", 202401, 202401, 10),
        ("LOCAL", 202401, 202402, 30),
    ]


def test_daily_revenue_trend(run):
    shipments = make_shipments(
        make_delivery_overrides(1, 25),
        make_delivery_overrides(1, 31),
        make_delivery_overrides(2, 1),
    )
    assert run(reporting.daily_revenue_trend, shipment=shipments) == [
        ("LOCAL", date(2024, 1, 25), 40, 40, 40, None),
        ("LOCAL", date(2024, 1, 31), 40, 80, 80, None),
        ("LOCAL", date(2024, 2, 1), 50, 90, 50, 40),
    ]


def test_lane_yield(run):
    rows = run(
        reporting.lane_yield,
        shipment=make_shipments({}, {}),
        weight_estimate=make_weight_readings((0, 500), (0, 750)),
        air_hops=[{"tracking_id": "FMP-001", "carrier": "FSD", "air_hops": 1}],
    )
    assert rows == [("PUNE", "SURAT", 2, 1.6, 120, 75, 0.5)]


def test_seller_concentration(run):
    shipments = make_shipments(
        *({"seller_id": seller_id} for seller_id in [7] * 16 + [3] * 3 + [5, None])
    )
    assert run(reporting.seller_concentration, shipment=shipments) == [
        (3, 2, 120, 0.95, "B"),
        (5, 3, 40, 1, "C"),
        (7, 1, 640, 0.8, "A"),
    ]


def test_top_sellers_by_zone(run):
    shipments = make_shipments(
        *({"seller_id": seller_id} for seller_id in [*range(1, 12), *[12] * 9])
    )
    assert [
        row[2:] for row in run(reporting.top_sellers_by_zone, shipment=shipments)
    ] == [
        (1, 12, 9, 360, 0.45),
        *((seller_id + 1, seller_id, 1, 40, 0.05) for seller_id in range(1, 10)),
    ]


def test_rate_coverage_gaps(run):
    rows = run(
        rate_cards.rate_coverage_gaps,
        shipment=make_shipments(
            *(make_delivery_overrides(month, 1) for month in range(1, 6)),
            {"delivered_ts": None},
        ),
        rate_card=[
            make_rate_line(),
            make_rate_line(rate_month=2, sla_min=2),
            *[make_rate_line(rate_month=3)] * 2,
            make_rate_line(rate_month=4, forward_rate=None),
        ],
    )
    reasons = ["no_sla", "no_band", "several_bands", "null_rate", "no_line"]
    assert rows == [
        ("LOCAL", month, 500, reason, 1, 1)
        for month, reason in enumerate(reasons, start=1)
    ]


def test_rate_line_usage(run):
    rate_card = [
        make_rate_line(sla_max=3),
        make_rate_line(sla_max=3),
        make_rate_line(sla_min=3),
        CARD[1],
    ]
    assert run(
        rate_cards.rate_line_usage, shipment=make_shipments({}), rate_card=rate_card
    ) == [
        ("LOCAL", 1, 500, 0, 3, 2, True, 1, 1),
        ("LOCAL", 1, 500, 3, 20000, 1, True, 1, 0),
        ("LOCAL", 2, 500, 0, 20000, 1, False, 0, 0),
    ]


def test_tariff_fit(run):
    rows = run(
        rate_cards.tariff_fit,
        shipment=make_shipments(
            make_delivery_overrides(2, 1), make_delivery_overrides(2, 1), {}
        ),
        weight_estimate=make_weight_readings((0, 500), (1, 1500)),
    )
    assert rows[0] == ("LOCAL", 1, 1, None, None, None)
    assert rows[1:] == [("LOCAL", 2, 2, 35, 30, pytest.approx(0, abs=1e-5))]


def test_cod_reconciliation(run):
    def make_cod_overrides(day: int, amount: int | None) -> dict:
        return make_delivery_overrides(
            1, day, 0, payment_type="COD", cod_amount_due=100, amount_collected=amount
        )

    shipments = make_shipments(
        make_cod_overrides(1, 90),
        make_cod_overrides(1, None),
        make_cod_overrides(2, 105),
    )
    assert run(audits.cod_reconciliation, shipment=shipments + shipments[:1]) == [
        (None, date(2024, 1, 1), 2, 2, 200, 90, 110, 110),
        (None, date(2024, 1, 2), 1, 0, 100, 105, -5, 105),
    ]


def test_double_bookings(run):
    timestamps = (
        datetime(2024, 1, 1) + timedelta(seconds=offset) for offset in (0, 0, 600, 1201)
    )
    shipments = make_shipments(*({"created_ts": ts} for ts in timestamps))
    assert [row[3:] for row in run(audits.double_bookings, shipment=shipments * 2)] == [
        ("FMP-001", "FMP-000", 0),
        ("FMP-002", "FMP-001", 600),
    ]


def test_first_mile_conflicts(run):
    shipments = make_shipments(
        {"fa_flag": 1}, {"seller_type": "FA"}, *[{}] * 299, {"seller_id": 2}
    )
    assert [
        row[2:] for row in run(audits.first_mile_conflicts, shipment=shipments)
    ] == [
        ("charged_unlabelled", 1, 6),
        ("exactly_300", 299, 299 * 6),
        ("labelled_uncharged", 1, 0),
    ]


def test_lookup_key_audit(run):
    rows = run(
        audits.lookup_key_audit,
        shipment=make_shipments({}, {}, {"dest_pin": None}),
        weight_estimate=make_weight_readings((0, 1), (0, 1), (0, 2), (1, 1), (9, 1)),
        air_hops=[{"tracking_id": "FMP-000", "carrier": "3PL"}],
    )
    assert rows == [
        ("air", 3, 0, 0, 0, 0),
        ("dest_pin", 1, 2, 0, 0, 2),
        ("source_pin", 0, 3, 0, 0, 2),
        ("weight", 1, 1, 1, 2, 1),
    ]


def test_repeat_billing(run):
    shipments = make_shipments({"carrier": "3PL"}, make_delivery_overrides(2, 1))
    rows = run(
        audits.repeat_billing,
        shipment=shipments + shipments[:1],
        weight_estimate=make_weight_readings(*[(0, 600)] * 3),
        rate_card=[*CARD, make_rate_line(sla_min=9)],
    )
    assert rows == [("FMP-000", 2, 6, 12, 120, 10, 110)]


def test_revenue_audit_sample(run):
    # Sampling points fall at cumulative revenue 1, 3, 5, ..., so the parcel covering (1, 2] is
    # not selected.
    rate_card = [
        make_rate_line(forward_rate=1),
        make_rate_line(rate_month=2, forward_rate=998),
    ]
    shipments = make_shipments({}, {}, make_delivery_overrides(2, 1))
    assert run(
        audits.revenue_audit_sample, shipment=shipments, rate_card=rate_card
    ) == [
        ("FMP-000", 1, 1, 1),
        ("FMP-002", 998, 1000, 499),
    ]


def test_seller_weight_gaps(run):
    declared_weights = [(1, 799)] * 6 + [(1, 800)] * 4 + [(2, 100)] * 9
    rows = run(
        audits.seller_weight_gaps,
        shipment=make_shipments(
            *(
                {"seller_id": seller_id, "sender_weight_g": grams}
                for seller_id, grams in declared_weights
            )
        ),
        weight_estimate=make_weight_readings(
            *((index, 1000) for index in range(19)), (0, 5)
        ),
    )
    assert rows == [(1, 10, 6, 7994, 10000, True), (2, 9, 9, 900, 9000, False)]


def test_unmapped_pins(run):
    deliveries = [(9, 1), (9, 2), (9, 2), (8, None), (1, 2), (3, 2), (3, 2), (2, 1)]
    shipments = make_shipments(
        *({"dest_pin": pin, "delivery_hub_id": hub_id} for pin, hub_id in deliveries)
    )
    assert run(audits.unmapped_pins, shipment=shipments) == [
        (8, 1, None, None),
        (9, 3, 2, "AGRA"),
    ]


def test_weight_rule_leakage(run):
    shipments = make_shipments(*[{}] * 4)
    readings = make_weight_readings((0, 300), (1, 2000), (2, 16000))
    assert run(
        audits.weight_rule_leakage, shipment=shipments, weight_estimate=readings
    ) == [
        (1, "capped", 1, 10000, 16000, 6000),
        (1, "default", 1, 850, 300, -550),
    ]


def test_zone_label_audit(run):
    shipments = make_shipments(*({"dest_pin": pin} for pin in (1, 1, 2, 3, 9)))
    assert [row[1:] for row in run(audits.zone_label_audit, shipment=shipments)] == [
        ("INTERZONE", 1, 1, False),
        ("INTRACITY", 2, 1, True),
        ("INTRAZONE", 1, 1, False),
        ("Missing", 1, 1, False),
    ]


def test_order_consolidation(run):
    rows = run(
        network.order_consolidation,
        shipment=make_shipments(*({"merchant_ref": order_ref} for order_ref in "AAB")),
        weight_estimate=make_weight_readings((0, 100), (0, 550), (1, 400)),
    )
    assert rows == [("A", 1, 2, date(2024, 1, 9), 2, 950, 3, 2, 1)]


def test_promise_performance(run):
    delivery_times = [
        datetime(2024, 1, 14, 23),
        datetime(2024, 1, 15),
        datetime(2024, 1, 18),
        None,
    ]
    promise_ts = datetime(2024, 1, 14)
    shipments = make_shipments(
        *({"promise_ts": promise_ts, "delivered_ts": ts} for ts in delivery_times)
    )
    assert run(network.promise_performance, shipment=shipments) == [
        (None, "OTHER", date(2024, 1, 8), 4, 1, 2, 1, 0.25, 2.5)
    ]


def test_rto_hotspots(run):
    # The overall return-to-origin (RTO) rate is 20%, so the standard error of each pin's rate is
    # 0.4 / sqrt(attempts).
    shipments = make_shipments(
        *[{"dest_pin": 1, "shipment_type": "approved_RTO"}] * 16, *[{}] * 64
    )
    assert run(network.rto_hotspots, shipment=shipments) == [
        (1, 16, 16, 1, 8, True),
        (2, 64, 0, 0, -4, False),
    ]


def test_transit_percentiles(run):
    shipments = make_shipments(
        *(
            make_delivery_overrides(1, 9, days, origin_ts=None)
            for days in (-1, *range(1, 11))
        )
    )
    assert run(network.transit_percentiles, shipment=shipments) == [
        ("FSD", "INTRACITY", "transit", 10, 5 * 86400, 9 * 86400, 10 * 86400)
    ]


def test_first_mile_tier_spells(run):
    days = [1] + [2] * 70 + [3] * 71 + [5] * 71
    shipments = make_shipments(*({"origin_ts": datetime(2024, 1, day)} for day in days))
    assert run(sellers.first_mile_tier_spells, shipment=shipments) == [
        (1, date(2024, 1, 1), date(2024, 1, 2), "LTE_70", 2, 71),
        (1, date(2024, 1, 3), date(2024, 1, 3), "BW_70_300", 1, 71),
        (1, date(2024, 1, 5), date(2024, 1, 5), "BW_70_300", 1, 71),
    ]


def test_seller_cohorts(run):
    bookings = [(1, 1), (2, 7), (1, 15), (1, 16), (3, 15)]
    shipments = make_shipments(
        *(
            {"seller_id": seller_id, "created_ts": datetime(2024, 1, day)}
            for seller_id, day in bookings
        )
    )
    assert run(sellers.seller_cohorts, shipment=shipments * 2) == [
        (date(2024, 1, 1), 0, 2, 2, 2, 1),
        (date(2024, 1, 1), 2, 2, 1, 2, 0.5),
        (date(2024, 1, 15), 0, 1, 1, 1, 1),
    ]
