"""Boundary tests for the pricing rules, with hand-calculated expected values.

Each case is one parcel. All cases are priced in a single run, and each test checks its own
fact rows.
"""

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from ratewright.plans.billing import shipment_revenue
from tests.support import make_rate_line, shipment, write_tables

MUMBAI, CHENNAI, MYSORE, AGRA, GANGTOK, METRO_IN_ASSAM, UNLISTED = range(1, 8)
LOCATIONS = {
    MUMBAI: ("MUMBAI", "MAHARASHTRA", "WEST"),
    CHENNAI: ("CHENNAI", "TAMIL NADU", "SOUTH"),
    MYSORE: ("MYSORE", "KARNATAKA", "SOUTH"),
    AGRA: ("AGRA", "UTTAR PRADESH", "NORTH"),
    GANGTOK: ("GANGTOK", "SIKKIM", "EAST"),
    METRO_IN_ASSAM: ("KOLKATA", "ASSAM", "EAST"),
}

INTERZONE_CODES = [
    "METRO_EXPRESS",
    "METRO_NONEXPRESS",
    "JK_NE",
    "ROI_EXPRESS",
    "ROI_STANDARD",
]
RATE_CARD = [
    *(
        make_rate_line(zone_code=zone)
        for zone in ["LOCAL", "ROI_BLENDED", *INTERZONE_CODES]
    ),
    make_rate_line(zone_code="ZONAL", sla_max=3),
    make_rate_line(
        zone_code="ZONAL", sla_min=4, forward_rate=25, rto_rate=15, sdd_charge=None
    ),
]

INTRAZONE = {"fin_zone": "INTRAZONE"}
INTERZONE = {"fin_zone": "INTERZONE"}
SLOW_DELIVERY = {"delivered_ts": datetime(2024, 1, 14)}
NO_MATCHING_RATE = {
    "dispatch_ts": datetime(2024, 6, 1),
    "delivered_ts": datetime(2024, 6, 2),
}
CASH_ON_DELIVERY = {"payment_type": "COD"}


class PricingCase(NamedTuple):
    """Overrides for the default shipment and the expected column values of its fact rows."""

    given: dict
    expected: dict | list[dict]


CASES = {
    "ordinary": PricingCase(
        {},
        {
            "zone_code": "LOCAL",
            "dispatch_date_key": 20240110,
            "dispatch_time_key": 1200,
            "received_date_key": None,
            "delivery_revenue": 40,
            "forward_revenue": 40,
            "first_mile_revenue": 6,
            "first_mile_tier": "LTE_70",
            "risk_surcharge": 1,
            "vas_revenue": 0,
            "air_flag": None,
        },
    ),
    "third party pays only the handover": PricingCase(
        {"carrier": "3PL", **CASH_ON_DELIVERY},
        {
            "handover_revenue_3pl": 10,
            "forward_revenue": 0,
            "cod_revenue": 0,
            "risk_surcharge": 0,
        },
    ),
    "other carriers are not billed": PricingCase({"carrier": "fsd"}, []),
    "unweighed": PricingCase(
        {}, {"billable_weight_kg": 0.85, "weight_bucket_label": "500-1000"}
    ),
    "unweighed outside the marketplace": PricingCase(
        {"prefix": "fmp"}, {"billable_weight_kg": 1.4}
    ),
    "the greater weight counts": PricingCase(
        {"reading": (600, 499)}, {"billable_weight_kg": 0.6}
    ),
    "no estimate without a volume": PricingCase(
        {"reading": (600, None)}, {"billable_weight_kg": 0.85}
    ),
    "volume alone": PricingCase(
        {"reading": (None, 499)}, {"weight_bucket_label": "0-500"}
    ),
    "a reading of zero": PricingCase({"reading": (0, 0)}, {"billable_weight_kg": 0.85}),
    "a negative reading": PricingCase(
        {"reading": (-1, -5)}, {"weight_bucket_label": "-500-0"}
    ),
    "heaviest ordinary weight": PricingCase(
        {"reading": (15000, 1)}, {"billable_weight_kg": 15}
    ),
    "oversized": PricingCase({"reading": (15001, 1)}, {"billable_weight_kg": 10}),
    "three days are fast": PricingCase(
        {"delivered_ts": datetime(2024, 1, 13, 23, 59)}, {"sla_bucket": "<= 3 Days"}
    ),
    "four midnights are slow": PricingCase(SLOW_DELIVERY, {"sla_bucket": "> 3 Days"}),
    "delivery before dispatch is fast": PricingCase(
        {"delivered_ts": datetime(2024, 1, 1)},
        {"sla_bucket": "<= 3 Days", "forward_revenue": 40},
    ),
    "no end is slow and in no band": PricingCase(
        {"delivered_ts": None}, {"sla_bucket": "> 3 Days", "forward_revenue": 0}
    ),
    "rates know no year": PricingCase(
        {"dispatch_ts": datetime(2023, 1, 10)}, {"forward_revenue": 40}
    ),
    "between metros": PricingCase(INTERZONE, {"zone_code": "METRO_EXPRESS"}),
    "slowly between metros": PricingCase(
        INTERZONE | SLOW_DELIVERY, {"zone_code": "METRO_NONEXPRESS"}
    ),
    "within one metro": PricingCase(
        {**INTERZONE, "dest_pin": MUMBAI}, {"zone_code": "ROI_BLENDED"}
    ),
    "metro beats remote": PricingCase(
        {**INTERZONE, "dest_pin": METRO_IN_ASSAM}, {"zone_code": "METRO_EXPRESS"}
    ),
    "remote": PricingCase({**INTERZONE, "dest_pin": GANGTOK}, {"zone_code": "JK_NE"}),
    "south": PricingCase(
        {**INTERZONE, "zone_flag": "ROI", "dest_pin": MYSORE},
        {"zone_code": "ROI_EXPRESS"},
    ),
    "slowly south": PricingCase(
        {**INTERZONE, **SLOW_DELIVERY, "zone_flag": "ROI", "dest_pin": MYSORE},
        {"zone_code": "ROI_STANDARD"},
    ),
    "north": PricingCase(
        {**INTERZONE, "zone_flag": "ROI", "dest_pin": AGRA},
        {"zone_code": "ROI_BLENDED"},
    ),
    "unlisted pin": PricingCase(
        {"dest_pin": UNLISTED}, {"source_pin_key": 101, "dest_pin_key": None}
    ),
    "a return pickup swaps the ends": PricingCase(
        {
            **INTERZONE,
            "shipment_type": "rvp",
            "source_pin": GANGTOK,
            "reverse_type": "Replacement",
        },
        {
            "zone_code": "JK_NE",
            "dest_pin_key": 100 + GANGTOK,
            "rvp_revenue": 35,
            "replacement_discount": 10,
            "return_processing_charges": 10,
            "forward_revenue": 0,
            "first_mile_tier": "NOT_APPLICABLE",
        },
    ),
    "a return pickup in capitals is an outbound return": PricingCase(
        {"shipment_type": "RVP", "seller_type": None},
        {"rvp_revenue": 0, "forward_revenue": 40, "return_processing_charges": 5},
    ),
    "undelivered pays both ways": PricingCase(
        {"shipment_type": "approved_RTO"},
        {"delivery_revenue": 0, "rto_revenue": 30, "forward_rto_priority_revenue": 70},
    ),
    "cash below the limit": PricingCase(
        {**CASH_ON_DELIVERY, "shipment_value": Decimal("19999.9999")},
        {"cod_revenue": 20},
    ),
    "cash on the limit": PricingCase(
        {**CASH_ON_DELIVERY, "shipment_value": 20000},
        {"cod_revenue": 50, "value_band": "ASP_15K_to_20K"},
    ),
    "cash of unknown value": PricingCase(
        {**CASH_ON_DELIVERY, "shipment_value": None},
        {"cod_revenue": 50, "risk_surcharge": None, "value_band": "ASP<5K"},
    ),
    "shares of the value keep all decimals": PricingCase(
        {
            **CASH_ON_DELIVERY,
            "payment_mode": "POS",
            "shipment_value": Decimal("5000.0001"),
        },
        {
            "pos_revenue": 60.0000012,
            "risk_surcharge": 5.0000001,
            "value_band": "ASP_5K_to_10K",
        },
    ),
    "the greatest value there is": PricingCase(
        {"shipment_value": Decimal("99999999999999.9999")}, {"risk_surcharge": 1e11}
    ),
    "only picked up": PricingCase(
        {**CASH_ON_DELIVERY, "status": "pickup_leg_completed"},
        {"forward_revenue": 0, "cod_revenue": 0, "first_mile_revenue": 6},
    ),
    "unknown status": PricingCase(
        {"status": None}, {"forward_revenue": 0, "first_mile_revenue": 0}
    ),
    "next day by road": PricingCase(
        {"priority": "NDD_PLUS"},
        {
            "forward_revenue": 0,
            "priority_shipment_revenue": 60,
            "priority_shipment_incremental_revenue": 20,
        },
    ),
    "next day by air": PricingCase(
        {"priority": "NDD", "hops": 2}, {"air_flag": 1, "vas_revenue": 80}
    ),
    "same day": PricingCase(
        {"priority": "SDD", **CASH_ON_DELIVERY}, {"vas_revenue": 120}
    ),
    "economy has no outbound price": PricingCase(
        {"priority": "Economy"}, {"forward_revenue": 0}
    ),
    "a missing rate drops its line from the sums": PricingCase(
        {**INTRAZONE, **SLOW_DELIVERY, "priority": "SDD", **CASH_ON_DELIVERY},
        {"priority_shipment_revenue": 0, "cod_revenue": 40, "vas_revenue": 20},
    ),
    "no rate line": PricingCase(
        NO_MATCHING_RATE | CASH_ON_DELIVERY,
        {
            "zone_code": None,
            "forward_revenue": 0,
            "cod_revenue": None,
            "risk_surcharge": 1,
        },
    ),
    "two bands reached pay all but the leg twice": PricingCase(
        {**INTRAZONE, **SLOW_DELIVERY, "shipment_type": "approved_rto"},
        {
            "forward_revenue": 25,
            "rto_revenue": 45,
            "first_mile_revenue": 12,
            "risk_surcharge": 2,
        },
    ),
    "a band not reached splits the parcel": PricingCase(
        INTRAZONE,
        [
            {"first_mile_tier": "LTE_70", "forward_revenue": 40, "risk_surcharge": 1},
            {
                "first_mile_tier": "NOT_APPLICABLE",
                "forward_revenue": 0,
                "risk_surcharge": 1,
            },
        ],
    ),
    "charged without a tier": PricingCase(
        {"fa_flag": 1}, {"first_mile_revenue": 6, "first_mile_tier": "NOT_APPLICABLE"}
    ),
    "a tier without a charge": PricingCase(
        {"seller_type": "FA"}, {"first_mile_revenue": 0, "first_mile_tier": "LTE_70"}
    ),
    **{
        f"{copies} pickups in a day": PricingCase(
            {"copies": copies},
            {"first_mile_revenue": copies * rate, "first_mile_tier": tier},
        )
        for copies, rate, tier in [
            (70, 6, "LTE_70"),
            (71, 4, "BW_70_300"),
            (299, 4, "BW_70_300"),
            (300, 6, "GTE_300"),
            (301, 3, "GTE_300"),
        ]
    },
    "repeats add up without floating point error": PricingCase(
        {"copies": 3, "shipment_value": 100}, {"risk_surcharge": 0.3}
    ),
}


@pytest.fixture(scope="module")
def fact(spark, tmp_path_factory) -> list[dict]:
    shipments, weight_readings, air_hops = [], [], []
    for seller_id, (name, case) in enumerate(CASES.items()):
        tracking_id = f"{case.given.get('prefix', 'FMP')} {name}"
        row = shipment(tracking_id, seller_id=seller_id, **case.given)
        shipments += [row] * row.get("copies", 1)
        if "reading" in row:
            weights = dict(
                zip(["dead_weight_g", "volumetric_weight_g"], row["reading"])
            )
            weight_readings.append({"tracking_id": tracking_id, **weights})
        if "hops" in row:
            air_hops.append(
                {"tracking_id": tracking_id, "carrier": "FSD", "air_hops": row["hops"]}
            )
    geo = [
        {"pin": pin, "pin_key": 100 + pin, "city": city, "state": state, "zone": zone}
        for pin, (city, state, zone) in LOCATIONS.items()
    ]
    source_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        shipment=shipments,
        weight_estimate=weight_readings,
        air_hops=air_hops,
        geo=geo,
        rate_card=RATE_CARD,
    )
    return (
        shipment_revenue(spark, source_dir)
        .orderBy("first_mile_tier")
        .toArrow()
        .to_pylist()
    )


@pytest.mark.parametrize("name", CASES)
def test_fact_rows_match_expected_pricing(fact, name):
    expected = CASES[name].expected
    expected = [expected] if isinstance(expected, dict) else expected
    actual = [row for row in fact if row["tracking_id"].partition(" ")[2] == name]
    assert len(actual) == len(expected)
    assert [
        {key: row[key] for key in expected_row}
        for row, expected_row in zip(actual, expected)
    ] == expected


def test_invalid_tracking_ids_are_not_billed_but_count_toward_daily_volume(
    spark, tmp_path
):
    tracking_ids = [
        "123456",
        "NOT_ASSIGNED",
        *["12345", "not_assigned", ""] * 23,
        *[None] * 300,
    ]
    rate_card = [make_rate_line(bucket_min_g=1000)]
    source_dir = write_tables(
        tmp_path, shipment=list(map(shipment, tracking_ids)), rate_card=rate_card
    )
    billed_rows = (
        shipment_revenue(spark, source_dir)
        .select("tracking_id", "first_mile_tier")
        .collect()
    )
    assert sorted(billed_rows) == [
        ("123456", "BW_70_300"),
        ("NOT_ASSIGNED", "BW_70_300"),
    ]
