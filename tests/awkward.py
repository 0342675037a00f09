"""Generators for small source tables with a high density of edge cases.

All rows are synthetic. They include nulls in every column, values on both sides of every threshold,
incorrectly cased codes, duplicate rows and keys, and hot keys that account for a third of a table.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

from ratewright.functions.service import ZONES
from ratewright.sources.schemas import PARCEL, RATE_CARD

TRACKING_IDS = [f"{('FMP', 'QWH', 'fmp')[i % 3]}{i:05d}" for i in range(400)]
EDGE_CASE_IDS = [
    "not_assigned",
    "NOT_ASSIGNED",
    "ab123",
    "ab123 ",
    "",
    "पार्सल-१",
    "😀😀😀",
    "it's \\ odd",
]
PINS = range(1, 16)

# In New York, the second timestamp falls in a DST gap and the third is ambiguous (DST overlap).
BOOKING_TIMES = [
    datetime(2023, 1, 30, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    *(datetime(2023, 11, 27, 10) + timedelta(days=days) for days in range(0, 95, 7)),
    *(datetime(2024, 1, 28, 10) + timedelta(days=days) for days in range(6)),
]
SENTINEL_TIMES = [datetime(1970, 1, 1), datetime(2099, 12, 31)]

# Durations at and just above the thresholds that the jobs check.
TIME_OFFSETS = [
    timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 10, 60, 24 * 60, 48 * 60)
    for microseconds in (0, 1)
]

AMOUNTS = [
    Decimal(text)
    for text in [
        "-20.5",
        "0",
        "0.0001",
        "499.995",
        "5000",
        "5000.0001",
        "10000",
        "15000.01",
    ]
    + ["19999.9999", "20000", "20001"]
]
WEIGHTS_G = [-700, 0, 1, 400, 499, 500, 1250, 15000, 15001, 999999, 2**31 - 1]

CATEGORICAL_VALUES = {
    "carrier": ["FSD"] * 6 + ["3PL", "SELF", "fsd"],
    "seller_id": [1] * 6 + [*range(2, 15)],
    "seller_type": ["Non-FA"] * 3 + ["FA", "WSR", "External", "non-fa"],
    "fa_flag": [0, 0, 1],
    "shipment_type": ["forward"] * 7
    + [
        "rvp",
        "rvp",
        "RVP",
        "rvp_exchange",
        "merchant_return",
        "approved_rto",
        "Unapproved_RTO",
    ],
    "reverse_type": [
        "replacement",
        "REPLACEMENT",
        "replacement\n",
        "replacement ",
        "refund",
    ],
    "status": ["delivered"] * 4
    + ["in_transit", "out_for_delivery", "rto_in_transit", "not_received"]
    + ["pickup_leg_complete", "pickup_leg_completed"],
    "priority": ["Normal"] * 5 + ["Economy", "NDD", "NDD_PLUS", "SDD", "sdd", " NDD"],
    "payment_type": ["COD", "COD", "PREPAID", "cod"],
    "payment_mode": ["COD", "POS", "CARD", None],
    "shipment_value": AMOUNTS,
    "fin_zone": ["INTERZONE"] * 5 + ["INTRACITY", "INTRAZONE", "Missing", "intracity"],
    "zone_flag": ["ROI", "ROI", "National", "roi"],
    "source_pin": [1, 1, 1, 2, 2, 0, *PINS],
    "dest_pin": [2, 2, 2, 3, 3, 0, 999999, *PINS],
    "merchant_ref": TRACKING_IDS
    + ["order-1", "order-2", "ORDER-1", "not_assigned"] * 100,
    "courier_id": [700, 701],
    "delivery_hub_id": [1, 1, 2, 3, 4],
    "sender_weight_g": WEIGHTS_G,
    "booked_billable_g": WEIGHTS_G,
    "cod_amount_due": AMOUNTS,
    "amount_collected": AMOUNTS,
}

LOCATIONS = [
    ("MUMBAI", "MAHARASHTRA", "WEST"),
    ("CHENNAI", "TAMIL NADU", "SOUTH"),
    ("KOLKATA", "ASSAM", "EAST"),
    ("GANGTOK", "SIKKIM", "EAST"),
    ("MYSORE", "KARNATAKA", "SOUTH"),
    ("AGRA", "UTTAR PRADESH", "NORTH"),
    (" mumbai ", "maharashtra", "west "),
    (" ", None, ""),
    (None, "GOA", "WEST"),
]

BAND_LAYOUTS = [
    [],
    [(0, 20000)],
    [(0, 20000), (0, 20000)],
    [(0, 3), (4, 20000)],
    [(0, 5), (5, 9), (10, 30000)],
    [(0, 9), (1, 2), (4, 5)],
    [(0, 2), (7, 4)],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    shipments = _generate_shipments(rng)
    tables = {
        "shipment": shipments,
        "weight_estimate": _generate_weight_readings(rng, shipments),
        "air_hops": _generate_routings(rng),
        "geo": _generate_geography(rng),
        "rate_card": _generate_rate_card(rng),
        "rate_card_next": _generate_rate_card(rng),
        "shipment_change": _generate_change_events(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "weight_estimate_late": _make_late_arrivals(
            "reading_id", _generate_weight_readings(rng, shipments)[::4]
        ),
        "air_hops_late": _make_late_arrivals(
            "routing_id", _generate_routings(rng)[::3]
        ),
    }


def _make_late_arrivals(id_column: str, rows: list[dict]) -> list[dict]:
    late_rows = [
        {id_column: i, "arrived_ts": datetime(2024, 3, 5), **row}
        for i, row in enumerate(rows)
    ]
    return late_rows + late_rows[::7] + late_rows[:1] * 100


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _generate_shipment(rng: random.Random, **overrides) -> dict:
    row = {name: rng.choice(values) for name, values in CATEGORICAL_VALUES.items()}
    event_ts = rng.choice(BOOKING_TIMES)
    for name in ("created_ts", "received_ts", "origin_ts", "dispatch_ts"):
        event_ts += rng.choice(TIME_OFFSETS[:7])
        row[name] = rng.choice(SENTINEL_TIMES) if rng.random() < 0.01 else event_ts
    for name in ("delivered_ts", "promise_ts", "rto_created_ts"):
        row[name] = event_ts + timedelta(days=rng.choice([-2, 0, 1, 2, 3, 4, 5, 9, 12]))
    if rng.random() < 0.2:
        row |= {
            "delivered_ts": None,
            "promise_ts": rng.choice([event_ts, *SENTINEL_TIMES, None]),
        }
    return (
        _inject_nulls(
            rng, {"tracking_id": rng.choice(TRACKING_IDS + EDGE_CASE_IDS * 4), **row}
        )
        | overrides
    )


def _generate_pickup(rng: random.Random, tracking_id: str, day: int) -> dict:
    origin_ts = (
        datetime(2024, 1, day, 8)
        + 2 * rng.choice(TIME_OFFSETS[:6])
        + rng.choice(TIME_OFFSETS[:6])
    )
    overrides = {
        "carrier": "FSD",
        "seller_type": "Non-FA",
        "seller_id": 99,
        "origin_ts": origin_ts,
    }
    return _generate_shipment(rng, tracking_id=tracking_id, **overrides)


def _generate_shipments(rng: random.Random) -> list[dict]:
    rows = [_generate_shipment(rng) for _ in range(600)]
    rows += rng.sample(rows, 30)
    for day, volume in enumerate((70, 71, 299, 300, 301), start=1):
        rows += [_generate_pickup(rng, f"DAY{day}-{i:03d}", day) for i in range(volume)]
    return rows + [_generate_pickup(rng, TRACKING_IDS[0], day=20)] * 800


def _generate_weight_readings(rng: random.Random, shipments: list[dict]) -> list[dict]:
    origin_ts_by_id = {
        row["tracking_id"]: row["origin_ts"] or BOOKING_TIMES[0] for row in shipments
    }
    weighed_ids = (
        rng.choices(list(origin_ts_by_id), k=len(origin_ts_by_id))
        + ["DAY1-000"] * 300
        + ["ORPHAN"] * 50
    )
    readings = (
        {
            "tracking_id": tracking_id,
            "dead_weight_g": rng.choice(WEIGHTS_G),
            "volumetric_weight_g": rng.choice(WEIGHTS_G[:7]),
            "measured_ts": origin_ts_by_id.get(tracking_id, BOOKING_TIMES[0])
            + rng.choice([-1, 1, 1]) * rng.choice(TIME_OFFSETS),
        }
        for tracking_id in weighed_ids
    )
    return [_inject_nulls(rng, reading) for reading in readings]


def _generate_routings(rng: random.Random) -> list[dict]:
    routed_ids = rng.choices(TRACKING_IDS + EDGE_CASE_IDS, k=500) + ["DAY2-000"] * 250
    routings = (
        {
            "tracking_id": tracking_id,
            "air_hops": rng.choice([-1, 0, 1, 2]),
            "carrier": rng.choice(CATEGORICAL_VALUES["carrier"]),
        }
        for tracking_id in routed_ids
    )
    return [_inject_nulls(rng, routing) for routing in routings]


def _generate_geography(rng: random.Random) -> list[dict]:
    pin_locations = [(pin, LOCATIONS[(pin - 1) % len(LOCATIONS)]) for pin in PINS[:-1]]
    pin_locations += [
        (pin, rng.choice(LOCATIONS)) for pin in (4, 5, 5)
    ] + pin_locations[5:6]
    return [
        {
            "pin": pin,
            "pin_key": 100 + pin % 12,
            "city": city,
            "state": state,
            "zone": zone,
        }
        for pin, (city, state, zone) in pin_locations
    ]


def _generate_rate_card(rng: random.Random) -> list[dict]:
    weight_buckets = (-1000, 0, 500, 1000, 10000, 15000)
    rows = []
    for rate_key in product([*ZONES, "local"], (1, 2, 3, 12), weight_buckets):
        for band in rng.choice(BAND_LAYOUTS):
            rates = [
                Decimal(rng.randrange(-50_000, 2_000_000)) / 10_000 for _ in range(11)
            ]
            rows.append(
                _inject_nulls(
                    rng, dict(zip(RATE_CARD.names, [*rate_key, *band, *rates]))
                )
            )
    return rows


def _generate_change_events(rng: random.Random) -> list[dict]:
    changed_ids = TRACKING_IDS[:90] + EDGE_CASE_IDS
    states = [
        _generate_shipment(rng, tracking_id=rng.choice(changed_ids)) for _ in range(300)
    ]
    states += [
        _generate_shipment(rng, tracking_id="BUSY-PARCEL", status=f"s{n % 2}")
        for n in range(200)
    ]
    changes = [(rng.choice(["upsert"] * 5 + ["delete"]), state) for state in states]
    # These changes move daily pickup counts of 70, 71, 299 and 301 across a threshold.
    changes += [
        ("upsert", _generate_pickup(rng, *args))
        for args in (("DAY2-001", 1), ("NEW-01", 3))
    ]
    changes += [("delete", {"tracking_id": "DAY5-001"})]
    rows = []
    for change_id, (op, state) in zip(rng.sample(range(10_000), len(changes)), changes):
        change_ts = datetime(2024, 3, 9, 2, 30) + sum(
            rng.choices(TIME_OFFSETS, k=3), timedelta()
        )
        columns = PARCEL.names if op == "upsert" else ["tracking_id"]
        header = {"change_id": change_id, "op": op, "change_ts": change_ts}
        rows.append(
            {**header, "arrived_ts": change_ts + rng.choice(TIME_OFFSETS)}
            | {n: state[n] for n in columns}
        )
    return rows + rng.sample(rows, 40) + rows[:1] * 250
