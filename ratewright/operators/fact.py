"""Build the revenue fact table: rated lines aggregated by parcel and reporting attributes."""

from pyspark.sql import DataFrame

from ratewright.functions import charges, money, service, times, weights
from ratewright.operators.frames import (
    Transform,
    cast_to_double,
    derive,
    summarize,
    unchanged,
)
from ratewright.operators.rating import get_counted_lines
from ratewright.operators.volumes import find_busy_days
from ratewright.sources.tables import Tables

# Column order is part of the interface because inserts into a catalog table are positional.
FACT_COLUMNS = {
    "tracking_id": "string",
    "fa_flag": "int",
    "seller_id": "bigint",
    "zone_code": "string",
    "dispatch_date_key": "int",
    "dispatch_time_key": "int",
    "received_date_key": "int",
    "received_time_key": "int",
    "origin_date_key": "int",
    "origin_time_key": "int",
    "shipment_value": "decimal(18,4)",
    "billable_weight_kg": "double",
    "sla_bucket": "string",
    "weight_bucket_label": "string",
    "delivery_revenue": "double",
    "forward_revenue": "double",
    "rto_revenue": "double",
    "cod_revenue": "double",
    "priority_shipment_revenue": "double",
    "priority_shipment_incremental_revenue": "double",
    "vas_revenue": "double",
    "rvp_revenue": "double",
    "first_mile_revenue": "double",
    "handover_revenue_3pl": "double",
    "pos_revenue": "double",
    "value_band": "string",
    "risk_surcharge": "double",
    "forward_rto_priority_revenue": "double",
    "first_mile_tier": "string",
    "source_pin_key": "bigint",
    "dest_pin_key": "bigint",
    "air_flag": "int",
    "reverse_type": "string",
    "zone_flag": "string",
    "return_processing_charges": "double",
    "replacement_discount": "double",
}
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_COLUMNS.items())

MILESTONE_KEYS = {
    f"{milestone}_{part}_key": key_fn(f"{milestone}_ts")
    for milestone in ("dispatch", "received", "origin")
    for part, key_fn in (("date", times.date_key), ("time", times.time_key))
}

LINE_KEYS = {
    "sla_bucket": service.SLA_BUCKET,
    "first_mile_tier": charges.FIRST_MILE_TIER,
}

# Columns derived from weight or value. They are added after aggregation to keep its key narrow.
LABELS = {
    "billable_weight_kg": weights.BILLABLE_KG,
    "weight_bucket_label": weights.BUCKET_LABEL,
    "value_band": service.VALUE_BAND,
}
GRAIN = [name for name in FACT_COLUMNS if name not in charges.AMOUNTS | LABELS] + [
    "billable_weight_g"
]

# Shipment value can exceed double precision, so charges based on it stay decimal.
VALUE_BASED_CHARGES = ("pos_revenue", "risk_surcharge")
SUM_EXPRS = {
    name: (money.exact_parcel_sum if name in VALUE_BASED_CHARGES else money.parcel_sum)(
        amount
    )
    for name, amount in charges.AMOUNTS.items()
}


def revenue_fact(tables: Tables, volumes: DataFrame | None = None) -> DataFrame:
    """Build the published fact table. An amount is null if none of its lines could be priced.

    Pass ``volumes`` when ``tables.shipment`` is only a subset of the shipments they count.
    """
    return to_published_fact(build_exact_fact(tables, volumes))


def to_published_fact(exact_fact: DataFrame) -> DataFrame:
    return cast_to_double(exact_fact, *VALUE_BASED_CHARGES)


def build_exact_fact(
    tables: Tables, volumes: DataFrame | None = None, per_parcel: Transform = unchanged
) -> DataFrame:
    """Build the fact table, keeping ``VALUE_BASED_CHARGES`` as decimals.

    ``per_parcel`` is applied to the aggregated rows and must not combine different parcels.
    """

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        keyed = derive(lines, **LINE_KEYS)
        totals = derive(
            summarize(keyed, GRAIN, **SUM_EXPRS), bucket_min_g=weights.BUCKET_MIN_G
        )
        return per_parcel(derive(totals, **LABELS).selectExpr(*FACT_COLUMNS))

    shipments = tables.shipment
    return get_counted_lines(
        tables.using(shipment=derive(shipments, **MILESTONE_KEYS)),
        find_busy_days(shipments) if volumes is None else volumes,
        aggregate_lines,
    )
