"""Declared schemas of the source tables. All columns are nullable and rows may be duplicated."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(18, 4)
LOCAL_TIME = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# Columns required for pricing, shared by the shipment table, its change log and its dumps.
PARCEL = StructType(
    _fields(
        tracking_id=TEXT,
        carrier=TEXT,
        seller_id=BIGINT,
        seller_type=TEXT,
        fa_flag=INT,
        shipment_type=TEXT,
        reverse_type=TEXT,
        status=TEXT,
        priority=TEXT,
        payment_type=TEXT,
        payment_mode=TEXT,
        shipment_value=MONEY,
        fin_zone=TEXT,
        zone_flag=TEXT,
        source_pin=BIGINT,
        dest_pin=BIGINT,
        created_ts=LOCAL_TIME,
        received_ts=LOCAL_TIME,
        dispatch_ts=LOCAL_TIME,
        delivered_ts=LOCAL_TIME,
        promise_ts=LOCAL_TIME,
        origin_ts=LOCAL_TIME,
    )
)

SHIPMENT = StructType(
    PARCEL.fields
    + _fields(
        merchant_ref=TEXT,
        service_tier=TEXT,
        dangerous_flag=INT,
        fragile_flag=INT,
        surface_only_flag=INT,
        courier_id=BIGINT,
        delivery_hub_id=BIGINT,
        pickup_hub_id=BIGINT,
        sender_weight_g=INT,
        system_weight_g=INT,
        booked_weight_g=INT,
        booked_volumetric_g=INT,
        booked_billable_g=INT,
        booked_weight_type=TEXT,
        volumetric_source=TEXT,
        cod_amount_due=MONEY,
        amount_collected=MONEY,
        shipment_charge=MONEY,
        courier_dispatch_ts=LOCAL_TIME,
        rto_created_ts=LOCAL_TIME,
        rto_completed_ts=LOCAL_TIME,
    )
)

# The bucketed shipment table also stores the seller's daily volume for days above the lowest tier.
STORED_VOLUME = StructField("busy_day_volume", BIGINT)

WEIGHT_ESTIMATE = StructType(
    _fields(
        tracking_id=TEXT,
        dead_weight_g=INT,
        volumetric_weight_g=INT,
        measured_ts=LOCAL_TIME,
    )
)

AIR_HOPS = StructType(_fields(tracking_id=TEXT, air_hops=INT, carrier=TEXT))

# Readings and routings that arrived after the base table snapshots. Rows may be redelivered.
WEIGHT_ESTIMATE_LATE = StructType(
    _fields(reading_id=BIGINT, arrived_ts=LOCAL_TIME) + WEIGHT_ESTIMATE.fields
)
AIR_HOPS_LATE = StructType(
    _fields(routing_id=BIGINT, arrived_ts=LOCAL_TIME) + AIR_HOPS.fields
)

GEO = StructType(_fields(pin=BIGINT, pin_key=BIGINT, city=TEXT, state=TEXT, zone=TEXT))

RATE_CARD = StructType(
    _fields(
        zone_code=TEXT,
        rate_month=INT,
        bucket_min_g=INT,
        sla_min=INT,
        sla_max=INT,
        forward_rate=MONEY,
        rto_rate=MONEY,
        rvp_rate=MONEY,
        ndd_charge=MONEY,
        ndd_charge_air=MONEY,
        sdd_charge=MONEY,
        cod_lt_20k=MONEY,
        cod_gte_20k=MONEY,
        first_mile_rate_300=MONEY,
        first_mile_rate_70_300=MONEY,
        first_mile_rate_70=MONEY,
    )
)

SHIPMENT_CHANGE = StructType(
    _fields(change_id=BIGINT, op=TEXT, change_ts=LOCAL_TIME, arrived_ts=LOCAL_TIME)
    + PARCEL.fields
)

SHIPMENT_EXPORT = StructType(_fields(line_id=BIGINT, file_name=TEXT, line=TEXT))

TABLE_SCHEMAS = {
    "shipment": SHIPMENT,
    "weight_estimate": WEIGHT_ESTIMATE,
    "air_hops": AIR_HOPS,
    "weight_estimate_late": WEIGHT_ESTIMATE_LATE,
    "air_hops_late": AIR_HOPS_LATE,
    "geo": GEO,
    "rate_card": RATE_CARD,
    "rate_card_next": RATE_CARD,
    "shipment_change": SHIPMENT_CHANGE,
    "shipment_export": SHIPMENT_EXPORT,
}


def validate_schema(table: str, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing all differences if ``schema`` is not as declared."""
    expected = {
        field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[table]
    }
    actual = {field.name: field.dataType.simpleString() for field in schema}
    actual.pop(STORED_VOLUME.name, None)
    differences = [
        f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if differences:
        raise SchemaMismatchError(f"{table}: " + "; ".join(differences))
