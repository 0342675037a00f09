"""Accounting audits: cash-on-delivery (COD) reconciliation and revenue sampling."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money, scope, times
from ratewright.functions.sql import all_of, all_not_null
from ratewright.operators.enrichment import PARCEL_KEY, filter_billable
from ratewright.operators.frames import (
    cast_to_double,
    derive,
    summarize,
    make_summarize_transform,
)
from ratewright.operators.ordering import over, with_running_total
from ratewright.operators.rating import get_counted_lines
from ratewright.sources.tables import Source, Tables

DELIVERY_COLUMNS = [
    "tracking_id",
    "delivery_hub_id",
    "delivered_ts",
    "cod_amount_due",
    "amount_collected",
]


def cod_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return COD amounts due and collected per hub and day, with each hub's running shortfall.

    Duplicate delivery records are counted once.
    """
    is_cod_delivery = all_of(
        scope.PAY_ON_DELIVERY,
        scope.DELIVERED,
        all_not_null("delivered_ts", "cod_amount_due"),
    )
    shipments = filter_billable(Tables.open(spark, source).shipment)
    deliveries = shipments.where(is_cod_delivery).select(*DELIVERY_COLUMNS).distinct()
    due = money.sum_amount("cod_amount_due")
    collected = money.sum_amount("amount_collected")
    daily_totals = summarize(
        derive(deliveries, delivery_date=times.to_date("delivered_ts")),
        ["delivery_hub_id", "delivery_date"],
        deliveries="count(*)",
        short_deliveries="count_if(coalesce(amount_collected, 0) < cod_amount_due)",
        due=due,
        collected=collected,
        shortfall=f"{due} - {collected}",
    )
    running_window = over(["delivery_hub_id"], ["delivery_date"])
    daily_totals = derive(
        daily_totals, running_shortfall=f"sum(shortfall) {running_window}"
    )
    return cast_to_double(
        daily_totals, "due", "collected", "shortfall", "running_shortfall"
    )


def revenue_audit_sample(
    spark: SparkSession, source: Source, points: int = 500
) -> DataFrame:
    """Return a deterministic monetary unit sample of parcels, weighted by freight.

    Freight is accumulated in tracking ID order and sampled at ``points`` evenly spaced positions.
    ``hits`` is the number of sample points that fall within a parcel's interval.
    """
    parcels = get_counted_lines(
        Tables.open(spark, source).where(scope.OWN_NETWORK),
        per_parcel=make_summarize_transform(
            PARCEL_KEY, freight=money.sum_weighted_by_copies(charges.FREIGHT)
        ),
    )
    running_totals = with_running_total(
        parcels.where("freight > 0"), PARCEL_KEY, "freight"
    )

    def count_points_up_to(amount: str) -> str:
        return f"({2 * points:d} * ({amount}) + grand_total) DIV (2 * grand_total)"

    hits = f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - freight')}"
    return running_totals.selectExpr(
        "tracking_id",
        "DOUBLE(freight) AS freight",
        "DOUBLE(running_total) AS cumulative_freight",
        f"INT({hits}) AS hits",
    ).where("hits > 0")
