"""Weekly seller settlement of payments collected on delivery."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import money, scope, times
from ratewright.functions.sql import all_of, all_not_null
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.fact import build_exact_fact
from ratewright.operators.frames import cast_to_double, derive, summarize
from ratewright.operators.ordering import over
from ratewright.plans.billing.ledger import ledger_lines
from ratewright.sources.storage import (
    resolve_output_dir,
    short_lived_scratch,
    stage,
    write_table,
)
from ratewright.sources.tables import Source, Tables

SETTLEMENTS_TABLE = "seller_settlements"
UNASSIGNED_TABLE = "unsettled_without_seller"


def seller_settlement(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``seller_settlements`` with each seller's weekly payout or debt.

    A week's payout is the amount collected on delivery, minus the charges for parcels dispatched
    that week and any debt carried forward. Undated amounts are settled first, under a null
    ``week_start``. Payments are deduplicated. Amounts without a seller cannot be settled and are
    written per parcel to ``unsettled_without_seller``.
    """
    tables = Tables.open(spark, source)
    folder = resolve_output_dir(spark, output_dir)
    with short_lived_scratch():
        weekly_sums = stage(_compute_weekly_sums(tables))
        unassigned = weekly_sums.where("seller_id IS NULL").drop("seller_id")
        write_table(unassigned, f"{folder}/{UNASSIGNED_TABLE}")
        settlements = settle(weekly_sums.where(all_not_null("seller_id")))
        stored = write_table(settlements, f"{folder}/{SETTLEMENTS_TABLE}")
    return cast_to_double(stored, "collected", "charges", "payout", "debt")


def _compute_weekly_sums(tables: Tables) -> DataFrame:
    """Compute exact sums per seller and week. Rows without a seller keep their ``tracking_id``."""
    is_paid = all_of(
        scope.PAY_ON_DELIVERY, scope.DELIVERED, all_not_null("amount_collected")
    )
    payment_cols = ["tracking_id", "seller_id", "delivered_ts", "amount_collected"]
    payments = (
        filter_billable(tables.shipment).where(is_paid).select(*payment_cols).distinct()
    )
    ledger = build_exact_fact(tables, per_parcel=ledger_lines)
    entries = derive(payments, week_start=times.week_start("delivered_ts")).unionByName(
        derive(
            ledger,
            week_start=times.week_start(times.date_key_to_date("dispatch_date_key")),
        ),
        allowMissingColumns=True,
    )
    return summarize(
        derive(entries, tracking_id="IF(seller_id IS NULL, tracking_id, NULL)"),
        ["seller_id", "week_start", "tracking_id"],
        collected=money.sum_amount("amount_collected"),
        charges=money.sum_amount("amount"),
    )


def settle(weekly_sums: DataFrame) -> DataFrame:
    """Round each week's ``collected`` and ``charges`` to cents, and add ``payout`` and ``debt``.

    Carrying debt forward needs no recursion: a seller's cumulative payout is the running maximum
    of its balance, floored at 0, and its debt is that payout minus the current balance.
    """
    window = over(["seller_id"], ["week_start NULLS FIRST"])
    rounded = derive(
        weekly_sums, collected="round(collected, 2)", charges="round(charges, 2)"
    )
    with_balance = derive(rounded, balance=f"sum(collected - charges) {window}")
    return derive(with_balance, paid=f"greatest(max(balance) {window}, 0)").selectExpr(
        "seller_id",
        "week_start",
        "collected",
        "charges",
        f"paid - lag(paid, 1, 0) {window} AS payout",
        "paid - balance AS debt",
    )
