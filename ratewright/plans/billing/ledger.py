"""Ledger lines and monthly statements. Both are summed and stored as exact decimals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, money, times
from ratewright.functions.sql import is_in, stack_rows
from ratewright.operators.fact import VALUE_BASED_CHARGES, build_exact_fact
from ratewright.operators.frames import cast_to_double, derive, summarize
from ratewright.operators.ordering import over
from ratewright.sources.storage import resolve_output_dir, write_table
from ratewright.sources.tables import Source, Tables

LEDGER_TABLE = "revenue_ledger"
UNASSIGNED_TABLE = "ledger_without_seller"
STATEMENTS_TABLE = "seller_statements"

POSTING_KEY = ["tracking_id", "seller_id", "dispatch_date_key"]

# Maps each fact column posted to the ledger to the SQL expression for its signed amount.
SIGNED_CHARGES = {
    **{name: name for name in charges.BILLED_CHARGES},
    charges.DISCOUNT_NAME: f"-{charges.DISCOUNT_NAME}",
}


def revenue_ledger(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``revenue_ledger`` with one line per parcel and charge, ready for posting.

    Discounts are negative. Zero charges are omitted unless they are due to a missing price.
    ``unpriced`` flags lines whose amount is null in the revenue fact table.
    """
    ledger = _write_ledger(
        Tables.open(spark, source), resolve_output_dir(spark, output_dir)
    )
    return cast_to_double(ledger, "amount")


def seller_statements(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger and the monthly seller statements derived from it.

    Statements are partitioned by month. Ledger lines without a seller cannot be billed and are
    written to ``ledger_without_seller``.
    """
    folder = resolve_output_dir(spark, output_dir)
    ledger = _write_ledger(Tables.open(spark, source), folder)
    write_table(ledger.where("seller_id IS NULL"), f"{folder}/{UNASSIGNED_TABLE}")
    statements = write_table(
        build_monthly_statements(ledger.where("seller_id IS NOT NULL")),
        f"{folder}/{STATEMENTS_TABLE}",
        partition_by=["statement_month"],
    )
    return cast_to_double(
        statements, "charges", "discount", "amount_due", "due_to_date"
    )


def _write_ledger(tables: Tables, folder: str) -> DataFrame:
    return write_table(
        build_exact_fact(tables, per_parcel=ledger_lines), f"{folder}/{LEDGER_TABLE}"
    )


def ledger_lines(fact: DataFrame) -> DataFrame:
    """Unpivot a revenue fact table into ledger lines.

    Amounts are exact at any magnitude if ``fact`` comes from ``build_exact_fact``.
    """
    # Most amounts are 0, so filter those out before casting doubles to decimals.
    amount_exprs = {
        name: f"DOUBLE({amount}), {money.to_exact_decimal(amount) if name in VALUE_BASED_CHARGES else 'NULL'}"
        for name, amount in SIGNED_CHARGES.items()
    }
    # Unlike ``unpivot``, ``stack`` preserves partitioning, so the aggregation needs no shuffle.
    entries = fact.selectExpr(
        *POSTING_KEY, f"{stack_rows(amount_exprs)} AS (charge, amount, in_full)"
    )
    lines = summarize(
        entries.where("amount IS DISTINCT FROM 0"),
        [*POSTING_KEY, "charge"],
        amount=money.sum_amount(
            f"coalesce(in_full, {money.to_exact_decimal('amount')})"
        ),
        unpriced="bool_or(amount IS NULL)",
    )
    return lines.where("amount <> 0 OR unpriced")


def build_monthly_statements(
    ledger: DataFrame, account_key: Sequence[str] = ("seller_id",), **extra_aggs: str
) -> DataFrame:
    """Aggregate the ledger by account and dispatch month, rounding to cents once after summing.

    ``extra_aggs`` adds named aggregates over each parcel's exact ``charges`` and ``discount``.
    """
    is_discount = is_in("charge", charges.DISCOUNT_NAME)
    parcels = summarize(
        derive(
            ledger, statement_month=times.date_key_to_month_key("dispatch_date_key")
        ),
        [*account_key, "statement_month", "tracking_id"],
        charges=f"sum(amount) FILTER (WHERE NOT {is_discount})",
        discount=f"sum(-amount) FILTER (WHERE {is_discount})",
        unpriced="bool_or(unpriced)",
    )
    statements = summarize(
        parcels,
        [*account_key, "statement_month"],
        parcels="count(*)",
        unpriced_parcels="count_if(unpriced)",
        charges=f"round({money.sum_amount('charges')}, 2)",
        discount=f"round({money.sum_amount('discount')}, 2)",
        **extra_aggs,
    )
    return derive(
        statements,
        amount_due="charges - discount",
        due_to_date=f"sum(charges - discount) {over(account_key, ['statement_month'])}",
    )
