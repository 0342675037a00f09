"""Billing close: build a consistent fact table, ledger and statements from all feeds."""

import math

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import money
from ratewright.functions.sql import all_not_null, stack_rows
from ratewright.operators import fact
from ratewright.operators.changes import apply_changes, get_latest_changes
from ratewright.operators.enrichment import PARCEL_KEY, filter_billable
from ratewright.operators.frames import cast_to_double, derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.late_lookups import get_late_lookups, with_late_lookups
from ratewright.operators.sizing import materialize_summary
from ratewright.plans.billing.controls import ReconciliationError
from ratewright.plans.billing.ledger import (
    LEDGER_TABLE,
    SIGNED_CHARGES,
    STATEMENTS_TABLE,
    ledger_lines,
    build_monthly_statements,
)
from ratewright.plans.billing.revenue import FACT_TABLE
from ratewright.plans.intake import export_load
from ratewright.plans.intake.validation import with_failure_reasons
from ratewright.sources.dumps import parse_lines
from ratewright.sources.schemas import PARCEL
from ratewright.sources.storage import (
    list_committed_dirs,
    resolve_output_dir,
    short_lived_scratch,
    stage,
    write_table,
)
from ratewright.sources.tables import Source, Tables

CLOSES_DIR = "closes"
PUBLISHED_CLOSES_DIR = "published_closes"
QUARANTINE_TABLE = "quarantined_shipments"

STATEMENT_KEY = ["seller_id", "statement_month"]


def billing_close(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Bill the current shipments and atomically publish the fact table, ledger and statements.

    Appends the dumps to the shipments, applies the change log, and includes late-arriving readings
    and routings. A parcel with a row that fails a ``shipment_validation`` rule is priced but held:
    its ledger lines are flagged and excluded from the statements. Returns the billed and held
    totals per seller and month.

    Each close is a numbered directory in ``closes`` that includes its two quarantine tables. It is
    committed by a single write of its control totals to ``published_closes`` after reconciliation.
    If reconciliation fails or the run is interrupted, the previous close remains current; see
    ``get_current_close_dir``.
    """
    tables = Tables.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    close_id = f"{int(max(list_committed_dirs(spark, f'{root}/{PUBLISHED_CLOSES_DIR}'), default=0)) + 1:06d}"
    folder = f"{root}/{CLOSES_DIR}/{close_id}"
    with short_lived_scratch():
        shipments = _load_current_shipments(tables, folder)
        quarantined = with_failure_reasons(shipments, tables.geo).where("reasons <> ''")
        quarantined = write_table(quarantined, f"{folder}/{QUARANTINE_TABLE}")

        updated_tables = with_late_lookups(
            tables, materialize_summary(get_late_lookups(tables))
        )
        exact_fact = stage(
            fact.build_exact_fact(updated_tables.using(shipment=shipments))
        )
        revenue = write_table(
            fact.to_published_fact(exact_fact), f"{folder}/{FACT_TABLE}"
        )
        held_parcels = summarize(quarantined, PARCEL_KEY, held="true")
        # Only duplicate ids can be hot keys in the ledger, and all of their rows are quarantined.
        ledger = join_lookup(
            ledger_lines(exact_fact),
            held_parcels,
            PARCEL_KEY,
            hot_in=filter_billable(quarantined),
        )
        ledger = write_table(
            derive(ledger, held="held IS TRUE"), f"{folder}/{LEDGER_TABLE}"
        )

    # The returned DataFrame reads this staged data, so it must outlive this call.
    account_statements = stage(_build_account_statements(ledger))
    statements = account_statements.where("NOT held").drop("held", "amount")
    write_table(
        statements, f"{folder}/{STATEMENTS_TABLE}", partition_by=["statement_month"]
    )
    with short_lived_scratch():
        write_table(
            _reconcile_totals(revenue, ledger),
            f"{root}/{PUBLISHED_CLOSES_DIR}/{close_id}",
        )
    return _sum_billed_and_held(account_statements)


def get_current_close_dir(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest published close, or None if there is none."""
    published_ids = list_committed_dirs(spark, f"{output_dir}/{PUBLISHED_CLOSES_DIR}")
    return f"{output_dir}/{CLOSES_DIR}/{published_ids[-1]}" if published_ids else None


def _load_current_shipments(tables: Tables, folder: str) -> DataFrame:
    """Union the shipments with the dumps and apply the change log, quarantining malformed lines."""
    lines = parse_lines(tables.shipment_export)
    lines = stage(derive(lines, line="IF(problem IS NULL, NULL, line)"))
    malformed = lines.where(all_not_null("problem")).select(
        *export_load.QUARANTINE_SCHEMA.names
    )
    write_table(malformed, f"{folder}/{export_load.QUARANTINE_TABLE}")
    dump_shipments = lines.where("problem IS NULL").select(*PARCEL.names)
    all_shipments = tables.shipment.select(*PARCEL.names).union(dump_shipments)
    return stage(
        apply_changes(
            all_shipments,
            materialize_summary(get_latest_changes(tables.shipment_change)),
        )
    )


def _reconcile_totals(revenue: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return per-charge totals of the written fact table and ledger, raising if they differ."""
    fact_charges = revenue.selectExpr(
        f"{stack_rows(SIGNED_CHARGES)} AS (charge, priced)"
    )
    totals = stage(
        summarize(
            fact_charges.where("priced <> 0").unionByName(
                ledger, allowMissingColumns=True
            ),
            ["charge"],
            in_fact=money.sum_amount(money.to_exact_decimal("priced")),
            billed=money.sum_amount("IF(held, 0, amount)"),
            held=money.sum_amount("IF(held, amount, 0)"),
            turnover="coalesce(sum(abs(priced)), 0)",
        )
    )
    for charge, priced, billed, held, turnover in totals.collect():
        # The fact table stores doubles, so allow for rounding error on goods worth billions.
        if not math.isclose(billed + held - priced, 0, abs_tol=1e-15 * turnover):
            raise ReconciliationError(
                f"{charge}: {priced} was priced, but {billed + held} posted"
            )
    return totals.drop("turnover")


def _build_account_statements(ledger: DataFrame) -> DataFrame:
    """Build statements for billed and held lines in one pass, with the unrounded ``amount``."""
    net_amount = f"{money.sum_amount('charges')} - {money.sum_amount('discount')}"
    return build_monthly_statements(ledger, ["seller_id", "held"], amount=net_amount)


def _sum_billed_and_held(account_statements: DataFrame) -> DataFrame:
    metrics = {
        "parcels": "IF(held, 0, parcels)",
        "unpriced_parcels": "IF(held, 0, unpriced_parcels)",
        "amount_due": "IF(held, 0, amount_due)",
        "held_parcels": "IF(held, parcels, 0)",
        "held_amount": "IF(held, amount, 0)",
    }
    aggs = {name: f"coalesce(sum({expr}), 0)" for name, expr in metrics.items()}
    return cast_to_double(
        summarize(account_statements, STATEMENT_KEY, **aggs),
        "amount_due",
        "held_amount",
    )
