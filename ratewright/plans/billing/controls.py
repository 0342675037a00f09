"""Control totals that verify no parcels or revenue are lost during pricing."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from ratewright.functions import charges, money, scope
from ratewright.functions.sql import quoted
from ratewright.operators.fact import revenue_fact
from ratewright.operators.frames import Transform, summarize, make_summarize_transform
from ratewright.operators.rating import IS_FIRST_LINE, get_numbered_lines
from ratewright.plans.billing.revenue import FACT_TABLE
from ratewright.sources.storage import (
    resolve_output_dir,
    short_lived_scratch,
    stage,
    write_table,
)
from ratewright.sources.tables import Source, Tables

TOTALS_TABLE = "revenue_control_totals"


class ReconciliationError(RuntimeError):
    """The control totals do not reconcile, so the revenue fact table must not be published."""


def revenue_control_totals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the revenue fact table with each pricing stage, and publish it only if they match.

    The fact table is staged in scratch space and checked there, so a failed check leaves the
    previous version in place. Row counts, parcel counts and freight per stage are written alongside
    it either way. The row counts show where duplicate lookup rows and rate bands cause fan-out.
    """
    tables = Tables.open(spark, source)
    folder = resolve_output_dir(spark, output_dir)
    with short_lived_scratch():
        staged_fact = stage(revenue_fact(tables))
        totals = write_table(
            compute_stage_totals(tables, staged_fact), f"{folder}/{TOTALS_TABLE}"
        )
        if failures := find_control_failures(
            {row.stage: row for row in totals.collect()}
        ):
            raise ReconciliationError("; ".join(failures))
        write_table(staged_fact, f"{folder}/{FACT_TABLE}")
    return totals


def compute_stage_totals(tables: Tables, stored_fact: DataFrame) -> DataFrame:
    """Return one row per stage, reading the source, rated lines and fact table independently."""
    aggregate_source = _sum_per_parcel(
        source="1", in_scope=f"IF({scope.BILLABLE}, 1, 0)"
    )
    aggregate_rated = _sum_per_parcel(
        enriched=f"IF({IS_FIRST_LINE}, copies, 0)",
        rated="copies",
        freight=money.multiply_by_copies(charges.FREIGHT),
    )
    aggregate_fact = _sum_per_parcel(
        fact="1", freight=money.to_exact_decimal("forward_rto_priority_revenue")
    )
    return (
        _sum_per_stage(aggregate_source(tables.shipment))
        .union(_sum_per_stage(get_numbered_lines(tables, per_parcel=aggregate_rated)))
        .union(_sum_per_stage(aggregate_fact(stored_fact)))
    )


def _sum_per_parcel(**exprs: str) -> Transform:
    """Build a transform that sums stage row counts and the last stage's ``freight`` per parcel."""
    return make_summarize_transform(
        ["tracking_id"], **{name: f"sum({expr})" for name, expr in exprs.items()}
    )


def _sum_per_stage(parcels: DataFrame) -> DataFrame:
    stages = [
        name for name in parcels.columns if name not in ("tracking_id", "freight")
    ]
    freight_exprs = dict.fromkeys(stages, "NULL")
    if "freight" in parcels.columns:
        freight_exprs[stages[-1]] = money.sum_amount("freight")
    stage_structs = ", ".join(
        f"struct({quoted(name)} AS stage, coalesce(sum({name}), 0) AS row_count, "
        f"count(IF({name} > 0, tracking_id, NULL)) AS distinct_ids, DOUBLE({expr}) AS freight)"
        for name, expr in freight_exprs.items()
    )
    return summarize(parcels, [], stages=f"array({stage_structs})").selectExpr(
        "inline(stages)"
    )


def find_control_failures(totals: Mapping[str, Row]) -> list[str]:
    """Return a message for each failed check, or an empty list if the stage totals reconcile."""
    in_scope, enriched, rated, fact = (
        totals[name] for name in ("in_scope", "enriched", "rated", "fact")
    )
    failures = [
        f"{downstream.stage} has {downstream.distinct_ids} parcels, but {in_scope.distinct_ids} are billable"
        for downstream in (enriched, rated, fact)
        if downstream.distinct_ids != in_scope.distinct_ids
    ]
    failures += [
        f"rows fall from {upstream.row_count} to {downstream.row_count} at {downstream.stage}"
        for upstream, downstream in ((in_scope, enriched), (enriched, rated))
        if downstream.row_count < upstream.row_count
    ]
    # The fact table stores doubles, so allow for rounding error on parcels billed in the billions.
    if not math.isclose(rated.freight, fact.freight, rel_tol=1e-12):
        failures.append(
            f"freight of {rated.freight} was rated, but the fact holds {fact.freight}"
        )
    return failures
