"""Tests that physical plans use the joins, shuffles and pushdowns needed for large inputs."""

import re
from itertools import takewhile

import pytest

from ratewright import Tables, settings
from ratewright.operators.fact import build_exact_fact, revenue_fact
from ratewright.operators.frames import derive, unchanged
from ratewright.plans import intake, pricing
from ratewright.plans.billing.ledger import ledger_lines
from tests.support import (
    assert_matches_reference_sql,
    run_duckdb_query,
    collect_rows,
    session_settings,
)

# Simulate a large input without hot keys.
NO_BROADCAST_CONF = {
    settings.SMALL_INPUT_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def extract_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def with_skewed_id(tables: Tables) -> Tables:
    """Add synthetic skew by giving a third of the shipments the same billable tracking ID."""
    skewed_id_expr = "IF(pmod(hash(tracking_id), 3) = 0, 'NOT_ASSIGNED', tracking_id)"
    return tables.using(shipment=derive(tables.shipment, tracking_id=skewed_id_expr))


def get_first_union_branch(plan: str) -> str:
    """Return the first of the two children of the plan's Union node."""
    lines = plan[plan.index("Union") :].splitlines()[1:]
    return "\n".join(takewhile(lambda line: line.lstrip().startswith(":"), lines))


def test_fact_aggregation_reuses_join_partitioning(spark, sample_dir, plan_of):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(revenue_fact(Tables.open(spark, sample_dir)))
    assert "Exchange" not in plan[: plan.index("Join")]
    assert plan.count("BroadcastHashJoin") == 3
    assert [key for key in extract_shuffle_keys(plan) if "tracking_id" in key] == [
        "tracking_id"
    ] * 3


@pytest.mark.parametrize("per_parcel", [unchanged, ledger_lines])
def test_hot_key_adds_no_shuffle_for_other_keys(
    spark, sample_dir, as_if_large, plan_of, per_parcel
):
    plan = plan_of(
        build_exact_fact(
            with_skewed_id(Tables.open(spark, sample_dir)), None, per_parcel
        )
    )
    unsalted_branch = get_first_union_branch(plan)
    assert "Exchange" not in plan[: plan.index("Join")]
    assert [
        key for key in extract_shuffle_keys(unsalted_branch) if "tracking_id" in key
    ] == ["tracking_id"] * 3
    assert "tracking_id, _salt" in extract_shuffle_keys(plan)


def test_bucketed_sources_are_priced_without_a_shuffle(
    spark, sample_dir, tmp_path, as_if_large, plan_of
):
    intake.bucket_sources(
        spark, with_skewed_id(Tables.open(spark, sample_dir)), tmp_path, "buckets"
    )
    unsalted_branch = get_first_union_branch(
        plan_of(revenue_fact(Tables(spark, database="buckets")))
    )
    assert (
        unsalted_branch.count("Bucketed: true") == 3
        and extract_shuffle_keys(unsalted_branch) == []
    )


def test_bucketing_preserves_all_hot_key_rows(
    spark, awkward_dir, tmp_path, as_if_large
):
    bucket_sizes_df = intake.bucket_sources(spark, awkward_dir, tmp_path, "hot_buckets")
    shipment_count_df = (
        bucket_sizes_df.where("table_name = 'shipment'").groupBy().sum("row_count")
    )
    assert collect_rows(shipment_count_df) == collect_rows(
        run_duckdb_query(awkward_dir, "SELECT count(*) FROM shipment")
    )
    fact_df = revenue_fact(Tables(spark, database="hot_buckets"))
    assert_matches_reference_sql(fact_df, "shipment_revenue", awkward_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(pricing.billable_weight(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<tracking_id:string,carrier:string>" in plan
    assert "In(carrier, [3PL,FSD])" in plan
    assert "measured_ts" not in plan
