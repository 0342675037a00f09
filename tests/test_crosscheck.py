"""Tests that each job expressible in SQL returns the same rows as its DuckDB reference query."""

import re

import pytest

from ratewright import crosscheck, settings
from ratewright.jobs import JOBS
from ratewright.sources.schemas import SHIPMENT
from tests.support import (
    assert_matches_reference_sql,
    recording_writes,
    session_settings,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if crosscheck.has_query(name)]

# Together these jobs cover every code path specific to large inputs, so they always run.
REQUIRED_LARGE_INPUT_JOBS = {
    "shipment_revenue",
    "revenue_ledger",
    "billing_close",
    "revenue_incremental_refresh",
    "revenue_restatement",
    "first_mile_charges",
    "revenue_cube",
    "seller_concentration",
    "double_bookings",
    "status_history",
    "transit_percentiles",
    "return_chains",
    "stream_stalled_parcels",
    "stream_weight_match",
}
LARGE_INPUT_JOB_PARAMS = [
    pytest.param(
        name, marks=() if name in REQUIRED_LARGE_INPUT_JOBS else pytest.mark.exhaustive
    )
    for name in JOBS_WITH_REFERENCE_SQL
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_without_python_udfs_or_cross_joins(
    spark, sample_dir, plan_of, name
):
    with recording_writes() as written_dfs:
        result_df = JOBS[name](spark, sample_dir)
    for df in (*written_dfs, result_df):
        assert not re.search("Python|Cartesian|NestedLoop", plan_of(df))
    assert_matches_reference_sql(result_df, name, sample_dir)


@pytest.mark.parametrize("name", LARGE_INPUT_JOB_PARAMS)
def test_large_input_path_matches_reference_on_edge_cases(
    spark, awkward_dir, as_if_large, name
):
    one_file_per_batch = {settings.STREAM_BATCH_BYTES.key: "1"}
    with session_settings(spark, one_file_per_batch):
        assert_matches_reference_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result_df, name, empty_dir)
    else:
        assert result_df.count() == (
            len(SHIPMENT) if name == "approx_source_profile" else 0
        )
