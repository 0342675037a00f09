"""Tests for running jobs from the command line."""

from datetime import date

import pytest

from ratewright.cli import main
from tests.support import collect_rows


def test_cli_passes_options_as_job_parameters(spark, awkward_dir, tmp_path):
    date_args = ["--first-day", "2024-01-01", "--last-day", "2024-01-02"]
    result_dir = str(tmp_path / "backlog")
    main(
        [
            "hub_backlog",
            "--source-dir",
            str(awkward_dir),
            "--result-dir",
            result_dir,
            *date_args,
        ]
    )
    result_df = spark.read.parquet(result_dir)
    assert set(collect_rows(result_df, "backlog_date")) == {
        (date(2024, 1, 1),),
        (date(2024, 1, 2),),
    }


def test_cli_writes_output_tables_and_prints_result(
    spark, awkward_dir, tmp_path, capsys
):
    main(
        [
            "status_history",
            "--source-dir",
            str(awkward_dir),
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "valid_from" in capsys.readouterr().out
    assert (tmp_path / "status_history" / "_SUCCESS").exists()


def test_cli_requires_output_dir_for_jobs_that_write_tables(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["shipment_revenue", "--source-dir", str(awkward_dir)])
    assert "--output-dir" in capsys.readouterr().err
