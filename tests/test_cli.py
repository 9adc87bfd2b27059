"""Tests for the command-line interface."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import report
from vitalstar.cli import main
from vitalstar.jobs import all_jobs
from vitalstar.plans.warehouse import Warehouse


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_run_options_are_passed_to_job(spark, data_dir, warehouse_dir):
    path_args = [
        "--data",
        data_dir(raw_reports=[report(1)]),
        "--warehouse",
        warehouse_dir,
    ]
    assert main(["silver_load", *path_args, "--run-time", "2026-03-04T05:00"]) == 0
    silver_df = Warehouse(spark, warehouse_dir).silver.read()
    batch_metadata = collect_sorted_rows(silver_df, "batch_id", "processed_timestamp")
    assert batch_metadata == [("run_2026-03-04", datetime(2026, 3, 4, 5))]


def test_sql_command_queries_warehouse_and_origin_tables(spark, data_dir, capsys):
    warehouse = Warehouse(spark, origin=data_dir(raw_reports=[report(1), report(2)]))
    warehouse.store("chosen", spark.range(2).toDF("report_id"))
    query = "SELECT concat('found ', count(*)) FROM raw_reports JOIN chosen USING (report_id)"
    assert main(["sql", "--data", warehouse.folder, "--query", query]) == 0
    assert "found 1" in capsys.readouterr().out


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["kpi_overview", "--data", str(tmp_path)]) == 1
    assert "There is no table maternal_facts" in capsys.readouterr().err


def test_rejects_option_from_another_job(empty_dir):
    with pytest.raises(SystemExit) as exc_info:
        main(["kpi_overview", "--data", empty_dir, "--top", "3"])
    assert exc_info.value.code == 2
