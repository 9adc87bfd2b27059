"""Tests that repeated loads into the same warehouse neither drop nor duplicate rows."""

from datetime import datetime

import pytest

from tests.support.compare import (
    assert_same_rows,
    get_modification_times,
    collect_sorted_rows,
)
from tests.support.tables import (
    causes,
    delivery,
    make_fact,
    geography,
    month,
    report,
    read_input_rows,
)
from tests.support.workbooks import build_report_workbook, load_tables_with_workbooks
from tests.support.xls import label
from vitalstar.plans import layers, loads, quality
from vitalstar.plans.layers.silver import add_to_silver
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import AGE_BAND_COLUMNS, FACILITY
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.tables import read_table

EARLY_BAND = AGE_BAND_COLUMNS[0]
NEXT_DAY_RUN = Run.at(datetime(2026, 2, 2, 2))


def make_report_delivery(file_id, deaths, facility="Centre Alpha", **overrides):
    return delivery(
        file_id,
        build_report_workbook(
            [report(1, facility, **{EARLY_BAND: deaths}, **overrides)]
        ),
    )


def read_early_deaths(spark, warehouse_dir):
    return collect_sorted_rows(
        read_table(spark, warehouse_dir, "neonatal_facts"), "deces_0_6_jours"
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (layers.bronze_load, [1, 2, 3, 4]),
        (layers.silver_load, [1, 3]),
        (layers.quarantine_reports, [2, 4]),
    ],
)
def test_incremental_load_appends_only_new_rows(
    spark, data_dir, warehouse_dir, job, expected
):
    reports = [report(1), report(2, None), report(3), report(4, None)]
    job(spark, data_dir(raw_reports=reports[:2]), warehouse_dir)
    full_input_dir = data_dir(raw_reports=reports)
    rerun_args = (
        [()] if job is layers.bronze_load else [(DEFAULT_RUN,), (NEXT_DAY_RUN,)]
    )
    for args in rerun_args:
        assert collect_sorted_rows(
            job(spark, full_input_dir, warehouse_dir, *args), "report_id"
        ) == list(zip(expected))


def test_silver_and_quarantine_share_one_source_scan(spark, data_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    input_dir = data_dir(raw_reports=[report(1), report(2, periode="?")])
    raw_df = read_table(spark, input_dir, "raw_reports")
    warehouse = Warehouse(spark)
    add_to_silver(warehouse, raw_df.mapInArrow(count_rows, raw_df.schema), DEFAULT_RUN)
    assert collect_sorted_rows(warehouse.silver.read(), "report_id") == [(1,)]
    assert collect_sorted_rows(
        warehouse.quarantine.read(), *raw_df.columns
    ) == collect_sorted_rows(raw_df.filter("report_id = 2"))
    assert rows_scanned.value == 2


def test_second_daily_load_upserts_facts_and_retries_failed_files(
    spark, data_dir, warehouse_dir
):
    day_one_files = [
        make_report_delivery(10, "1"),
        make_report_delivery(11, "2", "Poste B"),
        delivery(12, b"cut short"),
    ]
    day_two_files = [
        make_report_delivery(20, "7"),
        make_report_delivery(5, "8", "Poste B"),
        make_report_delivery(12, "3", "Poste C"),
        make_report_delivery(10, "9"),
    ]
    input_dir = data_dir(
        report_workbooks=day_one_files,
        next_day_workbooks=[*day_two_files, make_report_delivery(21, "0", None)],
        geo_dimension=[geography(1, "Poste D")],
        neonatal_facts=[make_fact(1, 1)],
    )
    lineage_columns = ("rows_day_one", "rows_day_two", "winning_day")
    columns = (FACILITY, "deces_0_6_jours", "batch_id", *lineage_columns)
    assert collect_sorted_rows(
        loads.second_daily_load(spark, input_dir, warehouse_dir), *columns
    ) == [
        ("Centre Alpha", 7, DEFAULT_RUN.batch_id, 1, 1, 2),
        ("Poste B", 2, DEFAULT_RUN.batch_id, 1, 1, 1),
        ("Poste C", 3, NEXT_DAY_RUN.batch_id, 0, 1, 2),
        ("Poste D", 0, "earlier", 0, 0, None),
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    mtimes_before = get_modification_times(warehouse_dir)
    tables = warehouse.bronze, warehouse.silver, warehouse.quarantine, warehouse.runs
    assert [table.read().count() for table in tables] == [6, 5, 1, 2]
    loads.second_daily_load(spark, input_dir, warehouse_dir)
    assert get_modification_times(warehouse_dir) == mtimes_before


def test_per_batch_quality_results_match_standalone_checks(
    spark, sample_dir, data_dir, warehouse_dir
):
    tables = load_tables_with_workbooks(sample_dir)
    input_dir = data_dir(
        **tables, expectation_rules=read_input_rows(sample_dir, "expectation_rules")
    )
    result_df = loads.batch_quality_stage(spark, input_dir, warehouse_dir)
    expectation_exprs = (
        "string(rule_id)",
        "element_count",
        "unexpected_count",
        "success",
    )
    expected = {
        "expectation": quality.quality_checkpoint(spark, input_dir).selectExpr(
            *expectation_exprs
        ),
        "consistency": quality.daily_quality_checks(spark, input_dir).drop(
            "first_report_id"
        ),
        "outlier": quality.extreme_outlier_check(spark, input_dir).drop("mean", "std"),
    }
    day_one_rows = [
        (check_type, *row)
        for check_type, df in expected.items()
        for row in df.collect()
    ]
    assert_same_rows(
        collect_sorted_rows(result_df.filter(DEFAULT_RUN.owns_row()).drop("batch_id")),
        day_one_rows,
    )
    assert collect_sorted_rows(
        result_df.filter(NEXT_DAY_RUN.owns_row()), "rows_checked"
    ) == [(0,)] * len(day_one_rows)
