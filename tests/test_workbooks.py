"""Tests for reading and inspecting .xlsx deliveries. The corrupt files are synthetic."""

import json
from datetime import date
from random import Random

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import delivery, report, write_tables
from tests.support.workbooks import (
    build_xlsx,
    build_report_workbook,
    load_tables_with_workbooks,
    workbook,
)
from vitalstar.plans import extraction
from vitalstar.plans.extraction.sheets import extract_sheet_table
from vitalstar.plans.layers import clean_reports
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import (
    MATERNAL_HEADER,
    PROPORTIONS,
    SOURCE_SCHEMA,
    STANDARD_HEADERS,
    TABLE_SCHEMAS,
)
from vitalstar.sources import xlsx
from vitalstar.sources.tables import literal_rows
from vitalstar.sources.workbooks import read_deliveries, read_sheets

GEU = STANDARD_HEADERS["deces_geu"]
AUDITED_HEADER = STANDARD_HEADERS[PROPORTIONS[0]]
STANDARD_REPORTS = [
    report(1, deces_geu=" 2 "),
    report(1, deces_geu=" 2 "),
    report(3, region=None),
]
STANDARD_WORKBOOK = build_report_workbook(STANDARD_REPORTS)
# Covers variant, duplicate, unknown and missing headers, a blank row, and a footer with no header.
IRREGULAR_WORKBOOK = workbook(
    [
        " RÉGION",
        "Région",
        None,
        GEU,
        AUDITED_HEADER,
        "Nombre",
        f"{MATERNAL_HEADER} total",
    ],
    ["Nord", "ignored", None, 1.5, "12.5", 1],
    [None, ""],
    [7, "ignored", None, "n/d", "1,5", " 2.0"],
    [None, None, "Total", None, None, 3],
)
DELIVERIES = [
    delivery(1, STANDARD_WORKBOOK),
    delivery(2, IRREGULAR_WORKBOOK),
    delivery(3, STANDARD_WORKBOOK),
    delivery(4, workbook(["Pays"])),
    delivery(5, STANDARD_WORKBOOK[:-30]),
    delivery(6, b""),
    delivery(7, None),
    delivery(
        8,
        build_xlsx(
            '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>2</row>'
        ),
    ),
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("inbox"), report_workbooks=DELIVERIES)


def test_reads_all_cell_types():
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="e"><v>#N/A</v></c>'
        '<c><v>1.50</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>sum</v></c><c s="3"/>'
        '<c r="AB2" t="inlineStr"><is><t>a_x000D_b &amp; _x005F_x000D_</t></is></c></row>'
        "<row><c><v>9</v></c></row>"
    )
    rich_text_xml = (
        '<r><t> Ré</t></r><r><rPr/><t>gion </t></r><rPh sb="0" eb="1"><t>hint</t></rPh>'
    )
    assert list(xlsx.cells(build_xlsx(rows_xml, ["<t/>", rich_text_xml]))) == [
        (2, 1, " Région ", False),
        (2, 4, "1.50", True),
        (2, 5, "TRUE", False),
        (2, 6, "sum", False),
        (2, 28, "a\rb & _x000D_", False),
        (3, 1, "9", True),
    ]


def test_reads_all_rows_of_large_sheet(spark, data_dir):
    content = workbook(
        ["n", "text"], *([number, f"line {number}"] for number in range(50_000))
    )
    sheet_df = extract_sheet_table(
        read_deliveries(spark, data_dir(report_workbooks=[delivery(1, content)]))
    )
    assert (
        sheet_df.filter("row_no = n + 2 AND text = concat('line ', n)")
        .distinct()
        .count()
        == 50_000
    )


def test_deliveries_in_single_row_group_are_distributed_across_tasks(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    files = [
        delivery(file_id, Random(file_id).randbytes(500)) for file_id in range(100)
    ]
    deliveries_df = read_deliveries(session, data_dir(report_workbooks=files))
    partition_counts_df = (
        deliveries_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 25


def test_corrupt_files_do_not_fail_job(spark):
    rng = Random(4)

    def make_corrupt_workbook():
        content = bytearray(STANDARD_WORKBOOK)
        content[rng.randrange(len(content))] = rng.randrange(256)
        return bytes(content)

    deliveries = [delivery(file_id, make_corrupt_workbook()) for file_id in range(1500)]
    sheets_df = read_sheets(
        literal_rows(spark, deliveries, TABLE_SCHEMAS["report_workbooks"]), wanted=()
    )
    row_count_histogram = dict(sheets_df.groupBy("num_rows").count().collect())
    assert set(row_count_histogram) == {None, 3}
    assert sum(row_count_histogram.values()) == 1500


def test_standalone_files_load_with_original_headers_and_inferred_types(
    spark, tmp_path
):
    headers = ["Nom.1", "Décès", "Taux", "taux"]
    (tmp_path / "a.xlsx").write_bytes(workbook(headers, ["x", 1, 2, "?"]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    sheet_df = extract_sheet_table(read_deliveries(spark, str(tmp_path))).drop(
        "file_id", "row_no"
    )
    assert sheet_df.dtypes == list(
        zip(headers, ("string", "bigint", "bigint", "string"))
    )

    (tmp_path / "b.xlsx").write_bytes(workbook(["TAUX", "deces"], [0.5, "3"]))
    combined_df = extract_sheet_table(
        read_deliveries(spark, f"{tmp_path}/*.xlsx"), ["Décès", "Taux"]
    )
    assert collect_sorted_rows(combined_df, "Décès", "Taux") == [(1, 2.0), (3, 0.5)]


def test_sheets_are_cleaned_using_their_own_headers(spark, inbox):
    cleaned_df = extraction.clean_workbook_sheets(spark, inbox)
    standard_values = (
        "kéméranie_nord_lac_district_un_bourg_centre_alpha",
        date(2024, 3, 1),
        2.0,
        0.0,
    )
    assert collect_sorted_rows(cleaned_df.filter("file_id < 3").drop("cells")) == [
        (1, 2, *standard_values),
        (1, 3, *standard_values),
        (2, 2, "nord", None, 1.5, None),
        (2, 4, "7", None, 0.0, None),
    ]
    cells = json.loads(cleaned_df.filter("file_id = 2 AND row_no = 4").first().cells)
    assert (cells["region_1"], cells["nombre"]) == ("ignored", "2.0")


def test_standard_sheets_are_cleaned_like_raw_reports(spark, sample_dir, data_dir):
    folder = data_dir(**load_tables_with_workbooks(sample_dir))
    sheets_df = extraction.clean_workbook_sheets(spark, folder).drop(
        "file_id", "row_no", "cells"
    )
    assert collect_sorted_rows(sheets_df) == collect_sorted_rows(
        clean_reports(spark, folder), *sheets_df.columns
    )


def test_cleaning_report_covers_all_columns_of_arbitrary_sheets(
    spark, data_dir, warehouse_dir
):
    births_workbook = workbook(
        ["Commune", "Nombre de naissances", "Note", "geo_id"],
        [" bourg", "-0", None, "replaced"],
        ["BOURG", "n/d", None, "also replaced"],
        ["Val", -2, " -1.5"],
        [None, 1, "dropped"],
    )
    files = [
        births_workbook,
        workbook(["Période"]),
        workbook([], ["no header"]),
        b"not a workbook",
    ]
    folder = data_dir(report_workbooks=[delivery(*file) for file in enumerate(files)])
    calendar_columns = (
        "annee",
        "mois",
        "periode",
        "periode_date",
        "semestre",
        "trimestre",
    )
    assert collect_sorted_rows(
        extraction.any_sheet_cleaning_report(spark, folder, warehouse_dir)
    ) == [
        (0, "commune", 4, 3, 1, 0.0, 2, 0),
        (0, "geo_id", 4, 3, 1, 0.0, 2, 0),
        (0, "nombre_de_naissances", 4, 3, 1, 0.0, 2, 1),
        (0, "note", 4, 3, 1, 200 / 3, 1, 1),
        *[(1, name, 0, 0, 0, None, 0, 0) for name in calendar_columns],
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_sorted_rows(warehouse.read("unreadable_sheets"), "file_id") == [(3,)]
    assert (
        warehouse.read("cleaned_sheets").filter("cells.commune = 'Bourg'").count() == 2
    )


def test_headers_get_unique_names_and_groups(spark, inbox):
    headers_df = extraction.normalize_headers(spark, inbox).filter("file_id = 2")
    assert collect_sorted_rows(
        headers_df, "column_no", "clean_name", "is_counter", "is_cause"
    ) == [
        (1, "region", False, False),
        (2, "region_1", False, False),
        (4, "deces_mat_geu", True, True),
        (5, "proportion_de_deces_maternels_audites", True, False),
        (6, "nombre", True, False),
        (7, "deces_mat_total", True, False),
    ]


def test_schema_validation_fails_only_on_missing_headers(spark, data_dir):
    expected_headers = list(STANDARD_HEADERS.values())
    headers_by_file = {
        1: ["Note", *reversed(expected_headers), "Note"],
        2: ["pays", *expected_headers[1:]],
        3: [],
    }
    files = [
        delivery(file_id, workbook(headers))
        for file_id, headers in headers_by_file.items()
    ]
    folder = data_dir(report_workbooks=[*files, delivery(4, None)])
    expected_findings = {
        (
            file_id,
            header,
            "extra" if header not in expected_headers else finding,
            file_id == 1,
        )
        for file_id, actual_headers in headers_by_file.items()
        for header in {*expected_headers, *actual_headers}
        for finding in ["present" if header in actual_headers else "missing"]
    }
    assert sorted(
        collect_sorted_rows(extraction.validate_workbook_schema(spark, folder))
    ) == sorted(expected_findings)


def test_schema_info_reports_types_and_null_counts_per_workbook(spark, inbox):
    schema_info_df = (
        extraction.workbook_schema_info(spark, inbox)
        .filter("file_id IN (2, 4)")
        .drop("header")
    )
    assert collect_sorted_rows(schema_info_df) == [
        (2, 1, "text", 6, 3, 1),
        (2, 2, "text", 6, 3, 1),
        (2, 4, "text", 6, 3, 1),
        (2, 5, "text", 6, 3, 1),
        (2, 6, "integer", 6, 3, 0),
        (2, 7, "double", 6, 3, 3),
        (4, 1, "text", 1, 0, 0),
    ]


def test_type_mismatches_are_counted_across_workbooks(spark, inbox):
    results_by_column = {
        row[0]: row[1:]
        for row in extraction.workbook_type_check(spark, inbox).collect()
    }
    assert sorted(results_by_column) == sorted(SOURCE_SCHEMA)
    assert results_by_column["region"] == ("text", 3, 1, 1, 1, 2)
    assert results_by_column["deces_geu"] == ("numeric", 3, 1, 1, 1, 2)
    assert results_by_column["deces_eclampsie"] == ("numeric", 2, 2, 0, 0, None)
