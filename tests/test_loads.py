"""End-to-end load tests covering outputs, audit records, idempotency and failure recovery."""

import shutil
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    causes,
    delivery,
    make_fact,
    geography,
    make_job_run,
    month,
    report,
    write_tables,
)
from tests.support.workbooks import build_report_workbook
from vitalstar.operators.constraints import ConstraintViolation
from vitalstar.plans import layers, loads, quality, star
from vitalstar.plans.star import backup
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import AGE_BAND_COLUMNS, FACILITY
from vitalstar.settings import DEFAULT_RUN, ReportingWindow, Run
from vitalstar.sources.tables import read_table

EARLY_BAND = AGE_BAND_COLUMNS[0]
NEXT_DAY_RUN = Run.at(datetime(2026, 2, 2, 2))
REPORTS = [
    report(1, **{EARLY_BAND: "1"}),
    report(2, **{EARLY_BAND: "2"}, region="Sud", deces_autres_complications="4"),
    report(3, "Poste Neuf", periode="Avril 2024", **{EARLY_BAND: "3"}),
    report(4, "Poste Neuf", periode="Avril 2024", **{EARLY_BAND: "3"}),
    report(5, periode="T1 2024"),
    report(6, None),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        raw_reports=REPORTS,
        report_workbooks=[
            delivery(1, build_report_workbook(REPORTS)),
            delivery(2, None),
        ],
        geo_dimension=[geography(1)],
        time_dimension=[month(2024, 2), month(2024, 3)],
        death_causes=causes(),
        neonatal_facts=[
            make_fact(7, 1, batch_id=None),
            make_fact(8, 1, 20240201),
            make_fact(9, 70_000),
        ],
        maternal_facts=[make_fact(7, 1, nombre_deces=1), make_fact(8, 90_000)],
        load_runs=[make_job_run("earlier")],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (layers.bronze_load, "raw_reports"),
        (layers.silver_load, "silver_reports"),
        (star.geo_dimension_load, "geo_dimension"),
        (star.geo_dimension_scd2, "geo_dimension"),
        (star.time_dimension_load, "time_dimension"),
        (quality.daily_quality_checks, "quality_checks"),
    ],
)
def test_load_is_idempotent(spark, inputs, warehouse_dir, job, table):
    snapshots = []
    for _ in range(2):
        job(spark, inputs, warehouse_dir)
        snapshots.append(
            collect_sorted_rows(Warehouse(spark, warehouse_dir).read(table))
        )
    assert snapshots[0] == snapshots[1] != []
    assert len({row[0] for row in snapshots[0]}) == len(snapshots[0])


def test_scd2_region_change_expires_current_version_and_preserves_its_key(
    spark, inputs
):
    versions_df = star.geo_dimension_scd2(spark, inputs).filter(
        f"{FACILITY} = 'Centre Alpha'"
    )
    expired, current = collect_sorted_rows(
        versions_df, "version_no", "region", "expiration_date", "geo_key"
    )
    assert expired == (1, "Nord", DEFAULT_RUN.day, 1)
    assert current[:3] == (2, "Sud", date.max) and current[3] > 90_000


def test_duplicate_current_facility_rows_fail_the_load(spark, data_dir):
    with pytest.raises(ConstraintViolation, match="Centre Alpha"):
        star.geo_dimension_load(
            spark, data_dir(geo_dimension=[geography(1), geography(2)])
        )


def test_backfill_rewrites_only_partitions_with_late_reports(
    spark, data_dir, warehouse_dir
):
    late_report = report(3, ingestion_timestamp=datetime(2026, 1, 1))
    input_dir = data_dir(
        raw_reports=[report(1), report(2, periode="Mai 2024"), late_report]
    )
    layers.late_report_backfill(spark, input_dir, warehouse_dir)
    partitions = [
        path.name
        for path in Path(warehouse_dir).glob("monthly_reports/*/annee=*/mois=*")
    ]
    assert sorted(partitions) == ["mois=3", "mois=3", "mois=5"]


def test_layer_models_are_registered_in_catalog_for_reporting_window(spark, inputs):
    april = ReportingWindow(date(2024, 4, 1), date(2024, 4, 30))
    layers.windowed_layer_models(spark, inputs, window=april, database="april")
    assert spark.table("bronze_reports").count() == len(REPORTS)
    assert collect_sorted_rows(spark.table("april.silver_reports"), "report_id") == [
        (4,)
    ]
    assert collect_sorted_rows(
        spark.table("april.gold_district_quarters"), "deces_neonatals"
    ) == [(3,)]


def test_check_records_include_counts_and_run_id(spark, inputs, warehouse_dir):
    quality.daily_quality_checks(spark, inputs, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    violations = collect_sorted_rows(
        warehouse.read("rule_violations"), "report_id", "check_name"
    )
    assert violations == [(5, "period_filled"), (5, "year_in_range")]
    record = warehouse.checks.read().filter("check_name = 'period_filled'").first()
    assert '"element_count":5,"unexpected_count":1' in record.validation_result
    assert str(uuid.UUID(record.check_id)) == record.check_id
    assert collect_sorted_rows(warehouse.runs.read(), "run_id") == [(record.run_id,)]


def test_restore_uses_latest_complete_snapshot_and_requires_empty_target(
    spark, tmp_path
):
    backup_dir = str(tmp_path / "backups")
    target_dir = str(tmp_path / "restored")
    with pytest.raises(FileNotFoundError):
        backup.restore(spark, backup_dir, target_dir)
    for day, row_count in ((2, 1), (2, 2), (1, 3)):
        backup.back_up(
            spark,
            {"numbers": spark.range(row_count)},
            backup_dir,
            datetime(2026, 1, day),
        )
    failing_df = spark.range(1).selectExpr("int(raise_error('torn'))")
    failing_tables = {"numbers": spark.range(4), "other": failing_df}
    with pytest.raises(Exception, match="torn"):
        backup.back_up(spark, failing_tables, backup_dir, datetime(2026, 1, 3))
    assert backup.restore(spark, backup_dir, target_dir)["numbers"].count() == 2
    with pytest.raises(FileExistsError):
        backup.restore(spark, backup_dir, target_dir)
