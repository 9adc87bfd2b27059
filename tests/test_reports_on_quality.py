"""Profiling and quality check tests on six reports with synthetic, hand-counted defects."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import (
    make_check,
    make_fact,
    geography,
    month,
    report,
    write_tables,
)
from vitalstar.plans import layers, quality, star
from vitalstar.schema import ANTENATAL_PROPORTION, AGE_BAND_COLUMNS, FACILITY

EARLY = AGE_BAND_COLUMNS[0]
AUDITED = "proportion_deces_maternels_audites"
MARCH, JULY = date(2024, 3, 1), date(2024, 7, 1)


def make_rule(rule_id, expectation, column, **params):
    base_fields = {
        "expectation_type": f"expect_column_values_to_{expectation}",
        "checked_column": column,
    }
    return {"rule_id": rule_id, "suite_name": "suite", **base_fields, **params}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tie_overrides = {
        "ingestion_timestamp": report(2)["ingestion_timestamp"],
        "source_file": None,
    }
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        raw_reports=[
            report(1, **{ANTENATAL_PROPORTION: None}),
            report(2, **{ANTENATAL_PROPORTION: math.nan}),
            report(
                3, " centre  ALPHA", deces_geu="1.5", **{EARLY: "4"}, **tie_overrides
            ),
            report(4, region="Sud", periode="JULY 2024", deces_geu="-1"),
            report(5, "Poste B", pays="Kemeranie", periode="T1 2024", deces_geu="n/d"),
            report(6, None, deces_geu="", **{ANTENATAL_PROPORTION: 8.0}),
        ],
        geo_dimension=[geography(1), geography(2, "Poste C")],
        time_dimension=[month(2024, 3)],
        neonatal_facts=[
            make_fact(1, 1),
            make_fact(2, 2, deces_0_6_jours=-1),
            make_fact(3, 9, 20240201),
        ],
        quality_checks=[
            make_check("a", "gone"),
            make_check("b", "gone"),
            make_check("c", None),
        ],
        public_holidays=[{"holiday_date": date(2024, 4, 5)}] * 2,
        expectation_rules=[
            make_rule(1, "not_be_null", ANTENATAL_PROPORTION),
            make_rule(2, "be_in_set", FACILITY, value_set=["Centre Alpha", None]),
            make_rule(3, "be_between", "deces_geu", min_value=-1.0),
            make_rule(4, "be_between", ANTENATAL_PROPORTION, max_value=8.0),
            make_rule(5, "be_unknown", "pays"),
        ],
    )


def test_latest_reports_breaks_timestamp_ties_by_highest_id(spark, folder):
    columns = "periode_date report_id total_deces_neonatals versions"
    assert_rows(
        layers.latest_reports(spark, folder), columns, (MARCH, 3, 4, 3), (JULY, 4, 0, 1)
    )


def test_lineage_accounts_for_all_rows_per_source_file(spark, folder):
    assert_rows(
        layers.source_file_lineage(spark, folder),
        "source_file rows_rejected rows_superseded rows_live live_deces_neonatals",
        ("march.xlsx", 2, 2, 1, 0),
        ("unknown", 0, 0, 1, 4),
    )


def test_year_totals_include_duplicates_and_exclude_undated_reports(spark, folder):
    totals_df = layers.region_year_totals(spark, folder)
    assert_rows(
        totals_df, "region reports deces_neonatals", ("Nord", 3, 4.0), ("Sud", 1, 0.0)
    )


def test_every_period_label_is_listed(spark, folder):
    assert_rows(
        layers.parse_period_labels(spark, folder),
        "periode reports month_end semestre",
        ("Mars 2024", 4, date(2024, 3, 31), 1),
        ("JULY 2024", 1, date(2024, 7, 31), 2),
        ("T1 2024", 1, None, None),
    )


def test_spellings_merge_unless_they_differ_in_accents(spark, folder):
    assert_rows(
        layers.normalize_geography(spark, folder),
        "geo_id reports spellings",
        ("kéméranie_nord_lac_district_un_bourg_centre_alpha", 3, 2),
        ("kéméranie_sud_lac_district_un_bourg_centre_alpha", 1, 1),
        ("kemeranie_nord_lac_district_un_bourg_poste_b", 1, 1),
    )
    variants_df = quality.place_spelling_variants(spark, folder)
    assert_rows(
        variants_df, "place usual_spelling usual_reports", ("Kemeranie", "Kéméranie", 4)
    )


def test_validation_report_computes_cleaning_metrics(spark, folder):
    assert_rows(
        layers.cleaning_validation_report(spark, folder).filter(
            "column_name IN ('*', 'deces_geu')"
        ),
        "metric metric_value",
        ("original_rows", 6.0),
        ("final_rows", 5.0),
        ("rows_removed", 1.0),
        ("columns", 36.0),
        ("duplicates", 1.0),
        ("missing_values_pct", 0.0),
        ("negative_values", 1.0),
    )


def test_quality_score_is_weighted_sum_of_metrics(spark, folder):
    expected_score = 0.4 * (1 - 7 / 180) + 0.4 * 5 / 6 + 0.2 * 0.8
    result_df = quality.overall_quality_score(spark, folder)
    assert_rows(
        result_df,
        "quality_score score_passed retention_passed",
        (expected_score, True, False),
    )


def test_expectation_bounds_are_inclusive_and_unknown_types_fail(spark, folder):
    assert_rows(
        quality.quality_checkpoint(spark, folder),
        "rule_id unexpected_count unexpected_percent success",
        (1, 2, 100 / 3, False),
        (2, 2, 40.0, False),
        (3, 2, 100 / 3, False),
        (4, 0, 0.0, True),
        (5, None, None, False),
    )


def test_coercion_audit_counts_blanks_as_invalid_and_breaks_ties_by_sort_order(
    spark, folder
):
    assert_rows(
        quality.counter_coercion_audit(spark, folder).filter(
            "column_name = 'deces_geu'"
        ),
        "number_cells bad_cells negative_cells fraction_cells coerced_sum top_bad_text",
        (4, 2, 1, 1, 0.5, ""),
    )


def test_null_and_nan_are_equivalent_missing_values(spark, folder):
    duplicates_df = quality.duplicate_reports(spark, folder)
    assert_rows(
        duplicates_df,
        "first_report_id last_report_id copies source_files",
        (1, 2, 2, 1),
    )
    profile_df = quality.raw_profile_report(spark, folder).filter("max_value > 0")
    assert_rows(
        profile_df, "duplicates missing_count mean std p75", (1, 2, 2.0, 4.0, 2.0)
    )


def test_domain_profile_excludes_nulls(spark, folder):
    profile_df = quality.domain_profile(spark, folder).filter(
        f"column_name = '{FACILITY}'"
    )
    assert_rows(
        profile_df,
        "distinct_values top_value top_count max_length",
        (3, "Centre Alpha", 3, 14),
    )


def test_single_value_has_quartiles_and_null_stddev(spark, folder):
    assert_rows(
        quality.describe_measures(spark, folder).filter("column_name = 'deces_geu'"),
        "region value_count std p50 p75",
        ("Nord", 4, 0.75, 0.0, 0.375),
        ("Sud", 1, None, -1.0, -1.0),
    )


def test_province_with_two_parent_regions_is_inconsistent(spark, folder):
    assert_rows(
        quality.geo_hierarchy_check(spark, folder).filter("NOT is_consistent"),
        "level_name reports parents main_parent",
        ("region", 4, 2, "Kéméranie"),
        ("province", 5, 2, "Nord"),
    )


def test_duplicate_facility_months_and_names_violate_unique_keys(spark, folder):
    assert_rows(
        quality.unique_key_violations(spark, folder),
        "rule_name date_key occurrences first_report_id",
        ("facility_month", 20240301, 3, 1),
        ("facility_name", 0, 2, 1),
    )


def test_null_foreign_key_is_not_a_violation(spark, folder):
    assert_rows(
        quality.foreign_key_violations(spark, folder),
        "column_name key_value orphan_rows",
        ("geo_key", "9", 1),
        ("date_key", "20240201", 1),
        ("run_id", "gone", 2),
    )


def test_negative_fact_violates_age_band_and_total_constraints(spark, folder):
    violations_df = quality.warehouse_constraint_checks(spark, folder).filter(
        "violations > 0"
    )
    assert_rows(
        violations_df,
        "table_name rows_checked violations",
        *[("neonatal_facts", 3, 1)] * 2,
    )


def test_snapshot_diff_covers_only_overlapping_months(spark, folder):
    assert_rows(
        quality.fact_snapshot_diff(spark, folder),
        f"{FACILITY} difference stored_deces new_deces new_rate",
        ("Centre Alpha", "changed", 0, 4, Decimal("0.00")),
        ("Poste C", "only_stored", -1, None, None),
    )


def test_flags_are_never_null_and_monthly_ratios_cover_all_ingested_reports(
    spark, folder
):
    flags_df = quality.report_quality_flags(spark, folder).filter("report_id > 3")
    assert_rows(
        flags_df, "report_id is_complete is_valid", (4, True, False), (5, False, True)
    )
    metrics_df = quality.monthly_quality_metrics(spark, folder)
    assert_rows(
        metrics_df, "reports completeness_ratio validity_ratio", (6, 4 / 6, 4 / 6)
    )


@pytest.mark.parametrize(("reports", "passed"), [(100, False), (101, True)])
def test_outlier_rate_must_be_strictly_below_one_percent(
    spark, data_dir, reports, passed
):
    input_dir = data_dir(
        raw_reports=[report(i, deces_geu="0" if i else "9") for i in range(reports)]
    )
    result_df = quality.extreme_outlier_check(spark, input_dir).filter("std > 0")
    assert_rows(
        result_df, "column_name outliers check_passed", ("deces_geu", 1, passed)
    )


def test_reconciliation_flags_totals_that_differ_from_sum_of_causes(spark, folder):
    result_df = quality.maternal_total_reconciliation(spark, folder)
    assert_rows(result_df, "report_id difference", (3, -1.5), (4, 1.0))


def test_audit_rate_reconciliation_classifies_each_mismatch_type(spark, data_dir):
    cases = [
        ("2", "1", 51),
        ("2", "1", 52),
        ("2", "1", 5000),
        ("0", "0", 100),
        ("0", "0", 0),
    ]
    columns = ("deces_maternels_total", "deces_maternels_audites", AUDITED)
    reports = [report(i, **dict(zip(columns, case))) for i, case in enumerate(cases)]
    result_df = quality.audit_rate_reconciliation(spark, data_dir(raw_reports=reports))
    assert_rows(
        result_df,
        "report_id finding",
        (1, "different"),
        (2, "hundredfold"),
        (3, "no_deaths"),
    )


def test_geo_version_stays_effective_until_next_version_despite_reporting_gaps(
    spark, folder
):
    assert_rows(
        star.geo_history_from_reports(spark, folder),
        "version_no region effective_date expiration_date is_current",
        (1, "Nord", MARCH, JULY, False),
        (2, "Sud", JULY, date.max, True),
    )
