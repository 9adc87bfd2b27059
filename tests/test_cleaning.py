"""Tests for schema-agnostic cleaning and silver validation. The malformed values are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df, report
from vitalstar.operators import cleaning
from vitalstar.operators.diff import dataset_diff
from vitalstar.plans.layers.silver import to_silver, to_quarantine
from vitalstar.schema import (
    ANTENATAL_PROPORTION,
    AGE_BAND_COLUMNS,
    MATERNAL_HEADER,
    TABLE_SCHEMAS,
)
from vitalstar.sources.synthetic import generate_synthetic_reports
from vitalstar.sources.tables import literal_rows

SHEET_SCHEMA = {
    "Pays": "string",
    "Région": "string",
    "Commune/arrondissement": "string",
    "Formation sanitaire": "string",
    "Période": "string",
    MATERNAL_HEADER: "bigint",
    f"{MATERNAL_HEADER} Hémorragie": "string",
    f"{MATERNAL_HEADER} Eclampsie": "double",
    "Nouveau-nes decedes de 0-6 jours": "bigint",
    "Nombre de décès maternels audités": "bigint",
}


@pytest.fixture(scope="module")
def sheet(spark):
    valid_row = (
        "Kéméranie",
        "Sud",
        "Cap",
        "CS Cap",
        "Décembre 2024",
        0,
        "0",
        0.0,
        1,
        0,
    )
    return create_df(
        spark,
        SHEET_SCHEMA,
        (
            " kéméranie",
            "HAUT  nord",
            "bourg",
            "cs léo",
            "Février 2025",
            3,
            " 2",
            1.0,
            None,
            None,
        ),
        ("Kéméranie", "Sud", "Val", "CS Val", "Invalid", None, "n/d", math.nan, 2, -1),
        ("Kéméranie", "Sud", None, "CS Cap", "Mars 2025", 1, "1", 0.0, 0, 0),
        valid_row,
        valid_row,
    )


def test_clean_sheet_applies_rules_by_header_name(sheet):
    cleaned_df = cleaning.clean_sheet(sheet).filter("region = 'Haut Nord'")
    assert cleaned_df.first().asDict() == {
        "pays": "Kéméranie",
        "region": "Haut Nord",
        "commune_arrondissement": "Bourg",
        "formation_sanitaire": "Cs Léo",
        "periode": "Février 2025",
        "deces_mat": 3,
        "deces_mat_hemorragie": 2.0,
        "deces_mat_eclampsie": 1.0,
        "nouveau_nes_decedes_de_0_6_jours": 0,
        "nombre_de_deces_maternels_audites": 0,
        "periode_date": date(2025, 2, 1),
        "annee": 2025,
        "mois": 2,
        "trimestre": 1,
        "semestre": 1,
        "geo_id": "kéméranie_haut_nord_bourg_cs_léo",
        "total_deces_maternels_calcule": 3.0,
    }


def test_invalid_numbers_become_zero_and_invalid_periods_become_null(sheet):
    cleaned_df = cleaning.clean_sheet(sheet).filter("periode = 'Invalid'")
    columns = (
        "deces_mat",
        "deces_mat_hemorragie",
        "deces_mat_eclampsie",
        "annee",
        "semestre",
    )
    assert collect_sorted_rows(cleaned_df, *columns) == [(0, 0.0, 0.0, None, None)]


def test_clean_sheet_is_idempotent(sheet):
    cleaned_df = cleaning.clean_sheet(sheet)
    assert dataset_diff(cleaned_df, cleaning.clean_sheet(cleaned_df)).isEmpty()


def test_totals_propagate_null_age_bands_but_ignore_null_causes(spark):
    columns = (*cleaning.SHEET_BANDS, "deces_mat_a", "deces_mat_b", "deces_mat_total")
    df = create_df(
        spark, dict.fromkeys(columns, "int"), (2, 1, 1, None, 9), (None, 1, 1, 1, 9)
    )
    totals_df = cleaning.with_totals(df)
    assert collect_sorted_rows(
        totals_df, "total_deces_maternels_calcule", "total_deces_neonatals"
    ) == [
        (1, 3),
        (2, None),
    ]


def test_quarantine_records_first_matching_rejection_reason(spark):
    cases = [
        ("missing_place", {"region": None, "periode": "?"}),
        ("bad_period", {"periode": "T1 2024", "pays": "x" * 101}),
        ("too_long", {"pays": "x" * 101, "deces_geu": "3e9"}),
        ("overflow", {"deces_geu": "2147483647.5", "deces_maternels_total": "-1"}),
        ("overflow", dict.fromkeys(AGE_BAND_COLUMNS, "2e9")),
        ("overflow", {"proportion_deces_maternels_audites": 999.995}),
        ("negative_total", {"deces_maternels_total": "-0.5"}),
        (
            None,
            {
                "pays": "x" + " " * 500,
                "deces_geu": "-3",
                "deces_maternels_total": "-0.4",
            },
        ),
        (None, {"region": "", "proportion_deces_maternels_audites": math.inf}),
    ]
    reports = [
        report(report_id, **changes) for report_id, (_, changes) in enumerate(cases)
    ]
    raw_df = literal_rows(spark, reports, TABLE_SCHEMAS["raw_reports"])
    quarantined_rows = to_quarantine(raw_df).orderBy("report_id").collect()
    assert [row.asDict() for row in quarantined_rows] == [
        original | {"reason": reason}
        for original, (reason, _) in zip(reports, cases)
        if reason
    ]
    assert collect_sorted_rows(to_silver(raw_df), "report_id") == [(7,), (8,)]


def test_silver_rounds_decimal_representation_half_away_from_zero(spark):
    changes = {
        **dict.fromkeys(AGE_BAND_COLUMNS, "0.5"),
        "deces_geu": "-2.5",
        "deces_eclampsie": None,
    }
    changes |= {"proportion_deces_maternels_audites": 1.005, ANTENATAL_PROPORTION: None}
    row = to_silver(
        literal_rows(spark, [report(1, **changes)], TABLE_SCHEMAS["raw_reports"])
    ).first()
    assert (row.deces_geu, row.total_deces_neonatals) == (-3, 2)
    assert row.taux_audit_deces_maternels == Decimal("1.01")
    assert row.couverture_cpn1_trimestre1 is None
    assert (row.completude_donnees, row.taux_remplissage) == (
        Decimal("92.86"),
        Decimal("93.75"),
    )


def test_silver_accepts_all_synthetic_reports(spark):
    silver_df = to_silver(generate_synthetic_reports(spark, 50_000))
    count_exprs = (
        "count(*)",
        "count(DISTINCT geo_id, periode_date)",
        "count(DISTINCT region, commune)",
    )
    assert tuple(silver_df.selectExpr(*count_exprs).first()) == (50_000, 50_000, 100)
