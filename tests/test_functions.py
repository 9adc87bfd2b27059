"""Tests for column expressions against plain Python and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from vitalstar.functions import numbers, periods, text
from vitalstar.functions.headers import column_name, column_names
from vitalstar.operators.columns import named
from vitalstar.schema import MATERNAL_HEADER, SOURCE_SCHEMA, STANDARD_HEADERS
from vitalstar.sources.tables import literal_rows


def apply_column_function(spark, function, inputs, dtype="string"):
    """Apply a column function and return a mapping from each input to its result."""
    df = literal_rows(spark, [{"value": value} for value in inputs], {"value": dtype})
    return dict(df.select("value", function(col("value"))).collect())


def generate_random_texts(count=2000):
    rng = Random(1)
    alphabet = "abzABZéÉçÔ  \t\n\xa0\u202f'-_(.1\u0301"
    return {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)}


def test_place_name_normalizes_whitespace_and_case_like_python(spark):
    texts = generate_random_texts() | {
        "N'Dala-Est 12B",
        "Ab " * 50_000 + "Ab",
        "Nord\n",
    }
    expected = {value: " ".join(value.split()).title() for value in texts}
    assert apply_column_function(spark, text.place_name, [*texts, None]) == expected | {
        None: None
    }


def test_title_case_preserves_whitespace(spark):
    texts = generate_random_texts()
    assert apply_column_function(spark, text.title_case, texts) == {
        value: value.title() for value in texts
    }


def test_slugify_matches_column_name(spark):
    texts = generate_random_texts()
    assert apply_column_function(spark, text.slugify, texts) == {
        value: column_name(value) for value in texts
    }


def test_build_identifier_preserves_accents(spark):
    identifiers = apply_column_function(
        spark, lambda part: text.build_identifier(lit("Val D'Or"), part), ["Cs Léo"]
    )
    assert identifiers == {"Cs Léo": "val_d'or_cs_léo"}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_only_numeric_strings(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    valid = {
        "0": 0.0,
        " 2 ": 2.0,
        "2.": 2.0,
        ".4": 0.4,
        "+1": 1.0,
        "-1e1": -10.0,
        "\t007\n": 7.0,
    }
    invalid = ["", " ", ".", "n/d", "1,5", "1 000", "1d", "nan", "inf", "1e999", None]
    invalid += ["1\N{NO-BREAK SPACE}", "1\N{LINE SEPARATOR}"]
    assert apply_column_function(
        session, numbers.to_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_prorate_is_exact_and_returns_null_on_overflow_or_zero_divisor(spark):
    def prorate_by(denominator):
        return numbers.prorate(
            lit(Decimal("10.05")), lit(1), denominator, "decimal(3,2)"
        )

    expected = {
        2: Decimal("5.03"),
        -2: Decimal("-5.03"),
        10: Decimal("1.01"),
        0: None,
        1: None,
    }
    assert apply_column_function(spark, prorate_by, expected, "int") == expected


def test_parse_period_accepts_all_month_spellings_ignoring_case(spark):
    expected = {
        f" {convert_case(spelling)}\xa0 2024": date(2024, month_no, 1)
        for month_no, spellings in enumerate(periods.MONTH_SPELLINGS, start=1)
        for spelling in spellings
        for convert_case in (str.lower, str.upper, str.title)
    }
    assert apply_column_function(spark, periods.parse_period, expected) == expected


def test_parse_period_accepts_only_years_1678_to_2261(spark):
    parsed = apply_column_function(
        spark, periods.parse_period, [f"Mai {year:04d}" for year in range(10_000)]
    )
    assert sorted(day.year for day in parsed.values() if day) == list(range(1678, 2262))


def test_parse_period_returns_null_for_invalid_labels(spark):
    labels = [
        None,
        "",
        "Mai",
        "Mai2024",
        "Janv. 2025",
        "1 Mai 2024",
        "Mai 20245",
        "Brumaire 2024",
    ]
    assert apply_column_function(spark, periods.parse_period, labels) == dict.fromkeys(
        labels
    )


def test_day_attributes(spark):
    attributes = named(periods.day_attributes(lit(date(2024, 12, 31))))
    assert spark.range(1).select(*attributes).first().asDict() == {
        "date_key": 20241231,
        "date_jour": date(2024, 12, 31),
        "annee": 2024,
        "mois": 12,
        "trimestre": 4,
        "semestre": 2,
        "semaine": 1,
        "jour": 31,
        "nom_mois": "December ",
        "nom_jour_semaine": "Mardi",
        "est_debut_mois": False,
        "est_fin_mois": True,
        "saison": "Saison sèche",
    }


def test_hour_start_preserves_hour_in_dst_gap(spark):
    timestamp = datetime(2024, 3, 31, 2, 59, 59)
    hours = apply_column_function(
        spark, periods.hour_start, [timestamp], "timestamp_ntz"
    )
    assert hours == {timestamp: datetime(2024, 3, 31, 2)}


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("  Région ", "region"),
        ("Commune/arrondissement", "commune_arrondissement"),
        (MATERNAL_HEADER, "deces_mat"),
        (f"{MATERNAL_HEADER.upper()}\n Hémorragie", "deces_mat_hemorragie"),
        ("Nouveau-nes decedes de 0-6 jours", "nouveau_nes_decedes_de_0_6_jours"),
        ("Cœur (año)", "cœur_año"),
        ("_%_", ""),
    ],
)
def test_headers_are_normalized_to_snake_case(header, name):
    assert column_name(header) == name


def test_duplicate_column_names_get_smallest_unused_suffix():
    assert column_names(["col", "Col", "COL"]) == ["col", "col_1", "col_2"]
    assert column_names(["a", "a", "a_1", "a_2", "a"]) == [
        "a",
        "a_1",
        "a_1_1",
        "a_2",
        "a_3",
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text("aé_ 12", max_size=4)))
def test_column_names_are_unique_and_start_with_normalized_header(headers):
    names = column_names(headers)
    assert len(set(names)) == len(headers)
    assert all(
        name.startswith(column_name(header)) for name, header in zip(names, headers)
    )


def test_every_source_column_has_unique_standard_header():
    assert list(STANDARD_HEADERS) == list(SOURCE_SCHEMA)
    assert len({column_name(header) for header in STANDARD_HEADERS.values()}) == len(
        SOURCE_SCHEMA
    )
