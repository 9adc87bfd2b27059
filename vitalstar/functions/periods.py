"""Date and time expressions that are independent of the session locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    dayofmonth,
    element_at,
    get,
    hour,
    last_day,
    lit,
    lower,
    lpad,
    make_date,
    make_timestamp_ntz,
    map_from_arrays,
    quarter,
    regexp_extract,
    rpad,
    try_element_at,
    weekday,
    weekofyear,
    when,
)

# Accepted month names in period labels, in calendar order.
MONTH_SPELLINGS = (
    ("janvier", "january"),
    ("février", "fevrier", "february"),
    ("mars", "march"),
    ("avril", "april"),
    ("mai", "may"),
    ("juin", "june"),
    ("juillet", "july"),
    ("août", "aout", "august"),
    ("septembre", "september"),
    ("octobre", "october"),
    ("novembre", "november"),
    ("décembre", "decembre", "december"),
)
WEEKDAYS = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")
RAINY_MONTHS = (6, 7, 8, 9)
RAINY_SEASON = "Saison des pluies"
DRY_SEASON = "Saison sèche"

# Matches years 1678 to 2261, which caps any table built from period labels at 7,008 months.
_YEAR_PATTERN = "167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01]"
_PERIOD_LABEL_PATTERN = rf"(?U)\A\s*+(\p{{L}}++)\s++({_YEAR_PATTERN})\s*+\z"


def parse_period(label: Column) -> Column:
    """Parse a label such as ``Août 2024`` to the first day of its month, or null if invalid."""
    month_numbers = {
        name: n for n, names in enumerate(MONTH_SPELLINGS, start=1) for name in names
    }
    lookup = map_from_arrays(
        lit(list(month_numbers)), lit(list(month_numbers.values()))
    )
    month = try_element_at(
        lookup, lower(regexp_extract(label, _PERIOD_LABEL_PATTERN, 1))
    )
    year = lpad(regexp_extract(label, _PERIOD_LABEL_PATTERN, 2), 4, "0").cast("int")
    return make_date(year, month, lit(1))


def period_label(date_col: Column | str) -> Column:
    """Format a date as a French month label, such as ``Août 2024``."""
    month_names = lit([spellings[0].capitalize() for spellings in MONTH_SPELLINGS])
    return concat(
        element_at(month_names, F.month(date_col)),
        lit(" "),
        F.year(date_col).cast("string"),
    )


def semester(month: Column) -> Column:
    """Return 1 for January to June, 2 for July to December, or null for a null month."""
    return when(month <= 6, 1).when(month > 6, 2)


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return a date's year, month, quarter and semester, keyed by warehouse column name."""
    return {
        "annee": F.year(date_col),
        "mois": F.month(date_col),
        "trimestre": quarter(date_col),
        "semestre": semester(F.month(date_col)),
    }


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)
    ).cast("bigint")


def month_key() -> Column:
    """Build the month's date key from ``annee`` and ``mois`` to allow partition pruning."""
    return col("annee") * 10_000 + col("mois") * 100 + 1


def month_index() -> Column:
    """Convert ``annee`` and ``mois`` to a sequential month index."""
    return col("annee").cast("bigint") * 12 + col("mois") - 1


def season(month: Column, rainy_months: tuple[int, ...] = RAINY_MONTHS) -> Column:
    """Return the season name (rainy or dry) for a month."""
    return when(month.isin(*rainy_months), RAINY_SEASON).otherwise(DRY_SEASON)


def day_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes for a date, keyed by column name."""
    return {
        "date_key": date_key(date_col),
        "date_jour": date_col,
        **calendar_parts(date_col),
        "semaine": weekofyear(date_col),
        "jour": dayofmonth(date_col),
        "nom_mois": rpad(date_format(date_col, "MMMM"), 9, " "),
        "nom_jour_semaine": get(lit(list(WEEKDAYS)), weekday(date_col)),
        "est_debut_mois": dayofmonth(date_col) == 1,
        "est_fin_mois": date_col == last_day(date_col),
        "saison": season(F.month(date_col)),
    }


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    date_parts = (F.year(moment), F.month(moment), dayofmonth(moment))
    return make_timestamp_ntz(*date_parts, hour(moment), lit(0), lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds elapsed between two ``timestamp_ntz`` values, as a decimal."""
    return (end - start).cast("decimal(20,6)")
