"""Text expressions. All are made of built-in functions, so no row leaves the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from vitalstar.functions.headers import ACCENTED, UNACCENTED

# Capitalised words with one separator between them: a name that needs no work.
_NORMALIZED_NAME_PATTERN = r"\A\p{Lu}\p{Ll}*+(?:[ '-]\p{Lu}\p{Ll}*+)*+\z"
# Words with one space between them: a name that only needs its case set.
_PLAIN_WORDS_PATTERN = r"\A\p{L}++(?: \p{L}++)*+\z"


def normalize_whitespace(text: Column) -> Column:
    """Trim Unicode white space and collapse each run of it to one space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``n'dala-EST 12b`` becomes ``N'Dala-Est 12B``.

    ``initcap`` only starts a word after a space, so each run is lent one for the call.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def place_name(text: Column) -> Column:
    """The standard spelling of a place: squeezed and in title case, with its accents.

    Nearly all names take one of two shortcuts, at a fraction of the cost of the general rule.
    """
    return (
        when(text.rlike(_NORMALIZED_NAME_PATTERN), text)
        .when(text.rlike(_PLAIN_WORDS_PATTERN), initcap(text))
        .otherwise(title_case(normalize_whitespace(text)))
    )


def strip_accents(text: Column) -> Column:
    """Remove the accents of French lower-case letters."""
    return translate(text, ACCENTED, UNACCENTED)


def slugify(text: Column) -> Column:
    """Lower-case, unaccented runs of letters and digits, joined by underscores."""
    joined = regexp_replace(strip_accents(lower(text)), r"[^\p{L}\p{N}]+", "_")
    return btrim(joined, lit("_"))


def build_identifier(*parts: Column | str) -> Column:
    """A lower-case identifier from non-null parts, with underscores between and for spaces."""
    return lower(replace(concat_ws("_", *parts), lit(" "), lit("_")))
