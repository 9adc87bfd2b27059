"""Normalize spreadsheet headers into column names. Operates on metadata only, not on rows."""

import re
from collections.abc import Iterable

from vitalstar.schema import MATERNAL_HEADER

# Accented characters and their ASCII replacements.
ACCENTED = "éèêëàâäîïôöùûüç"
UNACCENTED = "eeeeaaaiioouuuc"

# Name patterns used to classify columns as counters or causes of death.
COUNTER_KEYWORDS = ("deces", "nombre")
CAUSE_PREFIX = "deces_mat_"
CAUSE_TOTAL = "deces_mat_total"

_STRIP_ACCENTS_TABLE = str.maketrans(ACCENTED, UNACCENTED)
_WORD_PATTERN = re.compile(r"[^\W_]+")


def column_name(header: str) -> str:
    """Convert a header to snake_case, abbreviating ``MATERNAL_HEADER`` to ``CAUSE_PREFIX``."""
    text = " ".join(header.lower().split()).replace(
        MATERNAL_HEADER.lower(), CAUSE_PREFIX
    )
    return "_".join(_WORD_PATTERN.findall(text.translate(_STRIP_ACCENTS_TABLE)))


def column_names(headers: Iterable[str]) -> list[str]:
    """Convert headers to unique column names. Duplicates get the lowest unused numeric suffix."""
    last_suffix: dict[str, int] = {}
    for name in map(column_name, headers):
        candidate = name
        while candidate in last_suffix:
            last_suffix[name] += 1
            candidate = f"{name}_{last_suffix[name]}"
        last_suffix[candidate] = 0
    return list(last_suffix)
