"""Workbook ingestion into the bronze layer, and inspection of workbook headers and types."""

from vitalstar.plans.extraction.inspection import (
    normalize_headers,
    validate_workbook_schema,
    workbook_schema_info,
    workbook_type_check,
)
from vitalstar.plans.extraction.sheets import (
    any_sheet_cleaning_report,
    clean_workbook_sheets,
)

__all__ = [
    "any_sheet_cleaning_report",
    "clean_workbook_sheets",
    "normalize_headers",
    "validate_workbook_schema",
    "workbook_schema_info",
    "workbook_type_check",
]
