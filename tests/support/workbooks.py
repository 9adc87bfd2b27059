"""Helpers for building small .xlsx workbooks."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from xml.sax.saxutils import escape

from tests.support.tables import Record, delivery, read_input_rows
from vitalstar.schema import SOURCE_SCHEMA, STANDARD_HEADERS, STAR_TABLES

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def _build_relationships_xml(**targets: tuple[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'


def _build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def build_xlsx(rows_xml: str, shared_strings: Iterable[str] = ()) -> bytes:
    """Build a workbook from raw row XML. Its first tab is the second sheet in the archive."""
    sheets_xml = '<sheet name="Rapport" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    members = {
        "_rels/.rels": _build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            _build_row_xml(1, ["Notes"]) + _build_row_xml(2, ["not the report"])
        ),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_row_xml(row_no: int, values: Sequence[Any]) -> str:
    cells = [
        (
            f'<c r="{_column_letters(index)}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{_column_letters(index)}{row_no}"><v>{value}</v></c>'
        )
        for index, value in enumerate(values)
        if value is not None
    ]
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def workbook(*rows: Sequence[Any]) -> bytes:
    """Build a workbook from rows of strings (text cells), numbers (numeric cells) and None."""
    return build_xlsx(
        "".join(_build_row_xml(row_no, row) for row_no, row in enumerate(rows, start=1))
    )


def build_report_workbook(reports: Iterable[Mapping[str, Any]]) -> bytes:
    """Build a workbook with the standard headers and one row per raw report."""
    rows = [[report[name] for name in SOURCE_SCHEMA] for report in reports]
    return workbook(list(STANDARD_HEADERS.values()), *rows)


def load_tables_with_workbooks(folder: str) -> dict[str, list[Record]]:
    """Load the star schema and raw reports, and batch the reports into workbooks in ingestion order."""
    tables = {
        name: read_input_rows(folder, name) for name in ("raw_reports", *STAR_TABLES)
    }
    # Workbooks do not distinguish empty cells from missing ones.
    reports = [
        {k: None if v == "" else v for k, v in row.items()}
        for row in tables["raw_reports"]
    ]
    reports.sort(key=lambda row: (row["ingestion_timestamp"], row["report_id"]))
    workbooks = [
        delivery(start, build_report_workbook(reports[start : start + 300]))
        for start in range(0, len(reports), 300)
    ]
    return tables | {"raw_reports": reports, "report_workbooks": workbooks}
