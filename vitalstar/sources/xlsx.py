"""Parser for the first sheet of an .xlsx workbook (Office Open XML, ECMA-376)."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Characters that are invalid in XML are escaped as _xHHHH_. Surrogate code units stay escaped.
_ESCAPE = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 1 << 18


def cells(content: bytes) -> Iterator[tuple[int, int, str, bool]]:
    """Yield the row number, column number, text and numeric flag of each non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, strings_path = _locate_first_sheet(archive)
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_children(archive, strings_path, "{*}sst")
            ]
            if strings_path
            else []
        )
        column_numbers: dict[str, int] = {}
        row_no = 0
        for row in _iter_children(archive, sheet_path, "*/{*}sheetData"):
            namespace = row.tag.removesuffix("row")
            value_tag, inline_tag = f"{namespace}v", f"{namespace}is"
            row_no, column_no = int(row.get("r", row_no + 1)), 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = _column_number(letters)
                column_no = column_numbers[letters] or column_no + 1
                cell_type, text = cell.get("t", "n"), cell.findtext(value_tag)
                if cell_type == "inlineStr":
                    text = "".join(map(_extract_text, cell.findall(inline_tag)))
                elif text and cell_type == "s":
                    text = shared_strings[int(text)]
                elif text and cell_type == "b":
                    text = "TRUE" if text == "1" else "FALSE"
                if text and cell_type != "e":
                    yield row_no, column_no, text, cell_type == "n"


def _locate_first_sheet(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet in tab order and the shared strings, if any."""
    workbook_path = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    for sheet in ElementTree.fromstring(archive.read(workbook_path)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        rel_type, member = relationships[rel_id]
        if rel_type == "worksheet":
            return member, dict(relationships.values()).get("sharedStrings")
    raise ValueError("the workbook has no worksheet")


def _read_relationships(
    archive: zipfile.ZipFile, member: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of an archive member to its type and target path."""
    folder, name = posixpath.split(member)
    root = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in root
    }


def _iter_children(
    archive: zipfile.ZipFile, member: str, parent_path: str
) -> Iterator[Element]:
    """Incrementally parse and yield an element's children, then discard them to limit memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(member) as source:
        while chunk := source.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.iterfind(parent_path):
        yield from parent


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


def _extract_text(item: Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext(child.tag[:-1] + "t", "")
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
