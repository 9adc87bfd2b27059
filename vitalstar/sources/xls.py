"""Parser for the first sheet of a legacy .xls workbook.

Supports the Excel 97-2003 format: BIFF8 records ([MS-XLS]) in a compound file ([MS-CFB]).
"""

import io
import struct
from collections.abc import Iterator, Sequence
from decimal import Decimal

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

_BOF = 0x809
_EOF = 0x0A
_CONTINUE = 0x3C
_FILEPASS = 0x2F
_BOUNDSHEET = 0x85
_SST = 0xFC
_LABELSST = 0xFD
_LABEL = 0x204
_NUMBER = 0x203
_RK = 0x27E
_MULRK = 0xBD
_RSTRING = 0xD6
_BOOLERR = 0x205
_FORMULA = 0x06
_STRING = 0x207
_BIFF8 = b"\x00\x06"
_FREE_SECTOR = -1


def cells(content: bytes) -> Iterator[tuple[int, int, str, bool]]:
    """Yield the row number, column number, text and numeric flag of each non-empty cell.

    Numbers are stored in binary, so they are formatted as their shortest decimal representation,
    without an exponent. Booleans are returned as the numbers 1 and 0.
    """
    stream = _read_workbook_stream(content)
    if stream[4:6] != _BIFF8:
        raise ValueError("workbooks older than Excel 97 are not supported")
    shared_strings: list[str] = []
    sheet_offsets = []
    for record_type, fragments in _iter_records(stream, 0):
        if record_type == _FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == _BOUNDSHEET and fragments[0][5] == 0:
            sheet_offsets.append(struct.unpack_from("<I", fragments[0])[0])
        elif record_type == _SST:
            reader = _TextReader(fragments, skip=4)
            shared_strings = [reader.string() for _ in range(reader.integer(4))]
    for row, column, value in _iter_cell_values(
        stream, sheet_offsets[0], shared_strings
    ):
        if isinstance(value, float):
            yield row + 1, column + 1, f"{Decimal(repr(value + 0.0)):f}".removesuffix(
                ".0"
            ), True
        elif value:
            yield row + 1, column + 1, value, False


def _iter_cell_values(
    stream: bytes, offset: int, shared_strings: list[str]
) -> Iterator[tuple[int, int, str | float]]:
    formula_cell = (0, 0)
    for record_type, fragments in _iter_records(stream, offset):
        body = fragments[0]
        row, column = struct.unpack_from("<HH", body.ljust(4))
        if record_type == _LABELSST:
            yield row, column, shared_strings[struct.unpack_from("<I", body, 6)[0]]
        elif record_type in (_RK, _MULRK):
            for index, start in enumerate(range(6, len(body) - 3, 6)):
                yield row, column + index, _decode_rk_number(
                    struct.unpack_from("<i", body, start)[0]
                )
        elif record_type == _NUMBER or (
            record_type == _FORMULA and body[12:14] != b"\xff\xff"
        ):
            yield row, column, struct.unpack_from("<d", body, 6)[0]
        elif record_type in (_LABEL, _RSTRING):
            yield row, column, _TextReader(fragments, skip=6).string()
        elif record_type == _BOOLERR and not body[7]:
            yield row, column, float(body[6] != 0)
        elif record_type == _FORMULA and body[6] == 1:
            yield row, column, float(body[8] != 0)
        elif record_type == _FORMULA:
            formula_cell = (row, column)
        elif record_type == _STRING:
            yield *formula_cell, _TextReader(fragments).string()


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or a double's top 30 bits, optionally divided by 100."""
    double_value = struct.unpack("<d", struct.pack("<4xi", bits & ~3))[0]
    value = float(bits >> 2) if bits & 2 else double_value
    return value / 100 if bits & 1 else value


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield one substream's records with their CONTINUE fragments, skipping embedded charts."""
    depth, record_type, fragments = 0, 0, []
    while True:
        next_type, size = struct.unpack_from("<HH", stream, offset)
        offset += 4 + size
        if next_type != _CONTINUE:
            if depth == 1:
                yield record_type, fragments
            depth += (next_type == _BOF) - (next_type == _EOF)
            if depth <= 0:
                return
            record_type, fragments = next_type, []
        fragments.append(stream[offset - size : offset])


class _TextReader:
    """Reader for strings spanning CONTINUE records, where each may switch the character width."""

    def __init__(self, fragments: list[bytes], skip: int = 0) -> None:
        self._pieces = map(io.BytesIO, fragments)
        self._advance()
        self._take(skip)

    def _advance(self) -> None:
        self._piece = next(self._pieces, None)
        if self._piece is None:
            raise ValueError("a string is cut short")

    def _take(self, size: int) -> bytes:
        data = self._piece.read(size)
        while len(data) < size:
            self._advance()
            data += self._piece.read(size - len(data))
        return data

    def integer(self, size: int) -> int:
        return int.from_bytes(self._take(size), "little")

    def string(self) -> str:
        length, flags = self.integer(2), self.integer(1)
        formatting_size = 4 * self.integer(2) if flags & 8 else 0
        phonetic_size = self.integer(4) if flags & 4 else 0
        utf16_bytes = b""
        while True:
            remaining = 2 * length - len(utf16_bytes)
            if flags & 1:
                utf16_bytes += self._piece.read(remaining)
            else:
                utf16_bytes += (
                    self._piece.read(remaining // 2)
                    .decode("latin-1")
                    .encode("utf-16-le")
                )
            if len(utf16_bytes) == 2 * length:
                self._take(formatting_size + phonetic_size)
                return utf16_bytes.decode("utf-16-le", "replace")
            flags = self.integer(1)


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the ``Workbook`` stream from the sectors of the compound file."""
    sector_size = 1 << content[30]
    sectors = memoryview(content)[sector_size:]
    directory_start, _, mini_cutoff, mini_fat_start, _, next_difat, difat_count = (
        struct.unpack_from("<7i", content, 48)
    )

    def read_sector(number: int) -> Sequence[int]:
        return struct.unpack_from(
            f"<{sector_size // 4}i", sectors, number * sector_size
        )

    fat_sectors = list(struct.unpack_from("<109i", content, 76))
    for _ in range(min(difat_count, len(sectors) // sector_size)):
        *difat_entries, next_difat = read_sector(next_difat)
        fat_sectors += difat_entries
    fat = [
        link for number in fat_sectors if number >= 0 for link in read_sector(number)
    ]
    if any(link != _FREE_SECTOR for link in fat[-(-len(sectors) // sector_size) :]):
        raise ValueError("the compound file is cut short")
    directory = _read_sector_chain(sectors, sector_size, fat, directory_start)
    entries = list(struct.iter_unpack("<64sH50xiI4x", directory))
    workbook_entries = [
        e for e in entries if e[0][: e[1]].decode("utf-16-le").lower() == "workbook\0"
    ]
    if not workbook_entries:
        raise ValueError("the compound file holds no Excel 97 workbook")
    start, size = workbook_entries[0][2:]
    if size >= mini_cutoff:
        stream = _read_sector_chain(sectors, sector_size, fat, start)
    else:
        mini_sectors = memoryview(
            _read_sector_chain(sectors, sector_size, fat, entries[0][2])
        )
        mini_fat = struct.iter_unpack(
            "<i", _read_sector_chain(sectors, sector_size, fat, mini_fat_start)
        )
        stream = _read_sector_chain(
            mini_sectors, 1 << content[32], [link for (link,) in mini_fat], start
        )
    if len(stream) < size:
        raise ValueError("the workbook is cut short")
    return stream[:size]


def _read_sector_chain(
    sectors: memoryview, size: int, table: Sequence[int], number: int
) -> bytes:
    chunks = []
    while number >= 0:
        if len(chunks) > len(table) or number * size >= len(sectors):
            raise ValueError("the compound file is damaged or cut short")
        chunks.append(sectors[number * size : (number + 1) * size])
        number = table[number]
    return b"".join(chunks)
