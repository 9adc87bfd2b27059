"""Helpers for building small binary .xls workbooks from BIFF records."""

import struct

from vitalstar.sources import xls

END_OF_CHAIN = -2


def build_biff_record(record_type, payload=b""):
    return struct.pack("<HH", record_type, len(payload)) + payload


def build_substream(*records):
    return (
        build_biff_record(0x809, b"\x00\x06" + bytes(14))
        + b"".join(records)
        + build_biff_record(0x0A)
    )


def cell(record_type, row, column, payload):
    return build_biff_record(record_type, struct.pack("<HHH", row, column, 0) + payload)


def encode_latin1_string(text):
    return struct.pack("<HB", len(text), 0) + text.encode("latin-1")


def label(row, column, text):
    return cell(0x204, row, column, encode_latin1_string(text))


def build_workbook_stream(*cells, workbook_records=()):
    """Build a workbook stream with a chart as its first tab and the data sheet stored second."""
    other_sheet = build_substream(label(0, 0, "other sheet"))

    def build_globals(start):
        sheets = [(start, 2), (start + len(other_sheet), 0), (start, 0)]
        sheet_records = [
            build_biff_record(0x85, struct.pack("<IxBBx", offset, sheet_type, 1) + b"S")
            for offset, sheet_type in sheets
        ]
        return build_substream(*sheet_records, *workbook_records)

    return build_globals(len(build_globals(0))) + other_sheet + build_substream(*cells)


def build_compound_file(stream):
    """Build a compound file with data sectors in reverse order. Small streams use the mini stream."""

    def pack_directory_entry(name, start_sector, size):
        encoded = f"{name}\0".encode("utf-16-le")
        return struct.pack("<64sH50xiI4x", encoded, len(encoded), start_sector, size)

    def pack_fat_sector(entries):
        return struct.pack(f"<{len(entries)}i", *entries).ljust(512, b"\xff")

    sectors = [
        stream[offset : offset + 512].ljust(512, b"\0")
        for offset in range(0, len(stream), 512)
    ]
    first_sector = 2 + len(sectors)
    use_mini_stream = len(stream) < 4096
    fat = pack_fat_sector(
        [-3, END_OF_CHAIN, END_OF_CHAIN, END_OF_CHAIN, *range(3, first_sector)]
    )
    mini_fat = pack_fat_sector(
        [*range(1, -(-len(stream) // 64)), END_OF_CHAIN] if use_mini_stream else []
    )
    directory = pack_directory_entry(
        "Root Entry",
        first_sector if use_mini_stream else END_OF_CHAIN,
        512 * len(sectors),
    )
    directory += pack_directory_entry(
        "Workbook", 0 if use_mini_stream else first_sector, len(stream)
    )
    header = xls.SIGNATURE + struct.pack(
        "<22xHH10x9i", 9, 6, 1, 1, 0, 4096, 2, 1, -2, 0, 0
    )
    metadata = header.ljust(512, b"\xff") + fat + directory.ljust(512, b"\0") + mini_fat
    return metadata + b"".join(reversed(sectors))
