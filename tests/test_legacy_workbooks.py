"""Tests for the binary .xls reader, using valid and invalid files built from BIFF records."""

import struct
from random import Random

import pytest
from tests.support.xls import (
    build_workbook_stream,
    cell,
    build_compound_file,
    label,
    encode_latin1_string,
    build_biff_record,
    build_substream,
)
from vitalstar.sources import xls


def texts(*cells, **options):
    return [
        text
        for _, _, text, _ in xls.cells(
            build_compound_file(build_workbook_stream(*cells, **options))
        )
    ]


def test_reads_all_number_encodings():
    rk_float_bits = struct.unpack("<4xi", struct.pack("<d", 1.5))[0]
    rk_values = [(-7 << 2) | 2, (1234 << 2) | 3, rk_float_bits, rk_float_bits | 1]
    mulrk_payload = struct.pack("<iHiH", rk_values[0], 0, rk_values[1], 4)
    cells = [
        cell(0x27E, 0, i, struct.pack("<i", bits)) for i, bits in enumerate(rk_values)
    ]
    cells += [
        cell(0x203, 1, 0, struct.pack("<d", 0.1)),
        cell(0xBD, 1, 3, mulrk_payload),
    ]
    parsed_cells = list(xls.cells(build_compound_file(build_workbook_stream(*cells))))
    assert texts(*cells) == ["-7", "12.34", "1.5", "0.015", "0.1", "-7", "12.34"]
    assert parsed_cells[-1] == (2, 5, "12.34", True)


def test_reads_cached_formula_results_and_skips_error_cells():
    def build_formula_cell(column, result):
        return cell(0x06, 0, column, result + bytes(8))

    assert texts(
        build_formula_cell(0, struct.pack("<d", 3.0)),
        build_formula_cell(1, b"\0\0\0\0\0\0\xff\xff")
        + build_biff_record(0x207, encode_latin1_string("néant")),
        build_formula_cell(2, b"\1\0\1\0\0\0\xff\xff"),
        build_formula_cell(3, b"\2\0\7\0\0\0\xff\xff"),
        cell(0x205, 0, 4, b"\0\0"),
        cell(0x205, 0, 5, b"\x2a\1"),
        build_substream(cell(0x203, 9, 9, struct.pack("<d", 99.0))),
        label(1, 0, "after the chart"),
    ) == ["3", "néant", "1", "0", "after the chart"]


def test_shared_strings_span_continue_records_and_switch_encoding():
    rich_text_prefix = struct.pack("<HBHI", 5, 0b1100, 1, 2) + b"ab"
    sst_records = [
        build_biff_record(
            0xFC,
            struct.pack("<II", 3, 3)
            + encode_latin1_string("x" * 5000)
            + rich_text_prefix,
        ),
        build_biff_record(0x3C, b"\1" + "œde".encode("utf-16-le") + bytes(3)),
        build_biff_record(0x3C, bytes(3)),
        build_biff_record(0x3C, encode_latin1_string("fin")),
    ]
    cells = [cell(0xFD, 0, index, struct.pack("<I", index)) for index in range(3)]
    assert texts(*cells, workbook_records=sst_records) == ["x" * 5000, "abœde", "fin"]


def test_rejects_encrypted_and_pre_biff8_workbooks():
    with pytest.raises(ValueError, match="encrypted"):
        texts(workbook_records=[build_biff_record(0x2F, bytes(6))])
    with pytest.raises(ValueError, match="older"):
        list(
            xls.cells(
                build_compound_file(build_biff_record(0x809, b"\x00\x05" + bytes(6)))
            )
        )


def test_formats_numbers_without_exponent_or_redundant_decimal_point():
    expected = {
        4e10: "40000000000",
        1e22: "1" + "0" * 22,
        2.5e-7: "0.00000025",
        -0.0: "0",
    }
    cells = [
        cell(0x203, 0, i, struct.pack("<d", value)) for i, value in enumerate(expected)
    ]
    assert texts(*cells) == list(expected.values())
