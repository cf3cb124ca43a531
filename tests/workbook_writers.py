"""Minimal `.xls` and `.xlsx` writers for round-trip tests of the readers.

A workbook maps sheet names to sheets. Each sheet maps row numbers to lists of cell values.
"""

import io
import struct
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

Workbook = dict[str, dict[int, list]]

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

END = 0xFFFFFFFE
FREE = 0xFFFFFFFF
FAT_MARK = 0xFFFFFFFD
INDEX_MARK = 0xFFFFFFFC
MAX_RECORD_SIZE = 8224

ERROR = object()


@dataclass
class Formula:
    result: object


def write_xlsx(workbook: Workbook) -> bytes:
    shared_strings: list[str] = []
    sheets = {
        name: "".join(
            f'<row r="{row_no}">{"".join(_build_xml_cell(row_no, *cell, shared_strings) for cell in enumerate(cells))}</row>'
            for row_no, cells in sorted(rows.items())
        )
        for name, rows in workbook.items()
    }
    return build_xlsx_workbook(
        sheets, "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    )


def build_xlsx_workbook(sheets: dict[str, str], shared_strings_xml: str = "") -> bytes:
    """Build an `.xlsx` file from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{number}"/>'
        for name, number in part_numbers.items()
    )
    relationships = [
        (f"id{number}", "worksheet", f"/xl/sheets/{number}.xml")
        for number in part_numbers.values()
    ]
    parts = {
        "_rels/.rels": _build_xml_relationships(
            [("book", "officeDocument", "xl/book.xml")]
        ),
        "xl/book.xml": f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/book.xml.rels": _build_xml_relationships(
            [*relationships, ("texts", "sharedStrings", "texts.xml")]
        ),
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEETML_NS}">{shared_strings_xml}</sst>',
    }
    for name, rows_xml in sheets.items():
        parts[f"xl/sheets/{part_numbers[name]}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def _build_xml_relationships(relationships: list[tuple[str, str, str]]) -> str:
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _build_xml_cell(
    row_no: int, column: int, value: object, shared_strings: list[str]
) -> str:
    address = f"{chr(64 + column // 26) if column >= 26 else ''}{chr(65 + column % 26)}{row_no}"
    formula = "<f>A1</f>" if isinstance(value, Formula) else ""
    value = value.result if formula else value
    if value is None:
        return f'<c r="{address}" s="1"/>' if column % 2 else ""
    if value is ERROR:
        cell_type, raw_value = "e", "#N/A"
    elif isinstance(value, bool):
        cell_type, raw_value = "b", int(value)
    elif not isinstance(value, str):
        cell_type, raw_value = "n", f"{value:.17G}"
    elif formula:
        cell_type, raw_value = "str", escape(value)
    else:
        cell_type, raw_value = "s", len(shared_strings)
        shared_strings.append(value)
    return f'<c r="{address}" t="{cell_type}">{formula}<v>{raw_value}</v></c>'


def write_xls(workbook: Workbook) -> bytes:
    shared_strings: list[str] = []
    sheets = {
        name: b"".join(
            _build_biff_cell(row_no - 1, *cell, shared_strings)
            for row_no, cells in rows.items()
            for cell in enumerate(cells)
        )
        for name, rows in workbook.items()
    }
    return build_xls_workbook(sheets, _build_shared_string_table(shared_strings))


def build_biff_record(record_type: int, data: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def build_biff_substream(substream_type: int, records: bytes) -> bytes:
    return (
        build_biff_record(0x809, struct.pack("<HH12x", 0x600, substream_type))
        + records
        + build_biff_record(0x0A)
    )


def build_xls_workbook(sheets: dict[str, bytes], global_records: bytes = b"") -> bytes:
    """Build an `.xls` file from each sheet's BIFF records."""

    def build_globals_substream(offsets: list[int]) -> bytes:
        boundsheet_records = (
            build_biff_record(
                0x85,
                struct.pack("<I2xBB", offset, len(name), 1) + name.encode("utf-16-le"),
            )
            for name, offset in zip(sheets, offsets)
        )
        return build_biff_substream(0x05, b"".join(boundsheet_records) + global_records)

    sheet_substreams = [
        build_biff_substream(0x10, records) for records in sheets.values()
    ]
    globals_size = len(build_globals_substream([0] * len(sheets)))
    offsets = [
        globals_size + sum(map(len, sheet_substreams[:index]))
        for index in range(len(sheet_substreams))
    ]
    return _build_compound_file(
        build_globals_substream(offsets) + b"".join(sheet_substreams)
    )


def _build_biff_cell(
    row: int, column: int, value: object, shared_strings: list[str]
) -> bytes:
    cell_header = struct.pack("<HHH", row, column, 0)
    if isinstance(value, Formula):
        return _build_biff_formula(cell_header, value.result)
    if value is None:
        return build_biff_record(0x201, cell_header) if column % 2 else b""
    if value is ERROR or isinstance(value, bool):
        return build_biff_record(
            0x205, cell_header + (b"\x2a\x01" if value is ERROR else bytes([value, 0]))
        )
    if isinstance(value, str):
        shared_strings.append(value)
        return build_biff_record(
            0xFD, cell_header + struct.pack("<I", len(shared_strings) - 1)
        )
    if isinstance(value, int) and abs(value) < 2**29:
        return build_biff_record(0x27E, cell_header + struct.pack("<i", value << 2 | 2))
    return build_biff_record(0x203, cell_header + struct.pack("<d", value))


def _build_biff_formula(cell_header: bytes, result: object) -> bytes:
    string_record = b""
    if isinstance(result, str):
        cached_value = bytes(6) + b"\xff\xff"
        string_record = build_biff_record(
            0x207, struct.pack("<HB", len(result), 1) + result.encode("utf-16-le")
        )
    elif result is ERROR or isinstance(result, bool):
        cached_value = (
            bytes([2, 0, 0x2A] if result is ERROR else [1, 0, result])
            + bytes(3)
            + b"\xff\xff"
        )
    else:
        cached_value = struct.pack("<d", result)
    return (
        build_biff_record(0x06, cell_header + cached_value + bytes(8)) + string_record
    )


def _build_shared_string_table(strings: list[str]) -> bytes:
    payloads = [bytearray(struct.pack("<II", len(strings), len(strings)))]
    for text in strings:
        is_utf16 = any(ord(character) > 255 for character in text)
        char_size, data = (
            (2, text.encode("utf-16-le")) if is_utf16 else (1, text.encode("latin-1"))
        )
        if len(payloads[-1]) + 3 + char_size > MAX_RECORD_SIZE:
            payloads.append(bytearray())
        payloads[-1] += struct.pack("<HB", len(data) // char_size, is_utf16)
        while data:
            available_bytes = (
                (MAX_RECORD_SIZE - len(payloads[-1])) // char_size * char_size
            )
            payloads[-1] += data[:available_bytes]
            if data := data[available_bytes:]:
                payloads.append(bytearray([is_utf16]))
    return b"".join(
        build_biff_record(0x3C if index else 0xFC, bytes(payload))
        for index, payload in enumerate(payloads)
    )


def _build_compound_file(stream: bytes) -> bytes:
    """Build an OLE2 compound file with sectors in this order: stream (reversed), mini FAT, directory, FAT, DIFAT."""

    def pack_sector_ids(sector_ids: list[int], count: int) -> bytes:
        return struct.pack(
            f"<{count}I", *sector_ids, *[FREE] * (count - len(sector_ids))
        )

    def build_dir_entry(
        name: str, entry_type: int, child_id: int, start_sector: int, size: int
    ) -> bytes:
        entry_prefix = struct.pack(
            "<64sHBB", name.encode("utf-16-le"), 2 * len(name) + 2, entry_type, 1
        )
        return entry_prefix + struct.pack(
            "<III36xIQ", FREE, FREE, child_id, start_sector, size
        )

    data_sectors = [
        stream[offset : offset + 512].ljust(512, b"\0")
        for offset in range(0, len(stream), 512)
    ][::-1]
    last_data_sector = len(data_sectors) - 1
    mini_sector_count = -(-len(stream) // 64)
    if len(stream) < 4096:
        mini_fat, root_extent, start_sector = (
            [*range(1, mini_sector_count), END],
            (last_data_sector, 64 * mini_sector_count),
            0,
        )
    else:
        mini_fat, root_extent, start_sector = [], (END, 0), last_data_sector
    directory = build_dir_entry("Root Entry", 5, 1, *root_extent) + build_dir_entry(
        "Workbook", 2, FREE, start_sector, len(stream)
    )

    fat_sectors = list(
        range(
            last_data_sector + 3, last_data_sector + 4 + (len(data_sectors) + 3) // 127
        )
    )
    difat_overflow = fat_sectors[109:]
    fat = [
        END,
        *range(last_data_sector),
        END,
        END,
        *[FAT_MARK] * len(fat_sectors),
        *[INDEX_MARK] * bool(difat_overflow),
    ]
    difat_sector = fat_sectors[-1] + 1 if difat_overflow else END
    header = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + struct.pack(
        "<16x5H10x", 0x3E, 3, 0xFFFE, 9, 6
    )
    header += struct.pack(
        "<8I",
        len(fat_sectors),
        last_data_sector + 2,
        0,
        4096,
        last_data_sector + 1,
        1,
        difat_sector,
        bool(difat_overflow),
    )
    return b"".join(
        [
            header + pack_sector_ids(fat_sectors[:109], 109),
            *data_sectors,
            pack_sector_ids(mini_fat, 128),
            directory.ljust(512, b"\0"),
            pack_sector_ids(fat, 128 * len(fat_sectors)),
            (
                pack_sector_ids(difat_overflow, 127) + pack_sector_ids([END], 1)
                if difat_overflow
                else b""
            ),
        ]
    )
