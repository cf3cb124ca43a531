"""Parse cell values from legacy `.xls` workbooks: BIFF8 records (MS-XLS) in a compound file (MS-CFB).

Only stored values are read. Styles, number formats and formula text are skipped.
"""

import struct
from collections.abc import Iterator

import numpy as np

MAGIC = b"\xd0\xcf\x11\xe0"

# Markers in a compound file's sector allocation table.
END_OF_CHAIN = 0xFFFFFFFE
FREE_SECTOR = 0xFFFFFFFF

# BIFF8 record types.
FORMULA = 0x0006
EOF = 0x000A
FILEPASS = 0x002F
CONTINUE = 0x003C
BOUNDSHEET = 0x0085
MULRK = 0x00BD
RSTRING = 0x00D6
SST = 0x00FC
LABELSST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
BOOLERR = 0x0205
STRING = 0x0207
RK = 0x027E
BOF = 0x0809


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[tuple]]]:
    """Yield each sheet's name and its `(row, column, value)` cells, with zero-based indices."""
    stream = _read_workbook_stream(content)
    sheets, shared_strings = [], []
    for record_type, parts in _iter_records(stream, 0):
        if record_type == FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == BOF and parts[0][:2] != b"\x00\x06":
            raise ValueError("the workbook is older than BIFF8")
        if record_type == BOUNDSHEET:
            reader = _RecordReader(parts)
            offset = reader.integer(4)
            reader.skip(2)
            sheets.append((reader.text(length_bytes=1), offset))
        elif record_type == SST:
            reader = _RecordReader(parts, at=4)
            shared_strings = [reader.text() for _ in range(reader.integer(4))]
    for name, offset in sheets:
        yield name, _cells(stream, offset, shared_strings)


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the Workbook stream from the sectors of the compound file."""
    header = struct.unpack_from("<30xHH10xII4xII4xII", content)
    (
        sector_shift,
        mini_sector_shift,
        fat_count,
        directory_start,
        mini_cutoff,
        mini_fat_start,
        difat_sector,
        difat_count,
    ) = header
    sector_size = 1 << sector_shift
    sectors = _split_chunks(content[sector_size:], sector_size)

    fat_sectors = list(struct.unpack_from("<109I", content, 76))
    for _ in range(min(difat_count, len(sectors))):
        *difat_entries, difat_sector = _parse_allocation_table(sectors[difat_sector])
        fat_sectors += difat_entries
    if max(fat_sectors[:fat_count]) >= len(sectors):
        raise ValueError("the file is cut off")
    fat = _parse_allocation_table(
        b"".join(sectors[sector_id] for sector_id in fat_sectors[:fat_count])
    )
    if any(entry != FREE_SECTOR for entry in fat[len(sectors) :]):
        raise ValueError("the file is cut off")

    entries = list(
        struct.iter_unpack(
            "<64sH50xII4x", _read_sector_chain(sectors, fat, directory_start)
        )
    )
    for name, name_length, start, length in entries:
        if name[: name_length - 2].decode("utf-16-le", "replace").lower() != "workbook":
            continue
        if length < mini_cutoff:
            mini_sectors = _split_chunks(
                _read_sector_chain(sectors, fat, entries[0][2]), 1 << mini_sector_shift
            )
            stream = _read_sector_chain(
                mini_sectors,
                _parse_allocation_table(
                    _read_sector_chain(sectors, fat, mini_fat_start)
                ),
                start,
            )
        else:
            stream = _read_sector_chain(sectors, fat, start)
        if len(stream) < length:
            raise ValueError("the file is cut off")
        return stream[:length]
    raise ValueError("the compound file holds no workbook")


def _split_chunks(data: bytes, size: int) -> list[bytes]:
    return [
        data[offset : offset + size] for offset in range(0, len(data) - size + 1, size)
    ]


def _parse_allocation_table(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def _read_sector_chain(
    sectors: list[bytes], allocation_table: list[int], sector_id: int
) -> bytes:
    chunks = []
    while sector_id != END_OF_CHAIN:
        if len(chunks) == len(sectors):
            raise ValueError("a chain of sectors never ends")
        chunks.append(sectors[sector_id])
        sector_id = allocation_table[sector_id]
    return b"".join(chunks)


def _iter_records(stream: bytes, at: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the records of the substream at offset `at`, each with its CONTINUE payloads.

    Nested substreams, such as embedded charts, are skipped.
    """
    if struct.unpack_from("<H", stream, at) != (BOF,):
        raise ValueError("a substream lacks its opening record")
    depth, pending = 0, None
    while True:
        record_type, length = struct.unpack_from("<HH", stream, at)
        data = stream[at + 4 : at + 4 + length]
        at += 4 + length
        if record_type == CONTINUE:
            if pending:
                pending[1].append(data)
            continue
        if pending:
            yield pending
        depth += (record_type == BOF) - (record_type == EOF)
        if depth == 0:
            return
        pending = (record_type, [data]) if depth == 1 else None


def _cells(stream: bytes, offset: int, shared_strings: list[str]) -> Iterator[tuple]:
    formula_position = None
    for record_type, parts in _iter_records(stream, offset):
        data = parts[0]
        if record_type == RK:
            row, column, packed = struct.unpack_from("<HH2xi", data)
            yield row, column, _decode_rk_number(packed)
        elif record_type == MULRK:
            row, first_column = struct.unpack_from("<HH", data)
            for column, (packed,) in enumerate(
                struct.iter_unpack("<2xi", data[4:-2]), first_column
            ):
                yield row, column, _decode_rk_number(packed)
        elif record_type == NUMBER:
            yield struct.unpack_from("<HH2xd", data)
        elif record_type == LABELSST:
            row, column, index = struct.unpack_from("<HH2xI", data)
            yield row, column, shared_strings[index]
        elif record_type in (LABEL, RSTRING):
            yield *struct.unpack_from("<HH", data), _RecordReader(parts, at=6).text()
        elif record_type == BOOLERR:
            row, column, value, is_error = struct.unpack_from("<HH2x??", data)
            yield row, column, None if is_error else value
        elif record_type == FORMULA:
            formula_position = struct.unpack_from("<HH", data)
            yield *formula_position, _decode_formula_result(data[6:14])
        elif record_type == STRING and formula_position:
            yield *formula_position, _RecordReader(parts).text()


def _decode_rk_number(packed: int) -> int | float:
    """Decode an RK number: a 30-bit integer or truncated double, optionally divided by 100."""
    number = (
        packed >> 2
        if packed & 2
        else struct.unpack("<d", struct.pack("<4xi", packed & ~3))[0]
    )
    return number / 100 if packed & 1 else number


def _decode_formula_result(data: bytes) -> float | bool | None:
    """Decode a formula's cached number or boolean. A string result follows in a separate STRING record."""
    if data[6:] != b"\xff\xff":
        return struct.unpack("<d", data)[0]
    return bool(data[2]) if data[0] == 1 else None


class _RecordReader:
    """Reads fields from a record that may span CONTINUE records."""

    def __init__(self, parts: list[bytes], at: int = 0):
        self.parts, self.part, self.at = parts, 0, at

    def take(self, max_bytes: int) -> bytes:
        """Read up to `max_bytes` bytes from a single part."""
        while self.at >= len(self.parts[self.part]):
            self.part, self.at = self.part + 1, 0
        data = self.parts[self.part][self.at : self.at + max_bytes]
        self.at += len(data)
        return data

    def integer(self, num_bytes: int) -> int:
        data = self.take(num_bytes)
        while len(data) < num_bytes:
            data += self.take(num_bytes - len(data))
        return int.from_bytes(data, "little")

    def skip(self, num_bytes: int) -> None:
        while num_bytes:
            num_bytes -= len(self.take(num_bytes))

    def text(self, length_bytes: int = 2) -> str:
        """Read a length-prefixed string. Each continuation has its own flag for 8-bit or 16-bit characters."""
        remaining = self.integer(length_bytes)
        flags = self.integer(1)
        formatting_bytes = 4 * self.integer(2) if flags & 8 else 0
        phonetic_bytes = self.integer(4) if flags & 4 else 0
        chunks = []
        while remaining:
            if self.at == len(self.parts[self.part]):
                flags = self.integer(1)
            if flags & 1:
                chunks.append(self.take(2 * remaining))
            else:
                chunks.append(
                    self.take(remaining).decode("latin-1").encode("utf-16-le")
                )
            remaining -= len(chunks[-1]) // 2
        self.skip(formatting_bytes + phonetic_bytes)
        return b"".join(chunks).decode("utf-16-le", "replace")
