"""Parse cell values from `.xlsx` workbooks: XML parts in a zip archive (ECMA-376).

Only stored values are read. Styles, number formats and formula text are skipped.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAGIC = b"PK\x03\x04"

# Day 0 of the two date systems that a workbook may use.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

# Characters that are invalid in XML are escaped as UTF-16 code units in the form _xHHHH_.
ESCAPED_UNITS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[tuple]]]:
    """Yield each sheet's name and its `(row, column, value)` cells, with zero-based indices."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    part_paths = _read_relationships(archive, workbook_path)
    shared_strings = []
    if "sharedStrings" in part_paths:
        shared_strings = [
            _join_text_runs(item)
            for item in _iter_elements(archive, part_paths["sharedStrings"], "si")
        ]
    uses_1904_epoch = any(
        properties.get("date1904") in ("1", "true")
        for properties in workbook.iterfind("{*}workbookPr")
    )
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        rows = _iter_elements(archive, part_paths[rel_id], "row")
        yield _unescape(sheet.attrib["name"]), _cells(
            rows, shared_strings, EPOCH_1904 if uses_1904_epoch else EPOCH_1900
        )


def _read_relationships(archive: zipfile.ZipFile, path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    part_paths = {}
    if rels_path in archive.namelist():
        for rel in ElementTree.fromstring(archive.read(rels_path)):
            target = posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/")
            part_paths[rel.attrib["Id"]] = part_paths[
                posixpath.basename(rel.attrib["Type"])
            ] = target
    return part_paths


def _iter_elements(archive: zipfile.ZipFile, path: str, tag: str) -> Iterator[Element]:
    """Stream the elements matching `tag` from an XML part, without holding its whole tree in memory."""
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _cells(
    rows: Iterator[Element], shared_strings: list[str], epoch: datetime
) -> Iterator[tuple]:
    """Yield `(row, column, value)` cells. A row or cell without an explicit position follows the previous one."""
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(namespace + "c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                yield row_no - 1, column_no - 1, "".join(
                    map(_join_text_runs, cell.findall(namespace + "is"))
                )
            elif raw_value and cell_type != "e":
                yield row_no - 1, column_no - 1, _parse_cell_value(
                    cell_type, raw_value, shared_strings, epoch
                )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell_type: str, raw_value: str, shared_strings: list[str], epoch: datetime
) -> str | float | bool:
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return raw_value.strip() in ("1", "true")
    if cell_type == "d":
        return (
            datetime.fromisoformat(raw_value).replace(tzinfo=None) - epoch
        ) / timedelta(days=1)
    return _unescape(raw_value)


def _join_text_runs(item: Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(_unescape(run.text or "") for run in runs)


def _unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        return bytes.fromhex(match[0].replace("_x", "").replace("_", "")).decode(
            "utf-16-be", "replace"
        )

    return ESCAPED_UNITS.sub(decode, text)
