"""Parse the cells of a workbook's first sheet as strings. Runs on executors, one file at a time."""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

from pricegap.session import register_module_by_value

register_module_by_value(__name__)

# A 1-based row number and the row's non-empty cells, keyed by column number.
SheetRow = tuple[int, dict[int, str]]

# Errors that a corrupt, encrypted or non-XLSX file can raise while its archive, XML or cells are parsed.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def open_workbook(content: bytes) -> tuple[list[str], Iterator[SheetRow]]:
    """Return all sheet names in workbook order, and a lazy iterator over the first sheet's rows."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = next(
        iter(_get_related_parts(archive, "", "officeDocument").values()),
        "xl/workbook.xml",
    )
    sheets = ElementTree.fromstring(archive.read(workbook)).findall(
        "{*}sheets/{*}sheet"
    )
    if not sheets:
        raise ValueError("the workbook has no sheet")
    (rel_id,) = (value for name, value in sheets[0].items() if name.endswith("}id"))
    shared_strings = [
        _read_rich_text(item)
        for part in _get_related_parts(archive, workbook, "sharedStrings").values()
        for item in _iter_elements(archive, part, "si")
    ]
    rows = _rows(
        _iter_elements(
            archive, _get_related_parts(archive, workbook, "sheet")[rel_id], "row"
        ),
        shared_strings,
    )
    return [sheet.get("name") for sheet in sheets], rows


def _get_related_parts(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Return the paths of the parts related to ``part`` by ``rel_type``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    relationships = (
        ElementTree.fromstring(archive.read(rels_path))
        if rels_path in archive.namelist()
        else ()
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type", "").endswith(rel_type)
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield each ``tag`` element and clear it after use, so that a large part is never fully held in memory."""
    suffix = "}" + tag
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith(suffix) or element.tag == tag:
                yield element
                element.clear()


def _rows(
    elements: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Iterator[SheetRow]:
    """Parse row elements. A row or cell without an address takes the position after the previous one."""
    row_number = 0
    for row in elements:
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, 0
        for cell in row:
            address = cell.get("r")
            column = _parse_column_number(address) if address else column + 1
            if text := _read_cell_text(cell, shared_strings):
                cells[column] = text
        yield row_number, cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        tag = child.tag.rpartition("}")[2]
        if tag == "is":
            return _read_rich_text(child)
        if tag == "v" and child.text:
            cell_type = cell.get("t", "n")
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if cell_type == "b":
                return str(child.text == "1")
            return _format_number(child.text) if cell_type == "n" else child.text
    return None


def _format_number(raw_value: str) -> str:
    """Format integer values without a decimal point or exponent, leaving other numbers unchanged."""
    if raw_value.isdigit() or not float(raw_value).is_integer():
        return raw_value
    return str(int(Decimal(raw_value)))


def _read_rich_text(item: ElementTree.Element) -> str:
    """Return the item's plain text or concatenated rich text runs, excluding phonetic runs."""
    text = ""
    for child in item:
        tag = child.tag.rpartition("}")[2]
        if tag == "t":
            text += child.text or ""
        elif tag == "r":
            text += child.findtext("{*}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
