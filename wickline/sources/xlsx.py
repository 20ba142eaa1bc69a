"""Decode the cells of a workbook's first sheet (Office Open XML, ECMA-376) on an executor."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from wickline.cluster import pickle_module_by_value

pickle_module_by_value(__name__)

NUMBER, TEXT, OTHER = "n", "t", "-"

# Exceptions that decoding a truncated, corrupt, encrypted or mislabelled file can raise.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_CELL_TYPES = {"n": NUMBER, "s": TEXT, "str": TEXT, "inlineStr": TEXT}
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


def first_tab_rows(content: bytes) -> list[tuple[int, list[str | None], str]]:
    """Return the row number, raw cell text and cell types of each non-empty row in the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        rels = _read_relationships(package, workbook_part)
        first_sheet = ElementTree.fromstring(package.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (rel_id,) = [
            value for name, value in first_sheet.items() if name.endswith("}id")
        ]
        shared_strings = []
        if "sharedStrings" in rels:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(package, rels["sharedStrings"], "si")
            ]

        rows, row_number = [], 0
        for row in _iter_elements(package, rels[rel_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= _MAX_ROWS:
                raise ValueError(f"No such row: {row_number}")
            cells, cell_types = _cells(row, shared_strings)
            if cells:
                rows.append((row_number, cells, cell_types))
        return rows


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with package.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    elements = [item, *item.findall(namespace + "r")]
    return "".join(element.findtext(namespace + "t", "") for element in elements)


def _cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> tuple[list[str | None], str]:
    namespace = row.tag.removesuffix("row")
    cells_by_column, column = {}, -1
    for cell in row.findall(namespace + "c"):
        column = _column_index(cell.attrib["r"]) if "r" in cell.attrib else column + 1
        raw_type, text = cell.get("t", "n"), cell.findtext(namespace + "v")
        if raw_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif raw_type == "s" and text:
            text = shared_strings[int(text)]
        if text:
            cells_by_column[column] = text, _CELL_TYPES.get(raw_type, OTHER)
    cells = [
        cells_by_column.get(index, (None, OTHER))
        for index in range(max(cells_by_column, default=-1) + 1)
    ]
    return [text for text, _ in cells], "".join(cell_type for _, cell_type in cells)


def _column_index(cell_ref: str) -> int:
    """Return the 0-based column index of a cell reference such as ``C7``."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"No such cell: {cell_ref}")
    return column_number - 1
