"""Extract the cells of selected columns from an .xlsx file by header.

This module runs on the executors and depends only on the standard library. Type casting and
cleaning are left to Spark.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

NUMBER, TEXT, ERROR = "number", "text", "error"
OK = "ok"
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
NO_COLUMN = "no_column"
EMPTY = "empty"

Cell = tuple[str, str]
SheetRow = tuple[int, list[Cell | None]]

# XLSX cell types. Booleans and dates are omitted because they cannot be prices or item codes.
_CELL_KINDS = {"n": NUMBER, "s": TEXT, "str": TEXT, "inlineStr": TEXT, "e": ERROR}
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
# XLSX row numbers are unsigned 32-bit integers.
_VALID_ROW_NUMBERS = range(1 << 32)


def read_columns(
    content: bytes | None, sheet_name: str, header_patterns: Sequence[re.Pattern]
) -> tuple[str, list[SheetRow]]:
    """Read the leftmost column matching each header pattern and return ``(status, rows)``.

    Each row holds its sheet row number and one ``(kind, text)`` cell, or None, per pattern.
    Rows that are empty in all selected columns are skipped.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return _read_columns(archive, sheet_name, header_patterns)
    except Exception:
        # Decompressors and parsers raise many exception types; one bad file must not fail the job.
        return UNREADABLE, []


def _read_columns(
    archive: zipfile.ZipFile, sheet_name: str, header_patterns: Sequence[re.Pattern]
) -> tuple[str, list[SheetRow]]:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    part_paths = _read_relationships(archive, workbook_path)
    sheet_rel_ids = {
        sheet.get("name"): value
        for sheet in ElementTree.fromstring(archive.read(workbook_path)).iterfind(
            "{*}sheets/{*}sheet"
        )
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    }
    if sheet_name not in sheet_rel_ids:
        return (NO_SHEET if sheet_rel_ids else UNREADABLE), []
    shared_strings = []
    if "sharedStrings" in part_paths:
        shared_strings = [
            _parse_rich_text(item)
            for item in _iter_elements(archive, part_paths["sharedStrings"], "si")
        ]

    columns, rows = [None], []
    for row_no, cells in _iter_sheet_rows(
        archive, part_paths[sheet_rel_ids[sheet_name]], shared_strings
    ):
        if row_no == 1:
            headers = sorted(
                (index, text) for index, (kind, text) in cells.items() if kind == TEXT
            )
            columns = [
                next((index for index, text in headers if p.match(text)), None)
                for p in header_patterns
            ]
        elif any(column in cells for column in columns):
            rows.append((row_no, [cells.get(column) for column in columns]))
    if None in columns:
        return NO_COLUMN, []
    return (OK if rows else EMPTY), rows


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts referenced by ``part``, keyed by relationship ID and by type."""
    folder, name = posixpath.split(part)
    part_paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        part_paths[rel.attrib["Id"]] = part_paths[
            rel.attrib["Type"].rpartition("/")[2]
        ] = path
    return part_paths


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream elements with the given tag name to avoid holding a large sheet's tree in memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its non-empty cells, keyed by column number.

    Row and cell references are optional; a missing one is inferred by incrementing the previous.
    """
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        if row_no not in _VALID_ROW_NUMBERS:
            raise ValueError(f"There is no row {row_no}.")
        for element in row:
            column = _column_number(element.get("r", "")) or column + 1
            if cell := _parse_cell(element, shared_strings):
                cells[column] = cell
        yield row_no, cells


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell(element: Element, shared_strings: list[str]) -> Cell | None:
    cell_type, text = element.get("t", "n"), None
    for child in element:
        tag = child.tag.rpartition("}")[2]
        if tag == "v" and child.text:
            text = shared_strings[int(child.text)] if cell_type == "s" else child.text
        elif tag == "is":
            text = _parse_rich_text(child)
    return (_CELL_KINDS[cell_type], text) if text and cell_type in _CELL_KINDS else None


def _parse_rich_text(element: Element) -> str:
    """Concatenate and unescape a string's text runs, excluding phonetic hints."""
    text_nodes = [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    text = "".join(node.text or "" for node in text_nodes)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
