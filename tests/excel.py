"""Helpers for building small synthetic .xlsx workbooks in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

HEADERS = ("Код товара И", "Закупочная цена с НДС", "Закупочная цена без НДС")

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """The raw XML that follows a cell's address: any remaining attributes, then the content."""


def make_price_list(*rows: tuple) -> bytes:
    """Build a workbook of (item, gross, net) rows with the standard sheet name and headers."""
    return make_workbook(
        {"products_stm_only": dict(enumerate([HEADERS, *rows], start=1))}
    )


def make_workbook(
    sheets: dict[str, dict[int, tuple]], shared: bool = True, addressed: bool = True
) -> bytes:
    """Build a workbook from each sheet's rows, keyed by number, using shared or inline strings."""
    shared_strings: list[str] = []

    def render_cell(row_no: int, column: int, value: object) -> str:
        column_letters = ("A" if column >= 26 else "") + chr(ord("A") + column % 26)
        tag_start = f'<c r="{column_letters}{row_no}"' if addressed else "<c"
        if value is None:
            return "" if addressed else "<c/>"
        if isinstance(value, RawCell):
            return f"{tag_start} {value}</c>"
        if not isinstance(value, str):
            return f"{tag_start}><v>{value}</v></c>"
        if not shared:
            return f'{tag_start} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'{tag_start} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: tuple) -> str:
        cells = "".join(
            render_cell(row_no, column, value) for column, value in enumerate(values)
        )
        return (
            f'<row r="{row_no}">{cells}</row>' if addressed else f"<row>{cells}</row>"
        )

    parts = {}
    sheets_xml = ""
    relationships = [("strings", "sharedStrings", "/xl/strings.xml")]
    for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
        sheet_data = f"<sheetData>{''.join(render_row(*item) for item in rows.items())}</sheetData>"
        path = f"worksheets/part{9 - sheet_id}.xml"
        parts[f"xl/{path}"] = f'<worksheet xmlns="{_MAIN_NS}">{sheet_data}</worksheet>'
        sheets_xml += f'<sheet name="{name}" sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        relationships.append((f"s{sheet_id}", "worksheet", path))
    parts["xl/strings.xml"] = f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _relationships_xml(relationships)
    parts["_rels/.rels"] = _relationships_xml(
        [("book", "officeDocument", "xl/workbook.xml")]
    )
    return make_zip(parts)


def make_zip(parts: dict[str, str]) -> bytes:
    """Build an in-memory zip archive of text files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _relationships_xml(relationships: list[tuple[str, str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in relationships
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{elements}</Relationships>'
