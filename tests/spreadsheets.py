"""A writer for small xlsx test files, and a naive reference reader independent of the library's."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from string import ascii_uppercase
from typing import NamedTuple
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from coursecast.sources.schemas import Table

OOXML_BASE_URI = "http://schemas.openxmlformats.org"
SPREADSHEET_NS = f"{OOXML_BASE_URI}/spreadsheetml/2006/main"
RELATIONSHIPS_NS = f"{OOXML_BASE_URI}/officeDocument/2006/relationships"
COLUMN_LETTERS = [first + second for first in ("", "A") for second in ascii_uppercase]
EXCEL_EPOCH = date(1899, 12, 30)


class RawCell(NamedTuple):
    """A cell specified by its type attribute and inner XML."""

    kind: str
    xml: str


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence | None]], settings: str = ""
) -> bytes:
    """Build an xlsx file with shared strings, omitting rows and cells that are None."""
    shared_strings: dict[str, int] = {}

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            value = RawCell(
                "s", f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>"
            )
        elif not isinstance(value, RawCell):
            number = (value - EXCEL_EPOCH).days if isinstance(value, date) else value
            value = RawCell("n", f"<v>{number}</v>")
        return f'<c r="{address}" t="{value.kind}">{value.xml}</c>'

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = (
            build_cell_xml(f"{c}{row_number}", v)
            for c, v in zip(COLUMN_LETTERS, values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    members = {}
    relationships = {"strings": ("sharedStrings", "/xl/strings.xml")}
    sheets_xml = ""
    for index, (name, rows) in enumerate(sheets.items()):
        sheet_path = f"sheets/{len(sheets) - index}.xml"
        rows_xml = "".join(
            build_row_xml(n, values)
            for n, values in enumerate(rows, 1)
            if values is not None
        )
        members[f"xl/{sheet_path}"] = _build_document_xml(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        )
        relationships[f"link{index}"] = ("worksheet", sheet_path)
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="link{index}"/>'
        )
    shared_strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    )
    members["xl/strings.xml"] = _build_document_xml("sst", shared_strings_xml)
    members["xl/workbook.xml"] = _build_document_xml(
        "workbook", f"{settings}<sheets>{sheets_xml}</sheets>"
    )
    members["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    members["_rels/.rels"] = _build_relationships_xml(
        {"book": ("officeDocument", "xl/workbook.xml")}
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _parse_cell_value(cell_type: str, text: str, sql_type: str) -> object:
    if cell_type == "e":
        return None
    if sql_type == "string":
        return text
    if sql_type == "date":
        if cell_type == "n":
            return EXCEL_EPOCH + timedelta(int(float(text)))
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    if cell_type == "b" or (
        cell_type != "n" and not re.fullmatch(r"-?\d+(\.\d+)?", text)
    ):
        return None
    if sql_type == "double":
        return float(text)
    return int(Decimal(text)) if Decimal(text) % 1 == 0 else None


def _extract_text(node: minidom.Element, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _build_document_xml(tag: str, body: str) -> str:
    return (
        f'<{tag} xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</{tag}>'
    )


def _build_relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="{OOXML_BASE_URI}/package/2006/relationships">{entries}</Relationships>'
