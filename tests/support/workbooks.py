"""A minimal XLSX writer for synthetic export files."""

import io
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format containing letters.
_STYLES = f"""<styleSheet {_MAIN_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawXmlCell(NamedTuple):
    """A worksheet cell specified as raw XML attributes and content."""

    attributes: str
    content: str


def make_workbook(sheets, date1904=False):
    """Build XLSX bytes from {sheet name: {row number: cells}}.

    Worksheet parts are numbered in reverse tab order.
    """
    shared_strings = []

    def to_xml_cell(value):
        if isinstance(value, RawXmlCell):
            return value
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return RawXmlCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        if isinstance(value, bool):
            return RawXmlCell('t="b"', f"<v>{value:d}</v>")
        if isinstance(value, datetime):
            return RawXmlCell(
                's="1"', f"<v>{(value - datetime(1899, 12, 30)) / timedelta(1)}</v>"
            )
        return RawXmlCell("", f"<v>{value}</v>")

    def build_row_xml(row_number, cells):
        column_values = zip(ascii_uppercase, cells)
        xml_cells = [
            (column, to_xml_cell(value))
            for column, value in column_values
            if value is not None
        ]
        inner_xml = "".join(
            f'<c r="{column}{row_number}" {cell.attributes}>{cell.content}</c>'
            for column, cell in xml_cells
        )
        return f'<row r="{row_number}">{inner_xml}</row>'

    parts, sheet_elements = {}, []
    relationships = [
        ("styles", "styles", "styles.xml"),
        ("text", "sharedStrings", "/xl/text.xml"),
    ]
    for position, (name, sheet) in enumerate(sheets.items()):
        part_path = f"worksheets/sheet{len(sheets) - position}.xml"
        rows_xml = "".join(build_row_xml(*row) for row in sheet.items())
        parts[f"xl/{part_path}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        relationships.append((f"tab{position}", "worksheet", part_path))
        sheet_elements.append(f'<sheet name="{name}" r:id="tab{position}"/>')
    parts["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{date1904:d}"/>'
        f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
    )
    parts["xl/styles.xml"] = _STYLES
    parts["xl/text.xml"] = (
        f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>".replace("\r", "_x000D_")
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("book", "officeDocument", "xl/workbook.xml")]
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part_xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), part_xml)
    return buffer.getvalue()


def make_export_file(feed, rows, headers=None):
    """Serialize row dicts in the feed's export format, with ``headers`` setting the column order."""
    headers = list(headers or feed.headers)
    grid = [
        headers,
        *(
            [row.get(feed.headers.get(header, header)) for header in headers]
            for row in rows
        ),
    ]
    if feed.sheet is None:
        quoted_rows = (
            ['"' + (cell or "").replace('"', '""') + '"' for cell in row]
            for row in grid
        )
        return "".join("\t".join(row) + "\r\n" for row in quoted_rows).encode()
    sheet = dict(enumerate(grid, start=feed.header_row))
    notes = {1: ["see the data sheet"]}
    if feed.sheet == 0:
        return make_workbook(
            {"Lines": {2: ["Account analysis"], **sheet}, "Notes": notes}
        )
    return make_workbook({"Notes": notes, feed.sheet: sheet})


def _build_relationships_xml(relationships):
    entries = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"
