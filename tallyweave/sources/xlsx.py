"""Read a worksheet's cells as strings. Called from Spark tasks, as Spark has no XLSX source."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Built-in number format IDs for dates and times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_LITERALS_IN_FORMAT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")


class MissingSheetError(Exception):
    """The workbook is valid but does not contain the requested sheet."""


def iter_sheet_rows(
    content: bytes, sheet: str | int
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's number and its cells keyed by column position, both 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if archive.testzip():
            raise zipfile.BadZipFile("a part of the workbook is damaged")
        yield from _Workbook(archive).rows(sheet)


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        book_part = self._links("")["officeDocument"]
        self.book = ElementTree.fromstring(archive.read(book_part))
        if not self.book.tag.endswith("workbook"):
            raise zipfile.BadZipFile("the document is not a workbook")
        self.parts = self._links(book_part)
        self.ns = self.book.tag.removesuffix("workbook")
        self.strings = [
            self._text(item) for item in self._stream("sharedStrings", "si")
        ]
        self.date_styles = self._date_styles()
        uses_1904_epoch = any(
            node.get("date1904") in ("1", "true") for node in self.book
        )
        self.day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self, sheet: str | int) -> Iterator[tuple[int, dict[int, str]]]:
        row_number = 0
        for row in self._stream(self._sheet_link(sheet), "row"):
            row_number = int(row.get("r", row_number + 1))
            position = 0
            cells = {}
            for cell in row:
                position = _column_position(cell.get("r", "")) or position + 1
                cells[position] = self._cell_text(cell)
            yield row_number, cells

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_xml = self.archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        return {
            key: posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            for rel in ElementTree.fromstring(rels_xml)
            for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
        }

    def _sheet_link(self, sheet: str | int) -> str:
        for position, node in enumerate(self.book.iter(self.ns + "sheet")):
            if sheet in (position, node.get("name")):
                (rel_id,) = (
                    value for key, value in node.items() if key.endswith("}id")
                )
                if rel_id not in self.parts:
                    raise zipfile.BadZipFile("the sheet has no part in the workbook")
                return rel_id
        raise MissingSheetError(sheet)

    def _stream(self, rel_key: str, tag: str) -> Iterator[Element]:
        """Yield the ``tag`` elements of a related part, if it exists, freeing each after use."""
        if rel_key in self.parts:
            qualified_tag = self.ns + tag
            with self.archive.open(self.parts[rel_key]) as part:
                for _, element in ElementTree.iterparse(part):
                    if element.tag == qualified_tag:
                        yield element
                        element.clear()

    def _date_styles(self) -> set[str]:
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_formats in self._stream("styles", "numFmts"):
            for entry in custom_formats:
                code = _LITERALS_IN_FORMAT.sub("", entry.get("formatCode", ""))
                is_date_format[int(entry.attrib["numFmtId"])] = bool(
                    re.search("(?i)[dmyhs]", code)
                )
        return {
            str(position)
            for styles in self._stream("styles", "cellXfs")
            for position, style in enumerate(styles)
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _text(self, item: Element) -> str:
        runs = (item, *item.findall(self.ns + "r"))
        text = "".join(run.findtext(self.ns + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self.ns + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self.ns + "is")))
        if cell_type == "e" or not value:
            return ""
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return "1" if value in ("1", "true") else "0"
        if cell_type != "n":
            return value
        if cell.get("s", "0") in self.date_styles:
            return self._time_text(value)
        return _format_number(value)

    def _time_text(self, days: str) -> str:
        try:
            return str(
                self.day_zero
                + timedelta(seconds=math.floor(float(days) * 86_400 + 0.5))
            )
        except OverflowError:
            return ""


def _format_number(value: str) -> str:
    """Format a number without scientific notation, so long identifiers keep all their digits."""
    float_value = float(value)
    if not math.isfinite(float_value):
        return ""
    text = f"{Decimal(value):f}" if float_value else "0"
    return text.rstrip("0").rstrip(".") if "." in text else text


def _column_position(address: str) -> int:
    position = 0
    for letter in address.rstrip("0123456789"):
        position = position * 26 + ord(letter) - ord("A") + 1
    return position
