"""The cell texts of an xlsx file's first sheet (ECMA-376). Runs inside tasks, on the standard library alone."""

import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# The format's own limit. A file that numbers a row beyond it is damaged.
MAX_SHEET_ROWS = 1_048_576

_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Stream the number and the cells, by column, of each row that holds a value. An error cell holds ``None``."""
    with ZipFile(BytesIO(content)) as archive:
        book_part = dict(_read_relationships(archive, "").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        book = fromstring(archive.read(book_part))
        links = _read_relationships(archive, book_part)
        link_id = next(
            value
            for name, value in book.find("{*}sheets/{*}sheet").items()
            if name.endswith("}id")
        )
        reader = _CellReader.of(archive, book, dict(links.values()))

        row_number = 0
        for row in _iter_elements(archive, links[link_id][1], "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_SHEET_ROWS:
                raise ValueError(f"A sheet has no row {row_number}")
            if cells := reader.values(row):
                yield row_number, cells


@dataclass(frozen=True)
class _CellReader:
    shared_texts: list[str]
    date_styles: set[int]
    counts_from_1904: bool

    @classmethod
    def of(
        cls, archive: ZipFile, book: Element, parts: dict[str, str]
    ) -> "_CellReader":
        present = {
            kind: part for kind, part in parts.items() if part in archive.namelist()
        }
        texts = (
            _iter_elements(archive, present["sharedStrings"], "si")
            if "sharedStrings" in present
            else ()
        )
        styles = (
            _find_date_styles(fromstring(archive.read(present["styles"])))
            if "styles" in present
            else set()
        )
        from_1904 = any(
            setting.get("date1904") in ("1", "true")
            for setting in book.iterfind("{*}workbookPr")
        )
        return cls([_join_text_runs(text) for text in texts], styles, from_1904)

    def values(self, row: Element) -> dict[int, str | None]:
        namespace = row.tag.removesuffix("row")
        cells, column = {}, 0
        for cell in row.findall(namespace + "c"):
            column = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
            )
            inline = cell.find(namespace + "is")
            text = (
                self._text(cell, cell.findtext(namespace + "v"))
                if inline is None
                else _join_text_runs(inline)
            )
            if text != "":
                cells[column] = text
        return cells

    def _text(self, cell: Element, stored: str | None) -> str | None:
        if not stored:
            return ""
        match cell.get("t", "n"):
            case "s":
                return self.shared_texts[int(stored)]
            case "n" if int(cell.get("s", 0)) in self.date_styles:
                return self._date_text(float(stored))
            case "n":
                return format(Decimal(repr(float(stored) + 0.0)).normalize(), "f")
            case "d":
                return (
                    stored[:19].replace("T", " ")
                    if "T" in stored
                    else f"{stored} 00:00:00"
                )
            case "b":
                return str(stored == "1")
            case "e":
                return None
        return _unescape(stored)

    def _date_text(self, serial: float) -> str | None:
        if self.counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # The 1900 system counts a 29 February 1900, as day 60.
            epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        try:
            return (epoch + timedelta(seconds=round(serial * 86_400))).isoformat(" ")
        except (OverflowError, ValueError):
            return None


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The kind and path of each part that ``part`` refers to, by relationship id."""
    folder, name = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", f"{name}.rels")
    links = fromstring(archive.read(listing)) if listing in archive.namelist() else ()
    return {
        link.get("Id"): (
            posixpath.basename(link.get("Type")),
            posixpath.normpath(posixpath.join(folder, link.get("Target"))).lstrip("/"),
        )
        for link in links
    }


def _iter_elements(archive: ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream the elements of one name, so that a large part is never held as a whole tree."""
    suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _find_date_styles(styles: Element) -> set[int]:
    shows_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_DECORATION.sub("", custom.get("formatCode", "")).lower()
        shows_date[int(custom.get("numFmtId"))] = any(
            letter in code for letter in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if shows_date.get(int(style.get("numFmtId", 0)))
    }


def _join_text_runs(text: Element) -> str:
    """Plain or formatted text, without the phonetic hints that may follow it."""
    namespace = text.tag[: text.tag.rfind("}") + 1]
    runs = (text, *text.findall(namespace + "r"))
    return _unescape("".join(run.findtext(namespace + "t", "") for run in runs))


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
