"""Builders for xlsx test files, and a deliberately naive reference reader to check the production reader against."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from html import escape, unescape
from io import BytesIO
from zipfile import BadZipFile, ZipFile

import numpy as np

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

DATE_STYLE = 1
CUSTOM_DATE_STYLE = 2
PRICE_STYLE = 3
_STYLES = f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts>
  <numFmt numFmtId="164" formatCode="[$-409]d\\ mmm\\ yyyy"/>
  <numFmt numFmtId="165" formatCode="[Red]0.00&quot; a day&quot;"/>
</numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawXmlCell(str):
    """Raw cell XML: everything between ``<c r="A1"`` and the closing tag."""


def make_styled_cell(number: float, style: int) -> RawXmlCell:
    return RawXmlCell(f' s="{style}"><v>{number}</v>')


def make_workbook(
    rows: Sequence[Sequence],
    *,
    from_1904: bool = False,
    sheet_xml: str | None = None,
    addresses: bool = True,
) -> bytes:
    """Build a workbook with ``rows`` in its first tab. That tab is stored second, after a sheet readers must ignore."""
    shared_strings: dict[str, int] = {}

    def render_cell(value, address: str) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            value = RawXmlCell(f"><v>{value!r}</v>")
        elif not isinstance(value, RawXmlCell):
            value = RawXmlCell(
                f' t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        return f'<c r="{address}"{value}</c>' if addresses else f"<c{value}</c>"

    def render_row(row_number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(value, f"{_column_letters(index)}{row_number}")
            for index, value in enumerate(values)
        )
        return (
            (
                f'<row r="{row_number}">{cells}</row>'
                if addresses
                else f"<row>{cells}</row>"
            )
            if cells
            else ""
        )

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for n, (k, t) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_data = sheet_xml or "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    ).replace("\r", "_x000D_")
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>
            <sheets><sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Old" sheetId="1" r:id="r0"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{render_row(1, [1, 2])}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/styles.xml": _STYLES,
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>',
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook_from_records(records: Sequence[Mapping], **options) -> bytes:
    """Build a workbook using the first record's keys as the header."""
    header = list(records[0])
    return make_workbook(
        [header, *([record.get(name) for name in header] for record in records)],
        **options,
    )


def reference_read_cells(
    content: bytes | None,
) -> dict[int, dict[str, str | None]] | None:
    """Extract cell text with regexes, keyed by row and column letter. Supports only the sample uploads' layout."""
    try:
        archive = ZipFile(BytesIO(content or b""))
    except BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[
        1
    ]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes: str, body: str) -> str | None:
        raw_value = "".join(re.findall(r"<v>(.*?)</v>", body))
        if 't="e"' in attributes:
            return None
        if "t=" in attributes:
            runs = shared_strings[int(raw_value)] if raw_value else body
            return unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", runs, re.S)))
        if attributes and format_ids[int(attributes.split('"')[1])] in (
            "14",
            "22",
            "164",
        ):
            return f"{epoch + timedelta(days=float(raw_value), milliseconds=500):%Y-%m-%d %H:%M:%S}"
        return np.format_float_positional(float(raw_value), trim="-")

    cells = {}
    matches = re.findall(
        r'<c r="(\D+)(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
    )
    for column_letter, row_number, attributes, body in matches:
        if (value := parse_cell(attributes, body)) != "":
            cells.setdefault(int(row_number), {})[column_letter] = value
    return cells


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
