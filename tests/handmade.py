"""A minimal XLSX reader and writer, implemented independently of the library.

A round trip through the library alone would hide any bug shared by its reader and writer.
"""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_LETTERS = [
    first + second
    for first in ["", *"ABCDEFGH"]
    for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
]


def build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook_from_xml(
    sheets: dict[str, str], shared_strings_xml: str = ""
) -> bytes:
    """Build a workbook from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""

    def build_rels_xml(*rels):
        items = [
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in rels
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1), strict=True))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="s{n}"/>'
        for name, n in sheet_ids.items()
    )
    return build_zip_archive(
        {
            "_rels/.rels": build_rels_xml(
                ("book", "officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": build_rels_xml(
                ("texts", "sharedStrings", "sharedStrings.xml"),
                *[
                    (f"s{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml")
                    for n in sheet_ids.values()
                ],
            ),
            "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings_xml}</sst>',
            **{
                f"xl/worksheets/sheet{sheet_ids[name]}.xml": (
                    f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
                )
                for name, rows_xml in sheets.items()
            },
        }
    )


def workbook(**sheets: list[list[str | None]]) -> bytes:
    """Build a workbook of inline string cells, omitting null cells and rows with no values."""

    def build_row_xml(row_number, cells):
        cell_elements = [
            f'<c r="{COLUMN_LETTERS[i]}{row_number}" t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
            for i, cell in enumerate(cells)
            if cell is not None
        ]
        return (
            f'<row r="{row_number}">{"".join(cell_elements)}</row>'
            if cell_elements
            else ""
        )

    return build_workbook_from_xml(
        {
            name: "".join(build_row_xml(n, cells) for n, cells in enumerate(rows, 1))
            for name, rows in sheets.items()
        }
    )


def read_archive_part(content: bytes, name: str) -> str:
    return zipfile.ZipFile(io.BytesIO(content)).read(name).decode()


def read(content: bytes | None) -> dict[str, list[list[str | None]]] | None:
    """Return rows keyed by sheet name, or None if the content is not a workbook."""
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    if "xl/workbook.xml" not in archive.namelist():
        return None

    def find_elements(name, tag):
        return (
            minidom.parseString(archive.read(name)).getElementsByTagName(tag)
            if name in archive.namelist()
            else []
        )

    def get_text(element, tag):
        raw_text = "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in rels
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = []
        for cell in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            match cell.getAttribute("t"):
                case "s":
                    value = shared_strings[int(get_text(cell, "v"))]
                case "inlineStr":
                    value = get_text(cell, "t")
                case "b":
                    value = {"0": "false", "1": "true"}[get_text(cell, "v")]
                case "e":
                    value = None
                case _:
                    value = get_text(cell, "v")
            if value:
                col_letters, row_number = re.fullmatch(
                    "([A-Z]+)([0-9]+)", cell.getAttribute("r")
                ).groups()
                rows.extend([] for _ in range(int(row_number) - len(rows)))
                rows[-1].extend(
                    [None] * (COLUMN_LETTERS.index(col_letters) - len(rows[-1]))
                    + [value]
                )
    return sheets
