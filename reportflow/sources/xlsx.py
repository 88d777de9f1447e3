"""Minimal .xlsx container support for reading cell values and writing rendered rows."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

# Worksheet size limits imposed by the file format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# The namespaces and content types of the Office Open XML standard.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Indexes of the built-in date and timestamp formats in the cellXfs list below.
DATE_STYLE = 1
TIMESTAMP_STYLE = 2
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}"><fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
    "</fills><borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/>"
    '<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
)

_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 4096
_LOOK_AHEAD_CHARS = 16 << 20

Cells = list[str | None]


class _ColumnIndexCache(dict):
    """A mapping from column letters to zero-based indexes, computed on first access."""

    def __missing__(self, letters: str) -> int:
        column_number = reduce(
            lambda acc, letter: acc * 26 + ord(letter) % 32, letters, 0
        )
        if not 1 <= column_number <= MAX_COLUMNS:
            raise ValueError(f"column {letters} lies outside a worksheet")
        return self.setdefault(letters, column_number - 1)


_COLUMN_INDEX_CACHE = _ColumnIndexCache()


def read_sheets(content: bytes) -> dict[str, Iterator[Cells]]:
    """Return a lazy row iterator per sheet name, in tab order, omitting trailing empty rows.

    Raises on a corrupt file, either immediately or during iteration.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    if not workbook.tag.endswith("workbook"):
        raise ValueError("the archive holds another kind of document")
    ns = workbook.tag.removesuffix("workbook")
    relationships = _read_relationships(archive, workbook_part)
    shared_strings = []
    if strings_part := dict(relationships.values()).get("sharedStrings"):
        shared_strings = [
            _parse_rich_text(item, ns + "t", ns + "r")
            for item in _iter_children(archive, strings_part, "*")
        ]

    sheets = {}
    for sheet in workbook.iterfind(f"{ns}sheets/{ns}sheet"):
        name = sheet.attrib["name"]
        ((_, part),) = [
            relationships[value] for key, value in sheet.items() if key.endswith("}id")
        ]
        sheets[name] = _rows(
            _iter_children(archive, part, f"*/{ns}sheetData"), ns, shared_strings
        )
    return sheets


def write_sheets(
    stream: BinaryIO,
    sheets: Iterable[tuple[str, Iterable[str]]],
    widths: tuple[int, float] | None = None,
) -> None:
    """Write a workbook from each sheet's name and ``<row>`` elements, holding only a buffer in memory.

    ``widths`` is the number of leading columns to resize and their width, applied to every sheet.
    """
    columns_xml = (
        '<cols><col min="1" max="{}" width="{}" customWidth="1"/></cols>'.format(
            *widths
        )
        if widths
        else ""
    )
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        sheet_elements, parts = [], []
        for sheet_id, (name, rows) in enumerate(sheets, 1):
            sheet_elements.append(
                f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            )
            parts.append(("worksheet", f"worksheets/sheet{sheet_id}.xml"))
            # Entries over 2 GiB must be declared as ZIP64 up front. Older readers reject ZIP64, so
            # skip it for sheets that fit in the lookahead buffer.
            buffered_rows, may_need_zip64 = _peek_rows(rows := iter(rows))
            entry = archive.open(f"xl/{parts[-1][1]}", "w", force_zip64=may_need_zip64)
            with io.TextIOWrapper(entry, "utf-8", newline="") as writer:
                writer.write(
                    f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}">{columns_xml}<sheetData>'
                )
                writer.writelines(chain(buffered_rows, rows))
                writer.write("</sheetData></worksheet>")
        parts.append(("styles", "styles.xml"))
        workbook_xml = f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>'
        for path, xml in {
            "xl/styles.xml": _STYLES_XML,
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": _relationships_xml(parts),
            "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
            "[Content_Types].xml": _content_types_xml(
                [("sheet.main", "workbook.xml"), *parts]
            ),
        }.items():
            archive.writestr(zipfile.ZipInfo(path), _XML_DECLARATION + xml)


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target archive path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in relationships
    }


def _peek_rows(rows: Iterator[str]) -> tuple[list[str], bool]:
    """Buffer rows until the lookahead limit is exceeded; return them and whether more may follow."""
    buffered_rows = []
    remaining_chars = min(_LOOK_AHEAD_CHARS, zipfile.ZIP64_LIMIT // 8)
    for row in rows:
        buffered_rows.append(row)
        remaining_chars -= len(row)
        if remaining_chars < 0:
            break
    return buffered_rows, remaining_chars < 0


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``parent_path``, removing them once parsed to free memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    with archive.open(part) as stream:
        while True:
            if chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
            else:
                parser.close()
            parent = document.find(parent_path) if parent is None else parent
            if parent is not None:
                parsed_slice = slice(-1 if chunk else None)
                yield from parent[parsed_slice]
                del parent[parsed_slice]
            if not chunk:
                return


def _rows(
    elements: Iterable[ElementTree.Element], ns: str, shared_strings: list[str]
) -> Iterator[Cells]:
    row_number = last_yielded_row = 0
    cell_tag, value_tag, inline_tag, text_tag, run_tag = (
        ns + tag for tag in ("c", "v", "is", "t", "r")
    )
    for row in elements:
        row_number = int(row.get("r", row_number + 1))
        if not last_yielded_row < row_number <= MAX_ROWS:
            raise ValueError(
                f"row {row_number} is out of order or lies outside a worksheet"
            )
        values, column_index = {}, -1
        for cell in row.findall(cell_tag):
            address, cell_type = cell.get("r"), cell.get("t")
            column_index = (
                _COLUMN_INDEX_CACHE[address.rstrip("0123456789")]
                if address
                else column_index + 1
            )
            if cell_type == "inlineStr":
                value = _parse_rich_text(cell.find(inline_tag), text_tag, run_tag)
            elif (value := cell.findtext(value_tag)) and cell_type:
                value = (
                    shared_strings[int(value)]
                    if cell_type == "s"
                    else _parse_other_cell_value(cell_type, value)
                )
            if value:
                values[column_index] = value
        if values:
            for _ in range(last_yielded_row + 1, row_number):
                yield []
            yield list(map(values.get, range(max(values) + 1)))
            last_yielded_row = row_number


def _parse_other_cell_value(cell_type: str, raw_value: str) -> str | None:
    if cell_type == "b":
        return "true" if raw_value in ("1", "true") else "false"
    return None if cell_type == "e" else _unescape(raw_value)


def _parse_rich_text(
    element: ElementTree.Element | None, text_tag: str, run_tag: str
) -> str:
    """Concatenate rich text runs into plain text, ignoring phonetic hints."""
    if element is None:
        return ""
    text = element.findtext(text_tag, "")
    for run in element.findall(run_tag):
        text += run.findtext(text_tag, "")
    return _unescape(text) if "_x" in text else text


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _relationships_xml(parts: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
        for rel_id, (part_type, target) in enumerate(parts, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _content_types_xml(parts: list[tuple[str, str]]) -> str:
    overrides = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part_type, target in parts
    )
    return (
        f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f"{overrides}</Types>"
    )
