"""Column expressions that render typed values as worksheet row XML."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    char,
    coalesce,
    concat,
    concat_ws,
    date_part,
    datediff,
    floor,
    format_string,
    hour,
    lit,
    minute,
    octet_length,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from reportflow.functions.cells import SERIAL_EPOCH
from reportflow.sources.xlsx import DATE_STYLE, TIMESTAMP_STYLE

# Replaced with the row number after sorting. It cannot collide with cell text, where it is always escaped.
ROW_NUMBER_PLACEHOLDER = "\x01"

# Characters that XML forbids or normalizes, and underscores that would be parsed as an escape sequence.
_NEEDS_ESCAPE = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9A-Fa-f]{4})"
_PLAIN_TEXT = r"\A(?! )[^&<>_\x00-\x1F\x{FFFE}\x{FFFF}]*+(?<! )\z"
_SECONDS_PER_DAY = 86_400
# Approximate XML overhead per row or cell, excluding text.
_MARKUP_BYTES = 48


def row_xml(values: Sequence[tuple[Column, DataType]]) -> Column:
    """Render a row as XML, starting at column A. Nulls stay empty and arrays expand to one cell per element."""
    cells, col_idx = [], lit(0)
    for value, data_type in values:
        if isinstance(data_type, ArrayType):
            cells.append(_cells_xml(value, data_type.elementType, col_idx))
            col_idx = col_idx + coalesce(array_size(value), lit(0))
        else:
            cells.append(_cell_xml(value, data_type, col_idx))
            col_idx = col_idx + 1
    return concat_ws(
        "", lit(f'<row r="{ROW_NUMBER_PLACEHOLDER}">'), *cells, lit("</row>")
    )


def estimate_row_bytes(values: Sequence[tuple[Column, DataType]]) -> Column:
    """Estimate the size of the ``row_xml`` output without rendering it."""
    row_bytes = lit(_MARKUP_BYTES).cast("long")
    for value, data_type in values:
        cell_count = (
            array_size(value).cast("long")
            if isinstance(data_type, ArrayType)
            else lit(1)
        )
        is_fixed_width = isinstance(
            data_type,
            (BooleanType, NumericType, DateType, TimestampType, TimestampNTZType),
        )
        text_bytes = 0 if is_fixed_width else octet_length(value.cast("string"))
        row_bytes = row_bytes + coalesce(
            cell_count * _MARKUP_BYTES + text_bytes, lit(0)
        )
    return row_bytes


def _cells_xml(values: Column, data_type: DataType, start_idx: Column) -> Column:
    return transform(
        values, lambda value, offset: _cell_xml(value, data_type, start_idx + offset)
    )


def _cell_xml(value: Column, data_type: DataType, col_idx: Column) -> Column:
    opening, closing = "><v>", "</v></c>"
    if isinstance(data_type, BooleanType):
        opening, content = ' t="b"><v>', value.cast("int")
    elif isinstance(data_type, NumericType):
        content = when(F.abs(value.cast("double")) < float("inf"), value)
    elif isinstance(data_type, DateType):
        opening = f' s="{DATE_STYLE}"><v>'
        content = _to_serial_date(value)
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        seconds = (
            hour(value) * 3600 + minute(value) * 60 + date_part(lit("second"), value)
        )
        opening = f' s="{TIMESTAMP_STYLE}"><v>'
        content = _to_serial_date(value) + seconds.cast("double") / _SECONDS_PER_DAY
    else:
        opening = ' t="inlineStr"><is>'
        content = _text_xml(value.cast("string"))
        closing = "</is></c>"
    prefix_parts = (
        lit('<c r="'),
        _column_letters(col_idx),
        lit(f'{ROW_NUMBER_PLACEHOLDER}"{opening}'),
    )
    return when(
        value.isNotNull(), concat(*prefix_parts, content.cast("string"), lit(closing))
    )


def _to_serial_date(value: Column) -> Column:
    return datediff(value, lit(SERIAL_EPOCH.isoformat()))


def _column_letters(col_idx: Column) -> Column:
    """Convert a column index to Excel letters: ``A`` for 0, ``AA`` for 26 and ``AAA`` for 702."""

    def get_letter(min_idx: int, step: int) -> Column:
        return when(
            col_idx >= min_idx, char(floor((col_idx - min_idx) / step) % 26 + ord("A"))
        )

    last = char(col_idx % 26 + ord("A"))
    return when(col_idx < 26, last).otherwise(
        concat_ws("", get_letter(702, 676), get_letter(26, 26), last)
    )


def _text_xml(text: Column) -> Column:
    """Render ``text`` as a ``<t>`` element that round-trips exactly. Plain text, the common case, skips escaping."""

    def hex_escape(segment: Column) -> Column:
        escaped = format_string("_x%04X_%s", F.ascii(segment), substr(segment, lit(2)))
        return when(segment.rlike(rf"\A(?:{_NEEDS_ESCAPE})"), escaped).otherwise(
            segment
        )

    escaped_text = array_join(
        transform(split(text, f"(?={_NEEDS_ESCAPE})"), hex_escape), ""
    )
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped_text = replace(escaped_text, lit(character), lit(entity))
    escaped_xml = concat(lit('<t xml:space="preserve">'), escaped_text, lit("</t>"))
    return when(
        text.rlike(_PLAIN_TEXT), concat(lit("<t>"), text, lit("</t>"))
    ).otherwise(escaped_xml)
