"""Expressions for spreadsheet rows, represented as string arrays with null for empty cells."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    concat,
    date_add,
    get,
    lit,
    size,
    transform,
    trim,
    when,
)

# Day 0 of spreadsheet date serials.
SERIAL_EPOCH = date(1899, 12, 30)


def is_blank(cells: Column) -> Column:
    """Check whether all cells in a row are null. Spaces and empty strings count as values.

    Checking the first cell short-circuits most rows, and ``array_max``, unlike ``exists``, supports codegen.
    """
    return get(cells, 0).isNull() & array_max(cells).isNull()


def cell_at(cells: Column, position: Column) -> Column:
    """Return the cell at a 1-based position, or null for 0 (the not-found result of ``array_position``)."""
    return get(cells, position.cast("int") - 1)


def pad_or_truncate(cells: Column, width: Column) -> Column:
    """Truncate or null-pad the row to ``width`` cells."""
    padding = array_repeat(lit(None).cast("string"), width - size(cells))
    return concat(F.slice(cells, 1, width), padding)


def trim_trailing_nulls(cells: Column) -> Column:
    """Truncate the row after its last non-null cell."""
    non_null_positions = transform(
        cells, lambda cell, index: when(cell.isNotNull(), index + 1)
    )
    return F.slice(cells, 1, coalesce(array_max(non_null_positions), lit(0)))


def empty_cell_array() -> Column:
    return array().cast("array<string>")


def serial_to_date(serial: Column) -> Column:
    return date_add(lit(SERIAL_EPOCH), serial.cast("int"))


def parse_date(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date or a five-digit date serial. Return null if invalid."""
    iso_date = _trim_and_validate(cell, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return coalesce(
        iso_date.try_cast("date"), serial_to_date(_trim_and_validate(cell, "[0-9]{5}"))
    )


def parse_quantity(cell: Column) -> Column:
    """Parse an integer of up to nine digits. Return null if invalid."""
    return _trim_and_validate(cell, "-?[0-9]{1,9}").cast("long")


def parse_amount(cell: Column) -> Column:
    """Parse a decimal with up to 16 integer digits and two decimal places. Return null if invalid."""
    return _trim_and_validate(cell, r"-?[0-9]{1,16}(\.[0-9]{1,2})?").cast(
        "decimal(18,2)"
    )


def _trim_and_validate(cell: Column, pattern: str) -> Column:
    """Return the trimmed cell if it fully matches ``pattern``, else null. A plain cast is too permissive."""
    return when(cell.rlike(rf"\A *{pattern} *\z"), trim(cell))
