"""Expressions for item codes and their values in a manually maintained mapping."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, when


def normalize_code(code: Column) -> Column:
    """Normalize a code for comparison: canonicalize integers and leave other strings unchanged.

    Spreadsheets often drop or add leading zeros, so ``007`` and `` +7`` become ``7``; ``7.0`` is unchanged.
    """
    code = code.cast("string")
    is_integer = code.rlike(r"\A *[+-]?[0-9]{1,18} *\z")
    return when(is_integer, trim(code).try_cast("long").cast("string")).otherwise(code)


def is_unfilled(value: Column) -> Column:
    """Check whether a mapping value is an unfilled placeholder: ``0``, ``0.0`` or ``false``."""
    return coalesce(value.cast("string").rlike(r"(?i)\A(0|0\.0|false)\z"), lit(False))
