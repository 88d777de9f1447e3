"""Work with a single sheet as a regular DataFrame, with its header as column names rather than data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reportflow.functions.headers import clean_header, label_columns
from reportflow.functions.literals import array_literal
from reportflow.operators.sheets import headers, slice_sheet_rows


def sheet_to_dataframe(
    sheet_df: DataFrame, skip_rows: int = 0, keep_rows: int | None = None
) -> DataFrame:
    """Apply ``slice_sheet_rows`` to a single sheet and return ``row_idx`` plus one string column per label."""
    header_rows = (
        headers(sheet_df, skip_rows).select(label_columns(col("header"))).take(2)
    )
    if len(header_rows) != 1:
        raise ValueError(
            f"Expected one sheet with a header in row {skip_rows}, not {'several' if header_rows else 'none'}."
        )
    columns = [
        col("cells")[position].alias(label)
        for position, label in enumerate(header_rows[0][0])
    ]
    return slice_sheet_rows(sheet_df, skip_rows, keep_rows).select("row_idx", *columns)


def clean_column_names(
    df: DataFrame, patterns: Sequence[str], *, literal: bool = False
) -> DataFrame:
    """Clean column names with the same expression used for sheet headers, so the two stay consistent."""
    cleaned_names = clean_header(array_literal(df.columns), patterns, literal=literal)
    return df.toDF(*df.sparkSession.sql("VALUES (0)").select(cleaned_names).first()[0])


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the requested order.

    Names match exactly, including dots and case. For duplicate names, the leftmost column is used.
    """
    names = df.columns
    positional_df = df.toDF(*[f"_{position}" for position in range(len(names))])
    return positional_df.select(
        *[col(f"_{names.index(name)}").alias(name) for name in columns if name in names]
    )
