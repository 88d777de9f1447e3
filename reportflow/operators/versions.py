"""Differences between consecutive uploads of the same file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, posexplode

from reportflow.functions.cells import empty_cell_array
from reportflow.operators.joins import lookup_join
from reportflow.operators.library import FILE_KEY
from reportflow.operators.windows import Lead, Lag, with_window_columns


def diff_upload_cells(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the cells whose text changed between consecutive uploads of the same file.

    ``uploads`` lists the versions to compare, including those with an empty sheet, and ``rows`` holds one
    sheet per version. Rows are joined by position, and only changed rows are exploded into cells.
    """
    upload_id = col("upload_id")
    adjacent_uploads = with_window_columns(
        uploads.select(*FILE_KEY, upload_id),
        FILE_KEY,
        ["upload_id"],
        before=Lag(upload_id),
        after=Lead(upload_id),
    )
    joined = lookup_join(
        rows.select(upload_id, "row_idx", "cells"),
        adjacent_uploads.drop(*FILE_KEY),
        ["upload_id"],
    )

    join_keys = ["upload_id", "previous_upload_id", "row_idx"]
    old_rows = (
        joined.select("after", upload_id, "row_idx", "cells")
        .dropna()
        .toDF(*join_keys, "old_value")
    )
    new_rows = (
        joined.select(upload_id, "before", "row_idx", "cells")
        .dropna()
        .toDF(*join_keys, "new_value")
    )
    is_changed = ~col("old_value").eqNullSafe(col("new_value"))
    return (
        old_rows.join(new_rows, join_keys, "full")
        .filter(is_changed)
        .withColumns(
            {
                name: coalesce(name, empty_cell_array())
                for name in ("old_value", "new_value")
            }
        )
        .select(
            *join_keys,
            posexplode(arrays_zip("old_value", "new_value")).alias("col_idx", "cell")
        )
        .select(
            upload_id,
            "row_idx",
            col("col_idx").cast("long"),
            "previous_upload_id",
            "cell.*",
        )
        .filter(is_changed)
    )
