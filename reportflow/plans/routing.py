"""Load sheets with different layouts in a single run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from reportflow.functions.cells import cell_at, is_blank
from reportflow.functions.headers import (
    clean_header,
    find_header_positions,
    width_status,
)
from reportflow.operators.joins import lookup_join
from reportflow.operators.latest import latest_row
from reportflow.operators.sheets import (
    SHEET_KEY,
    cells_as_columns,
    is_within_footer_cutoff,
)
from reportflow.runtime.scratch import materialize, resolve_output_folder
from reportflow.sources.stored import store
from reportflow.sources.tables import read_table
from reportflow.statement import KNOWN_LAYOUTS, SheetLayout

__all__ = ["route_sheets_by_layout"]


def route_sheets_by_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layouts: Sequence[SheetLayout] = KNOWN_LAYOUTS,
) -> DataFrame:
    """Detect each sheet's layout from its cleaned header, conform its rows, and quarantine unmatched sheets.

    Each sheet is assigned the layout with the most matching columns; ties go to the first layout listed.
    Rows up to and including the totals row are written to ``<layout>_rows``, and unmatched sheets are listed in
    ``layout_quarantine``. Returns all routed rows plus one null-padded row per quarantined sheet.
    On the command line, pass a layout as a JSON object, for example
    {"layout_name": "notes", "header_row": 0, "expected_width": 2, "columns": ["Topic"]}.
    """
    if not layouts or len({layout.layout_name for layout in layouts}) < len(layouts):
        raise ValueError("Give at least one layout, and each a name of its own.")
    folder = resolve_output_folder(spark, output_dir)
    rows = read_table(spark, data_dir, "sheet_rows")
    sheets = materialize(_detect_layouts(rows, layouts))
    quarantined = store(
        sheets.filter(col("layout").isNull()).select(*SHEET_KEY),
        f"{folder}/layout_quarantine",
    )

    conformed_cells = transform(
        "positions", lambda position: cell_at(col("cells"), position)
    ).alias("cells")
    routed_rows = materialize(
        lookup_join(rows, sheets.dropna(subset="layout"), SHEET_KEY, "inner")
        .filter((col("row_idx") > col("header_row")) & is_within_footer_cutoff())
        .select(*SHEET_KEY, "row_idx", "layout", "width_status", conformed_cells)
    )
    for layout in layouts:
        layout_rows = routed_rows.filter(col("layout") == layout.layout_name)
        wide_rows = layout_rows.select(
            *SHEET_KEY, "row_idx", "width_status", *cells_as_columns(layout.columns)
        )
        store(wide_rows, f"{folder}/{layout.layout_name}_rows")
    return routed_rows.unionByName(quarantined, allowMissingColumns=True)


def _detect_layouts(rows: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Return each sheet's ``layout`` (null if unmatched), that layout's column ``positions``, and ``blank_row``."""
    row_idx = col("row_idx")
    match_exprs = [
        when(row_idx == layout.header_row, _match_layout_header(layout, i))
        for i, layout in enumerate(layouts)
    ]
    candidates = (
        rows.filter(row_idx.isin(*{layout.header_row for layout in layouts}))
        .select(*SHEET_KEY, inline(array_compact(array(*match_exprs))))
        .withColumn("found", size(array_distinct(array_remove("positions", 0))))
    )
    best_matches = latest_row(
        candidates.filter(col("found") > 0), SHEET_KEY, ["found", "preference"]
    )

    blank_row_idx = when(is_blank(col("cells")), row_idx)
    first_blank_rows = array(
        *[F.min(when(row_idx > layout.header_row, blank_row_idx)) for layout in layouts]
    )
    sheets = (
        rows.groupBy(*SHEET_KEY)
        .agg(first_blank_rows.alias("blank_row"))
        .join(best_matches, list(SHEET_KEY), "left")
    )
    return sheets.withColumn("blank_row", get("blank_row", -col("preference")))


def _match_layout_header(layout: SheetLayout, place: int) -> Column:
    """Build a struct describing how a row matches the header of ``layout``, whose list index is ``place``."""
    return struct(
        lit(layout.layout_name).alias("layout"),
        lit(-place).alias("preference"),
        lit(layout.header_row).alias("header_row"),
        find_header_positions(
            clean_header(col("cells"), layout.special_characters), layout.columns
        ).alias("positions"),
        width_status(size("cells"), layout.expected_width).alias("width_status"),
    )
