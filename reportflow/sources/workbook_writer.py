"""Write DataFrames as workbooks, one per ``file_name``."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, octet_length, when
from pyspark.sql.types import ArrayType, DataType, StringType

from reportflow.functions.literals import array_literal
from reportflow.operators.joins import lookup_join
from reportflow.runtime.scratch import materialize_and_measure
from reportflow.runtime.sizing import is_within_broadcast_threshold
from reportflow.sources.files import FileContentError, PendingFile, write_each
from reportflow.sources.sheet_xml import (
    ROW_NUMBER_PLACEHOLDER,
    estimate_row_bytes,
    row_xml,
)
from reportflow.sources.xlsx import MAX_ROWS, write_sheets

_TOO_MANY_ROWS_MESSAGE = f"a sheet would have more than {MAX_ROWS:,} rows"
_TASK_BYTES = 64 << 20

# (sheet name, start row, header XML) for a block; (file name, block number, row XML) for a rendered row.
_BlockPlacement = tuple[str, int, str]
_RenderedRow = tuple[str, int, str]


@dataclass(frozen=True)
class TableBlock:
    """A table written to every workbook, with its ``rows`` split across workbooks by ``file_name``.

    The table starts at the zero-based ``start_row`` of ``sheet``, with ``columns`` as its header unless
    ``header`` is false. Numbers, dates and booleans keep their types; arrays expand to one cell per element.
    """

    rows: DataFrame
    sheet: str
    columns: Sequence[str]
    start_row: int = 0
    header: bool = True
    order_by: Sequence[str] = ()

    def __post_init__(self):
        if not re.fullmatch(r"[^\\/?*\[\]:]{1,31}", self.sheet):
            raise ValueError(f"A sheet cannot be named {self.sheet!r}.")


def write_workbooks(
    blocks: Sequence[TableBlock],
    output_dir: str,
    widths: tuple[int, float] | None = None,
) -> DataFrame:
    """Write one workbook per ``file_name`` in the blocks and return the write results from ``write_each``.

    Sheets are ordered by first appearance in ``blocks``. ``widths`` is the number of leading columns
    to resize and their width. A workbook whose blocks overlap or exceed the sheet row limit is
    reported as an error rather than truncated.

    Rows are rendered to XML map-side, then shuffled once and sorted by file. Each task streams its files
    row by row, so no workbook is held in memory. Larger inputs increase the task count, not the task size.
    """
    sheet_names = [block.sheet for block in blocks]
    blocks = sorted(
        blocks, key=lambda block: (sheet_names.index(block.sheet), block.start_row)
    )
    rendered_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [_render_block(block, number) for number, block in enumerate(blocks)],
    )
    if is_within_broadcast_threshold(rendered_df):
        return _write_rendered_rows(rendered_df, blocks, output_dir, widths)
    # Reject oversized files by row count before all their rows are shuffled to a single task.
    oversized_df, estimated_bytes = _measure_workbooks(blocks)
    valid_df = lookup_join(rendered_df, oversized_df, ["file_name"], "left_anti")
    # Spark would size partitions by compressed shuffle bytes, a small fraction of the XML each task sorts.
    num_partitions = max(
        rendered_df.sparkSession.sparkContext.defaultParallelism,
        -(-estimated_bytes // _TASK_BYTES),
    )
    results_df = _write_rendered_rows(
        valid_df.repartition(num_partitions, "file_name"), blocks, output_dir, widths
    )
    return results_df.unionByName(
        oversized_df.withColumn("error", lit(_TOO_MANY_ROWS_MESSAGE))
    )


def _get_typed_columns(block: TableBlock) -> list[tuple[Column, DataType]]:
    return [
        (col(f"`{name.replace('`', '``')}`"), block.rows.schema[name].dataType)
        for name in block.columns
    ]


def _render_block(block: TableBlock, number: int) -> DataFrame:
    sort_cols = [
        col(name).alias(f"order_{number}_{i}") for i, name in enumerate(block.order_by)
    ]
    return block.rows.select(
        "file_name",
        lit(number).alias("block"),
        row_xml(_get_typed_columns(block)).alias("xml"),
        *sort_cols,
    )


def _render_header(block: TableBlock) -> str:
    if not block.header:
        return ""
    header_xml = row_xml([(array_literal(block.columns), ArrayType(StringType()))])
    return block.rows.sparkSession.sql("VALUES (0)").select(header_xml).first()[0]


def _measure_workbooks(blocks: Sequence[TableBlock]) -> tuple[DataFrame, int]:
    """Return the ``file_name`` of each workbook over the row limit and the estimated total row bytes of the rest."""
    block_stats_df = reduce(DataFrame.union, map(_measure_block, blocks))
    file_stats_df = block_stats_df.groupBy("file_name").agg(
        F.max("too_long").alias("too_long"), F.sum("size").alias("size")
    )
    file_stats_df, metrics = materialize_and_measure(
        file_stats_df, size=F.sum(when(~col("too_long"), col("size")))
    )
    return file_stats_df.filter("too_long").select("file_name"), metrics["size"] or 0


def _measure_block(block: TableBlock) -> DataFrame:
    max_data_rows = MAX_ROWS - block.start_row - block.header
    size = F.sum(
        estimate_row_bytes(_get_typed_columns(block)) + octet_length("file_name")
    )
    return block.rows.groupBy("file_name").agg(
        (count("*") > max_data_rows).alias("too_long"), size.alias("size")
    )


def _write_rendered_rows(
    rendered_df: DataFrame,
    blocks: Sequence[TableBlock],
    output_dir: str,
    widths: tuple[int, float] | None,
) -> DataFrame:
    layout = [(block.sheet, block.start_row, _render_header(block)) for block in blocks]

    def iter_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[PendingFile]:
        for file_name, file_rows in groupby(
            _iter_rendered_rows(batches), itemgetter(0)
        ):
            yield file_name, partial(
                write_sheets,
                sheets=_group_rows_by_sheet(layout, file_rows),
                widths=widths,
            )

    sort_cols = [
        name for name in rendered_df.columns if name not in ("file_name", "xml")
    ]
    if len(blocks) == 1 and blocks[0].order_by:
        # Spark prunes constants from sort keys but not from window ordering, which would cause a second sort.
        sort_cols.remove("block")
    is_last = (
        lead("block").over(Window.partitionBy("file_name").orderBy(*sort_cols)).isNull()
    )
    sorted_df = (
        rendered_df.withColumn("is_last", is_last)
        .sortWithinPartitions("file_name", *sort_cols)
        .select("file_name", "block", "xml", "is_last")
    )
    return write_each(sorted_df, output_dir, iter_workbooks)


def _iter_rendered_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_RenderedRow]:
    """Yield rows from Arrow batches, raising if the input ends partway through a file.

    A failing task looks like a normal end of input to the Python worker, and must not commit a partial file.
    """
    is_complete = True
    for batch in batches:
        *data_columns, is_last = [
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        ]
        yield from zip(*data_columns, strict=True)
        is_complete = is_last[-1]
    if not is_complete:
        raise ConnectionError("the rows stopped arriving before the last one")


def _group_rows_by_sheet(
    layout: list[_BlockPlacement], rows: Iterator[_RenderedRow]
) -> Iterator[tuple[str, Iterator[str]]]:
    """Group one workbook's sorted rows by sheet, yielding each sheet's name and numbered XML rows."""
    for sheet, sheet_rows in groupby(_assign_row_numbers(layout, rows), itemgetter(0)):
        yield sheet, map(itemgetter(1), sheet_rows)


def _assign_row_numbers(
    layout: list[_BlockPlacement], rows: Iterator[_RenderedRow]
) -> Iterator[tuple[str, str]]:
    sentinel = (None, None, None)
    _, row_block, xml = next(rows, sentinel)
    last_row_by_sheet: dict[str, int] = {}
    for current_block, (sheet, row_number, header) in enumerate(layout):
        if row_number < last_row_by_sheet.get(sheet, 0):
            raise FileContentError(f"two blocks overlap in row {row_number} of {sheet}")
        row_number += bool(header)
        # Always yield, so the sheet is created even if the block has no header or rows.
        yield sheet, header.replace(ROW_NUMBER_PLACEHOLDER, str(row_number))
        while row_block == current_block and row_number <= MAX_ROWS:
            row_number += 1
            yield sheet, xml.replace(ROW_NUMBER_PLACEHOLDER, str(row_number))
            _, row_block, xml = next(rows, sentinel)
        if row_number > MAX_ROWS:
            raise FileContentError(_TOO_MANY_ROWS_MESSAGE)
        last_row_by_sheet[sheet] = row_number
