"""Decode the workbooks in a ``file_bytes`` column into rows of cells.

Cells are read as raw text: numbers and date serials as stored, booleans as ``true`` or ``false``,
and formulas as their cached result. Empty and error cells are null. In multi-file reads, a corrupt file
is reported in its summary and never fails the job. Every row of every sheet is validated, regardless of
which are requested, so all readers agree on whether a file is readable.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reportflow.operators.frames import sheet_to_dataframe
from reportflow.runtime.scratch import materialize
from reportflow.runtime.sizing import estimate_input_bytes
from reportflow.sources.files import read_files
from reportflow.sources.xlsx import read_sheets

_CELLS_TYPE = pa.list_(pa.string())
_SUMMARY_FIELDS = {
    "status": pa.string(),
    "detail": pa.string(),
    "sheet_names": _CELLS_TYPE,
    "head": pa.list_(_CELLS_TYPE),
}
_ROW_FIELDS = {"sheet_name": pa.string(), "row_idx": pa.int64(), "cells": _CELLS_TYPE}
_RECORD_TYPE = pa.struct({**_SUMMARY_FIELDS, **_ROW_FIELDS})
_BATCH_ROWS = 4096
_TASK_BYTES = 64 << 20
_MAX_TASKS = 200_000
_UNKNOWN_BYTES = 1 << 62


def inspect_workbooks(files_df: DataFrame, sheet: str, head_rows: int = 0) -> DataFrame:
    """Return one summary row per file, replacing ``file_bytes`` with the following columns.

    - ``status``: ``no_bytes``, ``unreadable``, ``no_data_sheet`` if ``sheet`` is missing, or ``ok``.
    - ``detail``: the error message; null on success.
    - ``sheet_names``: all sheets in tab order; null if the file is not a valid workbook.
    - ``head``: up to ``head_rows`` leading rows of ``sheet``.
    """
    return get_workbook_summaries(
        _decode_workbooks(
            _repartition_by_size(files_df), sheet, head_rows, with_rows=False
        )
    )


def read_workbooks(
    files_df: DataFrame, sheet: str | None = None, head_rows: int = 0
) -> DataFrame:
    """Decode ``sheet`` (default: all sheets) of each file into summary and row records in one pass.

    Select them with ``get_workbook_summaries`` and ``sheet_rows``. A job that needs both should
    ``materialize`` the result first.
    """
    return _decode_workbooks(
        _repartition_by_size(files_df), sheet, head_rows, with_rows=True
    )


def load_workbooks(
    names_df: DataFrame, folder: str, sheet: str | None = None, head_rows: int = 0
) -> DataFrame:
    """Decode the named files in ``folder`` like ``read_workbooks``. Each is read and decoded in the same task."""
    return _decode_workbooks(
        read_files(names_df, folder), sheet, head_rows, with_rows=True
    )


def load_sheet(
    spark: SparkSession,
    folder: str,
    file_name: str,
    sheet: str,
    skip_rows: int = 0,
    keep_rows: int | None = None,
) -> DataFrame:
    """Load one sheet, such as a mapping table, as a DataFrame with named columns. Raises if it cannot be read."""
    name_df = spark.range(1).select(lit(file_name).alias("file_name"))
    decoded_df = materialize(load_workbooks(name_df, folder, sheet))
    if error := get_workbook_summaries(decoded_df).first().detail:
        raise ValueError(f"{file_name}: {error}")
    return sheet_to_dataframe(sheet_rows(decoded_df), skip_rows, keep_rows)


def get_workbook_summaries(decoded_df: DataFrame) -> DataFrame:
    """Return the summary row of each file, as described in ``inspect_workbooks``."""
    return decoded_df.where(col("row_idx").isNull()).drop(*_ROW_FIELDS)


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return each sheet row's ``sheet_name``, ``row_idx`` and ``cells`` with its file's passthrough columns.

    ``row_idx`` runs from 0 to the sheet's last non-empty row, and rows omitted from the file appear as
    empty lists. ``cells`` runs from column A to the row's last non-empty cell.
    """
    return decoded_df.where(col("row_idx").isNotNull()).drop(*_SUMMARY_FIELDS)


def _repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition by input size regardless of row groups, since decoding costs far more per byte than a shuffle."""
    input_bytes = 0 if files_df.isStreaming else estimate_input_bytes(files_df)
    num_partitions = (
        min(input_bytes // _TASK_BYTES, _MAX_TASKS)
        if input_bytes < _UNKNOWN_BYTES
        else 0
    )
    return files_df.repartition(
        max(files_df.sparkSession.sparkContext.defaultParallelism, num_partitions)
    )


def _decode_workbooks(
    files_df: DataFrame, sheet: str | None, head_rows: int, *, with_rows: bool
) -> DataFrame:
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, chunks = [], []
            for file_idx, content in enumerate(batch["file_bytes"]):
                for chunk in _decode_file(content.as_py(), sheet, head_rows, with_rows):
                    file_indices += [file_idx] * len(chunk)
                    chunks.append(chunk)
                    if len(file_indices) >= _BATCH_ROWS:
                        yield _attach_file_columns(batch, file_indices, chunks)
                        file_indices, chunks = [], []
            if chunks:
                yield _attach_file_columns(batch, file_indices, chunks)

    schema = StructType(
        [
            *files_df.drop("file_bytes").schema,
            *from_arrow_schema(pa.schema(_RECORD_TYPE)),
        ]
    )
    return files_df.mapInArrow(decode_partition, schema)


def _decode_file(
    content: bytes | None, sheet: str | None, head_rows: int, with_rows: bool
) -> Iterator[pa.Array]:
    """Yield a file's summary and rows in batches.

    The whole file is validated first so that a corrupt file yields no rows. That pass buffers one batch of
    rows, which covers most files. Larger files are decoded a second time rather than held in memory.
    """
    summary, first_rows = _validate_file(
        content, sheet, head_rows, _BATCH_ROWS if with_rows else 0
    )
    yield pa.array([summary, *first_rows], _RECORD_TYPE)
    if len(first_rows) == _BATCH_ROWS:
        selected_sheets = {
            name: rows
            for name, rows in read_sheets(content).items()
            if sheet in (None, name)
        }
        remaining = islice(_iter_row_records(selected_sheets), _BATCH_ROWS, None)
        while chunk := list(islice(remaining, _BATCH_ROWS)):
            yield pa.array(chunk, _RECORD_TYPE)


def _validate_file(
    content: bytes | None, sheet: str | None, head_rows: int, keep_rows: int
) -> tuple[dict, list[dict]]:
    if not content:
        return {"status": "no_bytes", "detail": "The file has no content."}, []
    head, buffered_rows = [], []
    try:
        sheets = read_sheets(content)
        for record in _iter_row_records(sheets):
            if record["sheet_name"] == sheet and len(head) < head_rows:
                head.append(record["cells"])
            if sheet in (None, record["sheet_name"]) and len(buffered_rows) < keep_rows:
                buffered_rows.append(record)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and malformed XML raise too many exception types to list; all mean the file is unreadable.
        return {
            "status": "unreadable",
            "detail": f"Not a complete .xlsx workbook: {error!r}",
        }, []
    summary = {"status": "ok", "sheet_names": list(sheets), "head": head}
    if sheet is not None and sheet not in sheets:
        summary.update(
            status="no_data_sheet", detail=f"The workbook has no sheet named {sheet!r}."
        )
    return summary, buffered_rows


def _iter_row_records(sheets: dict[str, Iterator[list]]) -> Iterator[dict]:
    for name, rows in sheets.items():
        for row_idx, cells in enumerate(rows):
            yield {"sheet_name": name, "row_idx": row_idx, "cells": cells}


def _attach_file_columns(
    file_batch: pa.RecordBatch, file_indices: list[int], chunks: list[pa.Array]
) -> pa.RecordBatch:
    """Combine each decoded record with its source file's columns, excluding ``file_bytes``."""
    passthrough = file_batch.drop_columns("file_bytes")
    decoded = pa.RecordBatch.from_struct_array(pa.concat_arrays(chunks))
    columns = [column.take(file_indices) for column in passthrough.columns]
    return pa.RecordBatch.from_arrays(
        columns + decoded.columns, passthrough.schema.names + decoded.schema.names
    )
