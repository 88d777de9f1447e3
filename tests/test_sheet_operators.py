"""Tests for sheet cleaning and code lookups, using examples small enough to verify by hand."""

import pytest
from pyspark.errors import PySparkException

from reportflow.operators.frames import clean_column_names, select_existing
from reportflow.operators.mappings import resolve_successor_chains, look_up
from reportflow.operators.sheets import (
    trim_footer,
    data_rows,
    select_columns_by_header,
    slice_sheet_rows,
)
from tests.support import assert_rows, make_df

SHEETS = {
    "a": [
        ["March stock"],
        ["Net__Qty", "Item#Code", "Note", "Note"],
        ["4", "A1", None, "z"],
        [],
        ["4", "Total", None, None],
        ["Disclaimer"],
    ],
    "b": [["April stock"], ["Item_Code", "Net Qty"], ["B2", "9"]],
}
MAPPING_ROWS = [
    (0, "7", "first"),
    (1, "07", "second"),
    (2, "AB", "text"),
    (3, "8", "0"),
    (4, "9", "false"),
    (5, "10", None),
]


@pytest.fixture
def rows(spark):
    sheet_rows = [
        (name, "s", i, cells)
        for name, sheet in SHEETS.items()
        for i, cells in enumerate(sheet)
    ]
    return make_df(spark, sheet_rows[::-1], "sheet_rows")


@pytest.fixture
def mapping(spark):
    return make_df(spark, MAPPING_ROWS, "row_idx int, key string, name string")


def test_trim_footer_keeps_blank_row_and_following_row(rows):
    assert_rows(
        trim_footer(rows).select("file_name", "row_idx"),
        [("a", 2), ("a", 3), ("a", 4), ("b", 2)],
    )


def test_trim_footer_with_custom_header_row(rows):
    assert_rows(
        trim_footer(rows, header_row=3).select("file_name", "row_idx"),
        [("a", 4), ("a", 5)],
    )


def test_data_rows_uses_leftmost_column_for_duplicate_headers(rows):
    selected_df = data_rows(rows, note="Note", quantity="Net Qty").select(
        "file_name", "note", "quantity"
    )
    assert_rows(selected_df, [("a", None, None), ("b", None, "9")])


def test_slice_sheet_rows_without_limit(rows):
    sliced_df = slice_sheet_rows(rows.filter("file_name = 'b'")).select(
        "row_idx", "column_names", "cells"
    )
    assert_rows(
        sliced_df, [(1, ["April stock"], ["Item_Code"]), (2, ["April stock"], ["B2"])]
    )


def test_select_columns_by_header_matches_cleaned_names(rows):
    selected_df = select_columns_by_header(
        rows, ["Item Code", "Net Qty", "Note"], ["_", "#"]
    ).filter("row_idx = 2")
    assert_rows(
        selected_df.select("column_names", "column_values"),
        [
            (["Item Code", "Net Qty", "Note"], ["A1", "4", None]),
            (["Item Code", "Net Qty"], ["B2", "9"]),
        ],
    )


def test_clean_and_select_dataframe_columns(spark):
    df = spark.sql("VALUES (1, 2, 3, 4)").toDF("Net__Qty", "a.b", "A.B", "Net#Qty")
    cleaned_df = clean_column_names(df, ["_", "#"])
    assert cleaned_df.columns == ["Net Qty", "a.b", "A.B", "Net Qty"]
    selected_df = select_existing(cleaned_df, ["A.B", "absent", "Net Qty"])
    assert selected_df.first().asDict() == {"A.B": 3, "Net Qty": 1}


def test_lookup_uses_first_match_and_falls_back_to_code(spark, mapping):
    expected = [
        ("007", "first", "matched"),
        ("AB", "text", "matched"),
        ("8", "8", "fallback"),
        (" 9", " 9", "fallback"),
        ("10", None, "matched"),
        ("ab", "ab", "unmatched"),
        (None, None, "unmatched"),
    ]
    codes_df = make_df(spark, [row[:1] for row in expected], "code string")
    assert_rows(look_up(codes_df, "code", mapping, "name", "key"), expected)


def test_strict_lookup_fails_on_unknown_code(spark, mapping):
    known_codes_df = look_up(
        spark.range(7, 9), "id", mapping, "name", "key", strict=True
    )
    assert_rows(known_codes_df, [(7, "first", "matched"), (8, "8", "fallback")])
    with pytest.raises(PySparkException, match="no entry for the code 6"):
        look_up(spark.range(6, 9), "id", mapping, "name", "key", strict=True).collect()


def test_resolve_successor_chains_handles_long_chains_and_cycles(spark):
    chain = [(str(n), f"0{n + 1}") for n in range(300)]
    cycles = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("self", "self")]
    entries = [
        (i, code, None, None, successor)
        for i, (code, successor) in enumerate(chain + cycles)
    ]
    assert_rows(
        resolve_successor_chains(make_df(spark, entries, "code_mappings")),
        [(str(n), "300", 300 - n, False) for n in range(300)]
        + [(code, None, None, True) for code, _ in cycles],
    )
