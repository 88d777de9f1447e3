"""Tests for workbook reading and writing, and the underlying file and folder I/O."""

import io
import math
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from reportflow.operators.mappings import look_up
from reportflow.plans.workbooks import ingest_folder
from reportflow.sources import xlsx
from reportflow.sources.files import (
    Folder,
    list_folder,
    read_files,
    require_all_written,
    to_safe_file_name,
    write_files,
    get_written_files,
)
from reportflow.sources.stored import SnapshotTable
from reportflow.sources.workbook_reader import (
    inspect_workbooks,
    load_sheet,
    read_workbooks,
    sheet_rows,
    get_workbook_summaries,
)
from reportflow.sources.workbook_writer import TableBlock, write_workbooks
from reportflow.statement import WorkbookSettings
from tests import handmade
from tests.support import assert_rows, make_df

FILES_SCHEMA = "file_name string, file_bytes binary"


def read_all_sheets(content):
    return {name: list(rows) for name, rows in xlsx.read_sheets(content).items()}


def test_reads_all_cell_types_as_stored_text():
    shared_strings_xml = (
        "<si><t>NA</t></si>"
        '<si><r><rPr><b/></rPr><t>bo</t></r><r><t xml:space="preserve">ld </t></r><rPh><t>hint</t></rPh></si>'
        "<si><t/></si><si><t>a_x000D_b_x005F_x0041_</t></si>"
    )
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
        '<row><c t="b"><v>0</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="1"><v>45313</v></c></row>'
        '<row r="5"><c r="A5"><f>1+1</f><v>2.50</v></c><c r="B5" t="str"><f>A1</f><v>x &amp; y</v></c>'
        '<c r="C5" t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c><c r="D5" t="s"><v>3</v></c>'
        '<c r="E5" t="inlineStr"/><c r="F5"><f>A1</f></c></row>'
        '<row r="9"><c r="A9" s="0"/><c r="B9" t="e"><v>#REF!</v></c></row>'
    )
    assert read_all_sheets(
        handmade.build_workbook_from_xml(
            {"Spare": "", "Data": rows_xml}, shared_strings_xml
        )
    ) == {
        "Spare": [],
        "Data": [
            [],
            [None, "NA", "bold "],
            ["false", "true", None, "45313"],
            [],
            ["2.50", "x & y", "inline", "a\rb_x0041_"],
        ],
    }


def test_corrupt_files_are_reported_without_failing_batch(spark):
    # Synthetic test files, corrupted on purpose.
    valid_workbook = handmade.workbook(Data=[["a"]] * 900)
    first_row = '<row r="1"><c r="A1"><v>1</v></c></row>'
    valid_rows = "<row><c><v>1</v></c></row>" * 50
    bad_string_row = '<row><c t="s"><v>99</v></c></row>'
    files = {
        "late bad string": (
            handmade.build_workbook_from_xml({"Data": valid_rows + bad_string_row}),
            "unreadable",
        ),
        "late stray row": (
            handmade.build_workbook_from_xml({"Data": valid_rows + first_row}),
            "unreadable",
        ),
        "bad string elsewhere": (
            handmade.build_workbook_from_xml(
                {"Data": first_row, "Notes": bad_string_row}
            ),
            "unreadable",
        ),
        "sound": (valid_workbook, "ok"),
        "null": (None, "no_bytes"),
        "empty": (b"", "no_bytes"),
        "text": (b"a,b\n", "unreadable"),
        "truncated": (valid_workbook[:-30], "unreadable"),
        "another archive": (
            handmade.build_zip_archive({"memo.xml": "<a/>"}),
            "unreadable",
        ),
        "broken further down": (
            handmade.build_workbook_from_xml({"Data": first_row + "<row>" * 9000}),
            "unreadable",
        ),
        "broken elsewhere": (
            handmade.build_workbook_from_xml({"Data": first_row, "Notes": "<row>"}),
            "unreadable",
        ),
        "other sheet": (handmade.workbook(DATA=[["a"]]), "no_data_sheet"),
    }
    files_df = make_df(
        spark, [(name, content) for name, (content, _) in files.items()], FILES_SCHEMA
    )
    expected = [(name, status) for name, (_, status) in files.items()]
    assert_rows(
        inspect_workbooks(files_df, "Data", 1).select("file_name", "status"), expected
    )
    assert_rows(
        get_workbook_summaries(read_workbooks(files_df, "Data")).select(
            "file_name", "status"
        ),
        expected,
    )
    expected_all_sheets = [
        (name, status.replace("no_data_sheet", "ok")) for name, status in expected
    ]
    assert_rows(
        get_workbook_summaries(read_workbooks(files_df)).select("file_name", "status"),
        expected_all_sheets,
    )
    assert_rows(
        sheet_rows(read_workbooks(files_df, "Data")).groupBy("file_name").count(),
        [("sound", 900)],
    )


@pytest.mark.parametrize(
    "row", ['<row r="1048577"/>', '<row r="0"/>', '<row><c r="XFE1"><v>1</v></c></row>']
)
def test_rejects_cells_outside_worksheet_bounds(row):
    with pytest.raises(ValueError, match="outside a worksheet"):
        read_all_sheets(handmade.build_workbook_from_xml({"Data": row}))


def test_partially_corrupt_file_yields_no_rows(spark):
    # The second file is synthetic test data, corrupted on purpose.
    rows_xml = "<row><c><v>1</v></c></row>" * 9000
    xml_by_file = {
        "long": rows_xml,
        "broken": rows_xml + '<row><c t="s"><v>99</v></c></row>',
    }
    files_df = make_df(
        spark,
        [
            (name, handmade.build_workbook_from_xml({"Data": xml}))
            for name, xml in xml_by_file.items()
        ],
        FILES_SCHEMA,
    )
    decoded_df = sheet_rows(read_workbooks(files_df, "Data", head_rows=2))
    assert_rows(
        decoded_df.select("file_name", "row_idx"),
        [("long", row_idx) for row_idx in range(9000)],
    )


def test_writes_sheet_exceeding_zip64_threshold(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10_000)
    stream = io.BytesIO()
    row = "<row><c><v>1</v></c></row>"
    xlsx.write_sheets(stream, [("Short", [row]), ("Long", [row] * 5000)])
    assert read_all_sheets(stream.getvalue()) == {
        "Short": [["1"]],
        "Long": [["1"]] * 5000,
    }
    assert (
        zipfile.ZipFile(stream).getinfo("xl/worksheets/sheet1.xml").extract_version
        < zipfile.ZIP64_VERSION
    )


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError):
        Folder.at(tmp_path.as_uri()).write(
            "a.xlsx", lambda stream: stream.write(b"half") / 0
        )
    assert not list(tmp_path.iterdir())


def test_table_blocks_preserve_sheets_offsets_and_types(spark, tmp_path, either_plan):
    table_df = make_df(
        spark,
        [
            (
                "a.xlsx",
                2,
                date(2024, 1, 22),
                True,
                Decimal("1.50"),
                datetime(2024, 1, 22, 18),
                1e-7,
            ),
            ("a.xlsx", 1, None, False, None, None, math.nan),
        ],
        "file_name string, n int, day date, flag boolean, `net.sum` decimal(9,2), at timestamp_ntz, x double",
    )
    notes_df = make_df(
        spark,
        [("a.xlsx", "12"), ("b.xlsx", "only a note")],
        "file_name string, note string",
    )
    columns = table_df.columns[1:]
    blocks = [
        TableBlock(notes_df, "R&D", ["note"], start_row=5),
        TableBlock(notes_df, "Notes", ["note"], start_row=1, header=False),
        TableBlock(table_df, "R&D", columns, order_by=["n"]),
    ]
    assert_rows(write_workbooks(blocks, tmp_path), [("a.xlsx", None), ("b.xlsx", None)])

    content = (tmp_path / "a.xlsx").read_bytes()
    second_row = ["2", "45313", "true", "1.50", "45313.75", "1.0E-7"]
    assert list(handmade.read(content).items()) == [
        ("R&D", [columns, ["1", None, "false"], second_row, [], [], ["note"], ["12"]]),
        ("Notes", [[], ["12"]]),
    ]
    xml = handmade.read_archive_part(content, "xl/worksheets/sheet1.xml")
    assert '<c r="A3"><v>2</v></c><c r="B3" s="1"><v>45313</v></c>' in xml
    assert '<c r="A7" t="inlineStr">' in xml
    assert handmade.read((tmp_path / "b.xlsx").read_bytes())["R&D"][0] == columns


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(min_size=1), min_size=20, max_size=40))
def test_arbitrary_text_round_trips(spark, tmp_path_factory, texts):
    edge_cases = [
        " ",
        "\r\n",
        "\x00\x01",
        "_x0041_",
        "_x0041\x01",
        "_x005F_x0041_",
        "]]>",
        "&amp;",
        "=1+1",
        chr(0xFFFF),
    ]
    rows = [
        ("f", 0, texts),
        ("f", 1, edge_cases),
        ("f", 2, [None] * 16_383 + ["last column"]),
    ]
    source_df = make_df(
        spark, rows, "file_name string, row_idx bigint, cells array<string>"
    )
    folder = tmp_path_factory.mktemp("texts")
    write_results_df = write_workbooks(
        [TableBlock(source_df, "S", ["cells"], header=False, order_by=["row_idx"])],
        folder,
    )
    assert_rows(
        sheet_rows(
            read_workbooks(read_files(get_written_files(write_results_df), folder))
        ).drop("sheet_name"),
        rows,
    )


def test_sheet_at_row_limit_is_written_and_overflow_is_rejected(
    spark, tmp_path, either_plan
):
    source_df = make_df(
        spark,
        [("fits", 1), ("fits", 2), *[("too long", n) for n in range(3)]],
        "file_name string, n int",
    )
    write_results_df = write_workbooks(
        [TableBlock(source_df, "S", ["n"], xlsx.MAX_ROWS - 3, order_by=["n"])], tmp_path
    )
    assert_rows(
        write_results_df,
        [("fits", None), ("too long", "a sheet would have more than 1,048,576 rows")],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["fits"]
    assert len(read_all_sheets((tmp_path / "fits").read_bytes())["S"]) == xlsx.MAX_ROWS
    with pytest.raises(OSError, match="too long"):
        require_all_written(write_results_df)


def test_overlapping_blocks_do_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"earlier")
    source_df = make_df(spark, [("a", 1), ("a", 2)], "file_name string, n int")
    write_results_df = write_workbooks(
        [
            TableBlock(source_df, "S", ["n"]),
            TableBlock(source_df, "S", ["n"], start_row=2),
        ],
        tmp_path,
    )
    assert_rows(write_results_df, [("a", "two blocks overlap in row 2 of S")])
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a": b"earlier"
    }


def test_rejects_invalid_sheet_names(spark):
    with pytest.raises(ValueError, match="cannot be named"):
        TableBlock(spark.range(1), "a/b", ["id"])


def test_workbook_bytes_are_deterministic():
    first, second = io.BytesIO(), io.BytesIO()
    for stream in (first, second):
        xlsx.write_sheets(stream, [("S", ['<row r="1"/>'])])
    assert first.getvalue() == second.getvalue()


def test_file_names_and_bytes_round_trip_without_path_traversal(spark, tmp_path):
    safe_names = ["_a [1] 5%25.xlsx", ".hidden", "~$é", "a:b*?", "x.gz"]
    unsafe_names = ["../escape.xlsx", "/etc/absolute", "", "..", "n" * 300, "nul\x00"]
    rows = [(name, name.encode()[1:]) for name in safe_names + unsafe_names]
    folder = tmp_path / "in [here] 100%"
    require_all_written(
        write_files(
            make_df(spark, [(name, b"earlier") for name in safe_names], FILES_SCHEMA),
            folder,
        )
    )
    require_all_written(write_files(make_df(spark, rows, FILES_SCHEMA), folder))

    assert list(tmp_path.iterdir()) == [folder]
    assert {p.name: p.read_bytes() for p in folder.iterdir()} == {
        to_safe_file_name(n): content for n, content in rows
    }
    assert all(to_safe_file_name(name) == name for name in safe_names)
    requested_df = make_df(
        spark, zip([*safe_names, *unsafe_names, "absent"]), "file_name string"
    )
    assert_rows(read_files(requested_df, folder), [*rows, ("absent", None)])


def test_write_errors_are_reported_per_file(spark, tmp_path):
    (tmp_path / "taken" / "by a folder").mkdir(parents=True)
    write_results_df = write_files(
        make_df(spark, [("taken", b"a"), ("free", b"b")], FILES_SCHEMA), tmp_path
    )
    assert_rows(
        write_results_df.select("file_name", col("error").isNull()),
        [("taken", False), ("free", True)],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["free", "taken"]


def test_listing_is_literal_case_sensitive_and_non_recursive(spark, tmp_path):
    (tmp_path / "sub [Rep]").mkdir()
    for name in ["a [Rep] 1", "_[Rep]", "b [rep]", "R", "sub [Rep]/c [Rep]"]:
        (tmp_path / name).touch()
    assert_rows(list_folder(spark, tmp_path, "[Rep]"), [("a [Rep] 1",), ("_[Rep]",)])
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        list_folder(spark, tmp_path / "absent")


def test_ingest_from_folder(spark, tmp_path):
    source_dir = tmp_path / "source"
    (source_dir / "Archive").mkdir(parents=True)
    rows = [
        ["1234567 x"],
        ["Column2", "Column1", "Cost_#Centre"],
        ["b", "a", "c"],
        [],
        ["sum"],
        ["note"],
    ]
    for name in ["_Report [1] 5%.xlsx", "Forecast.xlsx", "Archive/Report.xlsx"]:
        (source_dir / name).write_bytes(handmade.workbook(Data=rows))
    (source_dir / "Empty Report").touch()
    expected = [
        (2, "loaded", "a", "b", "c"),
        (3, "loaded", None, None, None),
        (4, "loaded", None, "sum", None),
    ]
    for _ in range(2):
        ingested_df = ingest_folder(
            spark,
            tmp_path,
            tmp_path / "out",
            settings=WorkbookSettings(source_folder="source"),
        )
        actual_df = ingested_df.selectExpr(
            "row_idx", "status", "cells[0]", "cells[1]", "cells[30]"
        )
        assert_rows(actual_df, [*expected, (None, "rejected", None, None, None)])
    warnings_df = SnapshotTable(spark, tmp_path / "out" / "width_warnings").read()
    assert_rows(
        warnings_df.select("file_name", "column_count"), [("_Report [1] 5%.xlsx", 3)]
    )


def test_sheet_loads_with_named_columns_and_works_as_lookup_table(spark, tmp_path):
    rows = [
        ["Mapping"],
        ["Code", "Name", None, "Name"],
        ["7", "seven"],
        ["07", "again"],
        ["8", "beyond the limit"],
    ]
    (tmp_path / "map.xlsx").write_bytes(handmade.workbook(Codes=rows))
    mapping_df = load_sheet(
        spark, tmp_path, "map.xlsx", "Codes", skip_rows=1, keep_rows=2
    )
    assert mapping_df.columns == ["row_idx", "Code", "Name", "Unnamed: 2", "Name.1"]
    result_df = look_up(spark.range(7, 9), "id", mapping_df, "Name", "Code")
    assert_rows(result_df, [(7, "seven", "matched"), (8, "8", "unmatched")])
    with pytest.raises(ValueError, match="no sheet named 'Data'"):
        load_sheet(spark, tmp_path, "map.xlsx", "Data")
