"""Test workbook jobs against a plain Python reference implementation that decodes files independently."""

import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, zip_longest

from reportflow.plans import metadata, publishing, scheduled, workbooks
from reportflow.sources.files import to_safe_file_name
from reportflow.sources.manifest import Manifest
from reportflow.sources.stored import SnapshotTable
from reportflow.streaming import library
from tests import handmade
from tests.awkward import COLUMNS, SOURCE
from tests.support import assert_rows, records

TARGET_FOLDER = "TargetFilePath/TargetFolder"


@cache
def uploads(data_dir):
    """Return uploads sorted by ID, with decoded ``sheets`` and ``data`` sheet rows (None if unavailable)."""
    sorted_uploads = sorted(
        records(data_dir, "library_files"), key=lambda upload: upload["upload_id"]
    )
    for upload in sorted_uploads:
        upload["sheets"] = handmade.read(upload["file_bytes"])
        upload["data"] = (upload["sheets"] or {}).get("Data")
    return sorted_uploads


def get_source_uploads(data_dir):
    return [
        u
        for u in uploads(data_dir)
        if u["folder"] == SOURCE and "Report" in u["file_name"]
    ]


def get_source_uploads_by_name(data_dir):
    return {upload["file_name"]: upload for upload in get_source_uploads(data_dir)}


def get_statement_data_by_name(data_dir):
    return {
        name: upload["data"]
        for name, upload in get_source_uploads_by_name(data_dir).items()
        if upload["data"] is not None
    }


def at(items, index, default=None):
    return items[index] if index < len(items) else default


def item_number(rows):
    title = at(at(rows, 0, []), 0)
    return title and title[:7]


def conform_rows(rows: dict[int, list]):
    header = rows.get(1, [])
    data_rows = sorted(item for item in rows.items() if item[0] >= 2)
    blank_indices = [
        row_idx for row_idx, cells in data_rows if all(cell is None for cell in cells)
    ]
    return [
        (
            row_idx,
            [
                at(cells, header.index(name)) if name in header else None
                for name in COLUMNS
            ],
        )
        for row_idx, cells in data_rows
        if not blank_indices or row_idx <= blank_indices[0] + 1
    ]


def published(rows: dict[int, list]):
    """Return the three sheets expected when reading back a published statement."""
    data_rows = [cells for _, cells in conform_rows(rows)]
    sheets = {
        "Sheet1": [rows.get(0, [])[:1], [], COLUMNS, *data_rows],
        "Sheet2": [rows.get(1, [])],
        "Sheet3": [["row_count"], [str(len(data_rows))]],
    }
    return {
        name: trim_trailing_blanks(
            trim_trailing_blanks(cell or None for cell in row) for row in sheet_rows
        )
        for name, sheet_rows in sheets.items()
    }


def trim_trailing_blanks(items):
    items = list(items)
    while items and not items[-1]:
        items.pop()
    return items


def normalize_code(code):
    return int(code) if code and re.fullmatch(" *[+-]?[0-9]{1,18} *", code) else code


@cache
def filled_codes(data_dir):
    entries = sorted(
        records(data_dir, "code_mappings"), key=lambda entry: -entry["row_idx"]
    )
    first_value_by_code = {
        normalize_code(e["item_code"]): e["metadata_code"]
        for e in entries
        if e["item_code"] is not None
    }
    return {
        code: value
        for code, value in first_value_by_code.items()
        if str(value).lower() not in ("0", "0.0", "false")
    }


def classify_column_count(count):
    return "missing" if count < 30 else "ok" if count == 30 else "too_many"


def fault(upload):
    if upload["sheets"] is None:
        return "unreadable" if upload["file_bytes"] else "no_bytes"
    return "no_data_sheet" if upload["data"] is None else None


def stored(spark, path, *columns):
    return SnapshotTable(spark, path).read().select(*columns)


def test_validation(spark, data_dir, tmp_path):
    result_df = workbooks.workbook_validation(spark, data_dir, tmp_path)
    assert_rows(
        [(*row[:-1], row.detail is None) for row in result_df.collect()],
        [
            (
                u["upload_id"],
                u["file_name"],
                fault(u) or "ok",
                u["sheets"] and list(u["sheets"]),
                not fault(u),
            )
            for u in uploads(data_dir)
        ],
    )
    quarantine_df = stored(spark, tmp_path / "upload_quarantine", "upload_id")
    assert_rows(
        quarantine_df, [(u["upload_id"],) for u in uploads(data_dir) if fault(u)]
    )


def test_titles(spark, data_dir):
    expected = [
        (
            u["upload_id"],
            u["file_name"],
            at(at(u["data"], 0, []), 0),
            at(at(u["data"], 1, []), 0),
        )
        for u in uploads(data_dir)
        if not fault(u)
    ]
    assert_rows(workbooks.workbook_titles(spark, data_dir), expected)


def test_sheet_rows(spark, data_dir):
    expected = [
        (u["upload_id"], None, None, None, False, True)
        for u in uploads(data_dir)
        if u["sheets"] is None
    ]
    expected += [
        (u["upload_id"], name, row_idx, cells, True, False)
        for u in uploads(data_dir)
        for name, rows in (u["sheets"] or {}).items()
        for row_idx, cells in enumerate(rows)
    ]
    result = workbooks.workbook_sheet_rows(spark, data_dir).collect()
    assert_rows([(*row[:-1], row.error is not None) for row in result], expected)


def test_header_log(spark, data_dir):
    expected = []
    for name, rows in get_statement_data_by_name(data_dir).items():
        header = at(rows, 1, [])
        expected.append(
            (
                name,
                str(len(header))[:2],
                item_number(rows),
                header,
                len(header),
                classify_column_count(len(header)),
            )
        )
    assert_rows(workbooks.workbook_header_log(spark, data_dir), expected)


def test_ingest(spark, data_dir, tmp_path):
    expected = [
        (name, row_idx, item_number(rows), *cells)
        for name, rows in get_statement_data_by_name(data_dir).items()
        for row_idx, cells in conform_rows(dict(enumerate(rows)))
    ]
    assert_rows(workbooks.workbook_ingest(spark, data_dir, tmp_path), expected)
    assert_rows(
        stored(spark, tmp_path / "ingest_quarantine", "file_name", "status"),
        [
            (name, fault(upload))
            for name, upload in get_source_uploads_by_name(data_dir).items()
            if fault(upload)
        ],
    )
    assert_rows(
        stored(spark, tmp_path / "width_warnings", "file_name"),
        [
            (name,)
            for name, rows in get_statement_data_by_name(data_dir).items()
            if len(at(rows, 1, [])) != 30
        ],
    )


def test_version_changes(spark, data_dir):
    versions_by_file = defaultdict(list)
    for upload in uploads(data_dir):
        if not fault(upload):
            versions_by_file[upload["folder"], upload["file_name"]].append(upload)
    expected = [
        (new["upload_id"], row_idx, col_idx, old["upload_id"], *values)
        for versions in versions_by_file.values()
        for old, new in pairwise(versions)
        for row_idx, rows in enumerate(
            zip_longest(old["data"], new["data"], fillvalue=[])
        )
        for col_idx, values in enumerate(zip_longest(*rows))
        if values[0] != values[1]
    ]
    assert_rows(workbooks.workbook_version_changes(spark, data_dir), expected)


def test_code_audit(spark, data_dir):
    expected = []
    for name, rows in get_statement_data_by_name(data_dir).items():
        code = filled_codes(data_dir).get(normalize_code(item_number(rows)))
        tag = dict(get_source_uploads_by_name(data_dir)[name]["meta_fields"] or []).get(
            "MetaDataCode"
        )
        status = (
            "unmapped"
            if code is None
            else "untagged" if tag is None else "ok" if tag == code else "wrong"
        )
        expected.append((name, item_number(rows), code, tag, status))
    assert_rows(metadata.metadata_code_audit(spark, data_dir), expected)


def test_scheduled_job(spark, data_dir, tmp_path):
    result_df = scheduled.scheduled_workbook_etl(spark, data_dir, tmp_path)

    rejected_files = [
        name
        for name, upload in get_source_uploads_by_name(data_dir).items()
        if fault(upload)
    ]
    expected = [(name, "rejected", None, None, None, None) for name in rejected_files]
    expected_tags = []
    for name, rows in get_statement_data_by_name(data_dir).items():
        item_code = item_number(rows)
        rows_by_index = dict(enumerate(rows))
        metadata_code = filled_codes(data_dir).get(normalize_code(item_code), item_code)
        expected.append(
            (
                name,
                "published",
                item_code,
                len(at(rows, 1, [])),
                len(conform_rows(rows_by_index)),
                metadata_code,
            )
        )
        expected_tags.append((TARGET_FOLDER, name, "MetaDataCode", metadata_code))
        assert handmade.read(
            (tmp_path / TARGET_FOLDER / to_safe_file_name(name)).read_bytes()
        ) == published(rows_by_index)
    assert_rows(result_df, expected)
    assert_rows(
        Manifest(spark, tmp_path / "target_manifest").fields().drop("outcome"),
        expected_tags,
    )
    assert_rows(
        stored(spark, tmp_path / "quarantine", "file_name"),
        [(name,) for name in rejected_files],
    )
    assert len(list((tmp_path / TARGET_FOLDER).glob("*"))) == len(expected_tags)


def test_streaming_ingest(spark, data_dir):
    expected = [
        (name, row_idx, get_source_uploads_by_name(data_dir)[name]["upload_id"], cells)
        for name, rows in get_statement_data_by_name(data_dir).items()
        for row_idx, cells in conform_rows(dict(enumerate(rows)))
    ]
    assert_rows(library.stream_workbook_ingest(spark, data_dir), expected)


def test_streaming_alerts(spark, data_dir):
    expected = []
    for upload in get_source_uploads(data_dir):
        column_count = None if fault(upload) else len(at(upload["data"], 1, []))
        alert = (fault(upload) or classify_column_count(column_count)).replace(
            "no_bytes", "unreadable"
        )
        if alert != "ok":
            expected.append(
                (upload["upload_id"], upload["file_name"], alert, column_count)
            )
    assert_rows(library.stream_header_alerts(spark, data_dir), expected)


def test_publish(spark, data_dir, tmp_path):
    rows_by_file = defaultdict(dict)
    for row in records(data_dir, "sheet_rows"):
        if row["sheet_name"] == "Data":
            rows_by_file[row["file_name"]][row["row_idx"]] = row["cells"]
    expected = [
        (name, sheet, row_idx, cells)
        for name, source_rows in rows_by_file.items()
        for sheet, rows in published(source_rows).items()
        for row_idx, cells in enumerate(rows)
        if cells
    ]
    assert_rows(publishing.workbook_publish(spark, data_dir, tmp_path), expected)
    for name, source_rows in rows_by_file.items():
        content = (tmp_path / TARGET_FOLDER / to_safe_file_name(name)).read_bytes()
        assert handmade.read(content) == published(source_rows)
        for number in (1, 2, 3):
            assert 'min="1" max="31" width="20"' in handmade.read_archive_part(
                content, f"xl/worksheets/sheet{number}.xml"
            )
