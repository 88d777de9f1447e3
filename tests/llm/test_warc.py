"""Test WARC round trips and record recovery from corrupt archives. The corruption is synthetic."""

import gzip
import io
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reportflow.llm import gzip_member
from reportflow.llm.queries import warc_round_trip
from reportflow.llm.queries_sql import WARC_ROUND_TRIP
from reportflow.llm.warc import (
    get_quarantine_log,
    read_warc,
    resolve_revisits,
    with_page_fields,
    write_warc,
)
from reportflow.llm.warc_format import Gap, Record, encode_record, recover_records
from reportflow.sources.stored import SnapshotTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_pages_sql,
    pages,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, make_df


def unit(record_id, block=None, *, compress=True):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return encode_record(
        fields,
        generate_text(record_id, 40).encode() if block is None else block,
        compress=compress,
    )


def recover_and_check_entries(data, **limits):
    """Return the recovered entries, asserting that their byte ranges cover the archive without gaps or overlaps."""
    entries = list(recover_records(io.BytesIO(data), **limits))
    byte_ranges = sorted(
        {(entry.offset, entry.offset + entry.length) for entry in entries}
    )
    assert [start for start, _ in byte_ranges] + [len(data)] == [0] + [
        stop for _, stop in byte_ranges
    ]
    return entries


@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 0.98),
    st.sampled_from(["flip", "cut", "insert"]),
)
def test_corrupt_record_does_not_affect_other_records(
    compress, corrupt_index, relative_offset, corruption_type
):
    encoded_records = [unit(record_id, compress=compress) for record_id in range(5)]
    original = encoded_records[corrupt_index]
    offset = int(relative_offset * len(encoded_records[corrupt_index]))
    magic_bytes = b"\x1f\x8b\x08WARC/1.0\r\n"
    suffixes = {
        "flip": bytes([original[offset] ^ 0x55]) + original[offset + 1 :],
        "cut": b"",
        "insert": magic_bytes + original[offset:],
    }
    encoded_records[corrupt_index] = original[:offset] + suffixes[corruption_type]
    blocks = [
        entry.block
        for entry in recover_and_check_entries(b"".join(encoded_records))
        if isinstance(entry, Record)
    ]
    intact_blocks = [generate_text(record_id, 40).encode() for record_id in range(5)]
    assert blocks in (
        intact_blocks,
        intact_blocks[:corrupt_index] + intact_blocks[corrupt_index + 1 :],
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (unit(1)[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(b"no record"), "no version line"),
        (gzip.compress(b""), "empty gzip member"),
        (
            unit(1, b"abc", compress=False).replace(b"abc", b"abd"),
            "block digest mismatch",
        ),
        (
            unit(1, b"abc", compress=False).replace(b"Length: 3", b"Length: 9"),
            "wrong content length",
        ),
        (
            unit(1, b"abc", compress=False).replace(
                b"Length: 3", b"Length: 99999999999"
            ),
            "impossible content length",
        ),
        (
            unit(1, compress=False).replace(b"WARC-Date", b"Other"),
            "missing mandatory field",
        ),
        (b"WARC/1.0\r\nnonsense\r\n" * 3, "malformed header"),
        *[
            (bytes(length), "no version line")
            for length in (16_378, 16_384, 16_385, 100_000)
        ],
    ],
    ids=lambda value: value if isinstance(value, str) else len(value),
)
def test_gap_reports_byte_range_and_reason(damaged, reason):
    first, gap, last = recover_and_check_entries(
        unit(0) + damaged + unit(2, compress=False)
    )
    assert gap == Gap(first.length, len(damaged), reason)
    assert last.fields["warc-record-id"] == "<urn:test:2>"


def test_reads_third_party_and_nested_archives():
    raw_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\nNote: one\r\n\ttwo\r\n"
        b"WARC-Block-Digest: md5:900150983cd24fb0d6963f7d28e17f72\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    entries = recover_and_check_entries(
        gzip.compress(raw_record * 2) + unit(1, raw_record + unit(2), compress=False)
    )
    assert [entry.payload for entry in entries] == [
        b"abc",
        b"abc",
        raw_record + unit(2),
    ]
    assert entries[0].fields["note"] == "one two"


def test_oversized_decompressed_record_is_reported_as_gap():
    gap, record = recover_and_check_entries(
        unit(1, bytes(1 << 20)) + unit(2), max_record_bytes=10_000
    )
    assert gap.reason == "oversized record" and isinstance(record, Record)


def summarize_entries(entries):
    """Return the numeric ID of each record and the reason for each gap."""
    return [
        (
            entry.reason
            if isinstance(entry, Gap)
            else int(entry.fields["warc-record-id"][10:-1])
        )
        for entry in entries
    ]


@pytest.fixture(params=[20_000, 1 << 24])
def many_records(request, monkeypatch):
    """Return uncompressed records for a single gzip member, which is buffered either in chunks or in full."""
    monkeypatch.setattr(gzip_member, "_STRETCH_BYTES", request.param)
    return [unit(record_id, compress=False) for record_id in range(600)]


def test_multi_record_gzip_member_loses_only_corrupt_record(many_records):
    many_records[300] = many_records[300][:-30]
    entries = recover_and_check_entries(
        gzip.compress(b"".join(many_records)) + unit(600), max_record_bytes=1000
    )
    assert summarize_entries(entries) == [
        *range(300),
        "wrong content length",
        *range(301, 601),
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_preceding_records_once(many_records, level):
    truncated = gzip.compress(b"".join(many_records), level)[:80_000]
    n_complete = zlib.decompressobj(31).decompress(truncated).count(b"\r\n\r\n") // 2
    assert 100 < n_complete < 600
    assert summarize_entries(recover_and_check_entries(truncated)) == [
        *range(n_complete),
        "truncated gzip member",
    ]
    *preceding_ids, _, last_id = summarize_entries(
        recover_and_check_entries(truncated + unit(600))
    )
    assert (
        last_id == 600
        and len(preceding_ids) > 100
        and preceding_ids == list(range(len(preceding_ids)))
    )


def test_revisit_payload_is_resolved_unless_response_is_missing(spark, tmp_path):
    rows = [(n, None, "ab"[n % 2] * 1000) for n in range(4)]
    records_df = with_page_fields(
        read_warc(write_warc(pages(spark, rows), str(tmp_path)), str(tmp_path))
    )
    expected = [
        (0, b"a" * 1000, "revisit", 2),
        (1, None, "revisit", None),
        (2, b"a" * 1000, "response", None),
    ]
    assert_rows(resolve_revisits(records_df.filter("page_id != 3")), expected)


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [(n, f"http://x/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, None, "\r\n\r\nWARC/1.1\r\n"),
        (None, "http://x/\r\nWARC-Type: y", "z" * 2000),
    ]
    rows += [(21, "u", "z" * 2000)] * 2
    files_df = write_warc(
        with_conflicting_columns(pages(spark, rows)).coalesce(1),
        str(tmp_path),
        archive_bytes=1000,
    )
    entries_df = read_warc(files_df, str(tmp_path)).selectExpr(
        "bigint(fields['page-id'])", "fields['warc-type']", "payload"
    )
    assert_rows(
        entries_df,
        [(page_id, "response", (html or "").encode()) for page_id, _, html in rows],
    )
    assert files_df.count() > 1
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )


def test_truncated_missing_and_empty_files(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(unit(0) + unit(1)[:50])
    (tmp_path / "empty.warc").write_bytes(b"")
    files_df = make_df(
        spark,
        [("cut.warc.gz",), ("cut.warc.gz",), ("empty.warc",), ("gone",), (None,)],
        "file_name string",
    )
    entries_df = read_warc(files_df, str(tmp_path))
    expected = [
        ("cut.warc.gz", len(unit(0)), 50, "truncated gzip member"),
        ("gone", 0, 0, "missing file"),
    ]
    assert_rows(get_quarantine_log(entries_df), expected)
    assert entries_df.count() == 3


@pytest.mark.parametrize("copies", [0, 40])
def test_only_large_duplicate_payloads_are_revisits(
    spark, tmp_path, either_plan, copies
):
    payloads = ["é" * 500, "a" * 999, "b" * 1000, None, ""] * copies
    corpus_dir = write_corpus(
        tmp_path, pages=[(n * 37 % 211, None, html) for n, html in enumerate(payloads)]
    )
    report_df = warc_round_trip(spark, corpus_dir, str(tmp_path / "out"))
    assert_matches_pages_sql(report_df, corpus_dir, WARC_ROUND_TRIP)
    assert report_df.filter("record_type = 'revisit'").count() == 2 * max(copies - 1, 0)
    assert (
        SnapshotTable(spark, str(tmp_path / "out" / "warc_quarantine")).read().isEmpty()
    )


def test_report_on_sample_data(spark, sample_dir):
    assert_matches_pages_sql(
        warc_round_trip(spark, sample_dir), sample_dir, WARC_ROUND_TRIP
    )
