"""Write WARC archives with revisit records for duplicate payloads, and recover intact records on read.

Executors stream the archives when writing and reading. The archive directory can be on any shared file
system that the executors can access through Arrow.
"""

import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    ifnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reportflow.llm.batches import text_slices
from reportflow.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    labelled_digest,
    recover_records,
)
from reportflow.operators.joins import lookup_join
from reportflow.runtime.location import Location
from reportflow.sources.files import (
    Folder,
    PendingFile,
    require_all_written,
    write_each,
    get_written_files,
)

PAGE_ID_FIELD = "page-id"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ENTRY_BYTES = 1 << 10
_ENTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write a record per row of ``pages_df`` (``page_id``, ``url``, ``html``); return each archive's ``file_name``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records. Archives roll over on reaching ``archive_bytes``. Each task
    attempt generates new file names, so use the returned manifest, not a directory listing, to read each page
    exactly once.

    Null HTML is written as an empty payload, and a null URL as ``about:blank``. Payloads are not truncated.
    Rows that tie for the largest id or have a null id are all written as responses. Other columns are
    ignored, and empty input produces no archives.
    """
    payload = ifnull("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        ifnull("url", lit(_UNKNOWN_URL)).alias("url"),
        payload.alias("text"),
        unhex(sha2(payload, 256)).alias("identity"),
    )
    originals_df = (
        hashed_df.where(length("text") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
    )
    joined_df = lookup_join(
        hashed_df, originals_df.where("copies > 1").drop("copies"), ["identity"]
    )
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    def generate_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[PendingFile]:
        records = (
            _encode_page_record(page, warc_date)
            for batch in text_slices(batches)
            for page in batch.to_pylist()
        )
        for first in records:
            yield f"{uuid.uuid4().hex}.warc.gz", partial(
                _fill_archive, chain([first], records), archive_bytes
            )

    write_results = write_each(joined_df, output_dir, generate_archives)
    require_all_written(write_results)
    return get_written_files(write_results)


def read_warc(manifest_df: DataFrame, input_dir: str) -> DataFrame:
    """Recover records from the gzipped or uncompressed archives in ``input_dir`` listed in ``manifest_df.file_name``.

    Each row covers ``length`` bytes at ``offset`` in ``file_name``. It is either an intact record, with its
    ``payload`` and its header ``fields`` keyed by lowercase name, or a gap, with the failure reason in ``damage``.
    A missing file produces a zero-length gap, and an empty file produces no rows. Null file names are skipped,
    duplicate names are read once, and other columns are ignored.
    """
    uri = Location(manifest_df.sparkSession, input_dir).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder.at(uri)
        entries = []
        buffered_bytes = 0
        for file_name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            for result in _recover_file(folder, file_name):
                entry = {
                    "file_name": file_name,
                    "offset": result.offset,
                    "length": result.length,
                }
                if isinstance(result, Gap):
                    entries.append(entry | {"damage": result.reason})
                else:
                    entries.append(
                        entry | {"fields": result.fields, "payload": result.payload}
                    )
                buffered_bytes += _ENTRY_BYTES + len(entries[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    # Repartition explicitly: the manifest is tiny compared with the archives, so Spark would create too few tasks.
    files_df = manifest_df.select("file_name").dropna()
    return (
        files_df.distinct()
        .repartition(max(files_df.count(), 1))
        .mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))
    )


def get_quarantine_log(entries_df: DataFrame) -> DataFrame:
    """Return the location and failure reason of each gap in the output of ``read_warc``."""
    return entries_df.where(col("damage").isNotNull()).select(
        "file_name", "offset", "length", "damage"
    )


def with_page_fields(entries_df: DataFrame) -> DataFrame:
    """Add ``page_id``, ``record_type`` and ``response_id`` (the record holding the payload) to ``read_warc`` output."""
    fields = col("fields")
    return entries_df.withColumns(
        {
            "page_id": fields[PAGE_ID_FIELD].try_cast("long"),
            "record_type": fields["warc-type"],
            "response_id": coalesce(fields["warc-refers-to"], fields["warc-record-id"]),
        }
    )


def resolve_revisits(
    records: DataFrame, payload_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join the revisit records in the output of ``with_page_fields`` to the responses they reference.

    Returns ``page_id``, the ``payload_cols``, ``record_type`` and ``refers_to`` for each response or revisit.
    A revisit gets the ``payload_cols`` of its response, and that page's id as ``refers_to``. These are null
    if the response is missing. ``records`` is scanned several times, so persist it first.
    """
    responses_df = records.where("record_type = 'response'")
    revisits_df = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    referenced_df = responses_df.join(
        revisits_df.select("response_id").distinct(), "response_id", "left_semi"
    )
    lookup_df = referenced_df.select(
        "response_id", *payload_cols, col("page_id").alias("refers_to")
    ).distinct()
    resolved_df = lookup_join(revisits_df, lookup_df, ["response_id"]).drop(
        "response_id"
    )
    return responses_df.select("page_id", *payload_cols, "record_type").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _encode_page_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(target_page: dict) -> str:
        name = f"{warc_date} {target_page['page_id']} {page['identity'].hex()} {target_page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload, original = page["text"], page["original"]
    is_revisit = original is not None and page["page_id"] not in (
        None,
        original["page_id"],
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD.title(): (
            None if page["page_id"] is None else str(page["page_id"])
        ),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = warc_date
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _fill_archive(records: Iterator[bytes], room: int, stream: BinaryIO) -> None:
    for record in records:
        stream.write(record)
        room -= len(record)
        if room <= 0:
            return


def _recover_file(folder: Folder, file_name: str) -> Iterator[Record | Gap]:
    try:
        file = folder.open(file_name)
    except FileNotFoundError:
        yield Gap(0, 0, "missing file")
        return
    with io.BufferedReader(file, _BUFFER_BYTES) as archive:
        yield from recover_records(archive)
