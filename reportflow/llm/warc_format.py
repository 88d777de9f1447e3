"""Encode WARC 1.1 records and recover intact records from corrupt archives.

An archive is a sequence of units: gzip members or uncompressed records. A unit is valid only if it passes
every check. After a failure, reading resumes at the next gzip header or version line that starts a valid unit,
and the skipped bytes are reported as one gap. A member may contain multiple records, for example when a whole
archive was compressed at once; its content is then recovered in the same way.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from reportflow.llm.gzip_member import GZIP_FORMAT, GZIP_MAGIC, GzipMember

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_UNIT_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_UNIT_START_BYTES = len(b"WARC/1.1\r\n")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGESTS = ("sha1", "sha256", "md5")
_READ_BYTES = 16 << 10
_MAX_HEADER_BYTES = 16 << 20


class Record(NamedTuple):
    """An intact record in the unit of ``length`` bytes at ``offset``. Header field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range outside any intact record, with the reason for its first validation failure."""

    offset: int
    length: int
    reason: str


class _CorruptUnitError(Exception):
    """Raised when a unit fails validation. Bytes before ``resume`` are already processed and are not rescanned."""

    def __init__(self, reason: str, resume_offset: int = 0):
        super().__init__(reason)
        self.resume = resume_offset


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    fields: Mapping[str, str | None], block: bytes, *, compress: bool = True
) -> bytes:
    """Encode one record, as a separate gzip member if ``compress`` is set. Fields set to ``None`` are omitted."""
    headers = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {_escape_field_value(value)}"
            for name, value in headers.items()
            if value is not None
        ),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, GZIP_FORMAT) if compress else record


def recover_records(
    archive: BinaryIO, max_record_bytes: int = 1 << 30
) -> Iterator[Record | Gap]:
    """Iterate over the records and gaps of a seekable archive, which together cover all of its bytes.

    Records and gaps within a gzip member share that member's offset and length. A truncated or corrupt member
    is reported as a gap, but records before the corruption are still returned, with zero length, if their
    block digest can be verified.

    Only one record is held in memory at a time. Records larger than ``max_record_bytes`` are reported as gaps.
    """
    return _scan_units(
        archive, archive.seek(0, io.SEEK_END), max_record_bytes, _read_unit
    )


def _scan_units(
    stream: BinaryIO, size: int, max_record_bytes: int, read_unit: Callable
) -> Iterator[Record | Gap]:
    offset, pending_gap = 0, None
    while offset < size:
        try:
            for entry in read_unit(stream, offset, size, max_record_bytes):
                if pending_gap:
                    yield pending_gap._replace(length=offset - pending_gap.offset)
                    pending_gap = None
                yield entry
            offset += entry.length
        except _CorruptUnitError as error:
            pending_gap = pending_gap or Gap(offset, 0, str(error))
            offset = _find_next_unit_start(stream, max(offset + 1, error.resume), size)
    if pending_gap:
        yield pending_gap._replace(length=size - pending_gap.offset)


def _escape_field_value(value: str) -> str:
    """Percent-encode control characters so that a field value cannot terminate its header line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)


def _find_next_unit_start(archive: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        archive.seek(start)
        if (
            match := _UNIT_START.search(archive.read(_READ_BYTES + _UNIT_START_BYTES))
        ) and match.start() < _READ_BYTES:
            return start + match.start()
    return size


def _read_unit(
    archive: BinaryIO, offset: int, size: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    archive.seek(offset)
    if archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC:
        return _read_member(GzipMember(archive, offset), offset, max_record_bytes)
    return _read_plain(archive, offset, size, max_record_bytes)


def _read_plain(
    stream: BinaryIO, offset: int, size: int, max_record_bytes: int
) -> Iterator[Record]:
    stream.seek(offset)
    fields, block = _parse_record(stream, size - offset, max_record_bytes)
    yield Record(offset, stream.tell() - offset, fields, block)


def _read_member(
    member: GzipMember, offset: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    entries = _scan_units(member.content(), member.size, max_record_bytes, _read_plain)
    if member.size and not member.damage:
        yield from (
            entry._replace(offset=offset, length=member.length) for entry in entries
        )
        return

    recovered_end = 0
    for entry in entries:
        # Skip a record that ends the member: it is the likeliest cause of a checksum mismatch, even if only
        # its header is corrupt.
        if (
            isinstance(entry, Record)
            and _parse_block_digest(entry.fields)
            and entry.offset + entry.length < member.size
        ):
            recovered_end = entry.offset + entry.length
            yield entry._replace(offset=offset, length=0)
    raise _CorruptUnitError(
        member.damage or "empty gzip member", member.offset_of(recovered_end)
    )


def _parse_block_digest(fields: dict[str, str]) -> tuple[str, str] | None:
    """Return the algorithm and value of the declared block digest, or ``None`` if it is missing or unsupported."""
    algorithm, _, digest = fields.get("warc-block-digest", "").lower().partition(":")
    return (algorithm, digest.rstrip("=")) if algorithm in _DIGESTS else None


def _parse_record(
    stream: BinaryIO, remaining_bytes: int, max_record_bytes: int
) -> tuple[dict[str, str], bytes]:
    if not _VERSION_LINE.fullmatch(stream.read(_UNIT_START_BYTES)):
        raise _CorruptUnitError("no version line")
    fields = _parse_fields(stream)
    if not all(name in fields for name in _MANDATORY_FIELDS):
        raise _CorruptUnitError("missing mandatory field")
    if (
        not re.fullmatch(r"[0-9]{1,18}", fields["content-length"])
        or int(fields["content-length"]) > remaining_bytes
    ):
        raise _CorruptUnitError("impossible content length")
    if int(fields["content-length"]) > max_record_bytes:
        raise _CorruptUnitError("oversized record")
    block = stream.read(int(fields["content-length"]))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptUnitError("wrong content length")
    if digest := _parse_block_digest(fields):
        algorithm, expected = digest
        actual = hashlib.new(algorithm, block).digest()
        if expected not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        ):
            raise _CorruptUnitError("block digest mismatch")
    return fields, block


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (raw_line := stream.readline(remaining_bytes)) != b"\r\n":
        line = raw_line.decode(errors="replace")
        remaining_bytes = remaining_bytes - len(raw_line)
        if not line.endswith("\r\n"):
            raise _CorruptUnitError("malformed header")
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as duplicate mandatory fields.
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise _CorruptUnitError("malformed header")
        fields[name] = value.strip(" \t\r\n")
    return fields
