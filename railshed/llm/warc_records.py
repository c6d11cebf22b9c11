"""Parse and serialise WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# Maps column names to the common WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_COLUMN_BY_HEADER = {name.lower(): column for column, name in FIELDS.items()}

# A gzip header with the conventional "sl" extra field, which holds the member's compressed and uncompressed sizes.
_GZIP_MAGIC = b"\x1f\x8b"
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SIZE_FIELD = b"\x0c\x00sl\x08\x00"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_STEP = 512
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


class _ArchiveStream:
    """A stream over a byte range of an archive that decompresses only as much as is requested."""

    def __init__(self, file: BinaryIO, start: int, end: int | None):
        self._file = file
        self._end = file.seek(0, 2) if end is None else end
        file.seek(0)
        self._gzip = file.read(2) == _GZIP_MAGIC
        file.seek(start)
        self._inflater = None
        self._member_start = start
        self._member_end = start
        self._member_read, self._member_length = 0, -1
        self._pending = b""

    def _start_member(self) -> None:
        start = self._file.tell()
        header = self._file.read(_SIZED_HEADER_BYTES)
        self._file.seek(start)
        magic, extra_field, compressed_size, uncompressed_size = struct.unpack(
            _SIZED_HEADER, header.ljust(_SIZED_HEADER_BYTES)
        )
        has_sizes = (magic, extra_field) == (_WITH_EXTRA, _SIZE_FIELD)
        self._member_start, self._member_end = start, start + compressed_size
        self._member_read, self._member_length = 0, (
            uncompressed_size if has_sizes else -1
        )
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def _more(self, max_bytes: int) -> bytes:
        if not self._gzip:
            return self._file.read(min(max_bytes, self._end - self._file.tell()))
        while self._inflater or self._file.tell() < self._end:
            if not self._inflater:
                self._start_member()
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, max_bytes)
            self._member_read += len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not data and not compressed:
                raise WarcError("the archive is cut off")
            if data:
                return data
        return b""

    def _offset_of(self, buffered: bytes) -> int | None:
        if not self._gzip:
            return self._file.tell() - len(buffered)
        return self._member_start if self._member_read == len(buffered) else None

    def header(self) -> tuple[bytes, int | None] | None:
        """Return the next record's raw header and file offset, or None after the last record."""
        while not (
            separator := _BLANK_LINE.search(pending := self._pending.lstrip(b"\r\n"))
        ):
            chunk = self._more(max(_HEADER_STEP, len(pending)))
            if not chunk and not pending:
                return None
            if not chunk or len(pending) > _MAX_HEADER_BYTES:
                raise WarcError("a record's header does not end")
            self._pending = pending + chunk
        self._pending = pending[separator.end() :]
        return pending[: separator.start()], self._offset_of(pending)

    def chunks(self, length: int) -> Iterator[bytes]:
        """Yield exactly ``length`` bytes in chunks of bounded size."""
        while length:
            data = self._pending or self._more(min(length, 64 * _READ_BYTES))
            if not data:
                raise WarcError("the archive is cut off")
            data, self._pending = data[:length], data[length:]
            length -= len(data)
            yield data

    def skip(self, length: int) -> None:
        """Skip a record's content block, seeking if the archive is uncompressed or the gzip member declares its size."""
        remaining = length - len(self._pending)
        ends_member = (
            self._inflater
            and self._member_length - self._member_read == remaining + len(b"\r\n\r\n")
        )
        if remaining > 0 and (ends_member or not self._gzip):
            end = self._member_end if self._gzip else self._file.tell() + remaining
            if end > self._end:
                raise WarcError("the archive is cut off")
            self._file.seek(end)
            self._inflater, self._pending = None, b""
        else:
            for _ in self.chunks(length):
                pass


def _parse_header(header: bytes) -> dict:
    version, *lines = re.split(
        r"\r?\n", re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    )
    record, extra_headers = dict.fromkeys(FIELDS), {}
    for line in lines:
        name, _, value = (part.strip(" \t") for part in line.partition(":"))
        if column := _COLUMN_BY_HEADER.get(name.lower()):
            record[column] = value
        else:
            extra_headers[name] = (
                f"{extra_headers[name]}, {value}" if name in extra_headers else value
            )
    if (
        not version.startswith("WARC/")
        or not (record["content_length"] or "").isdecimal()
    ):
        raise WarcError("a record lacks its version line or its length")
    return record | {
        "content_length": int(record["content_length"]),
        "headers": extra_headers,
    }


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict], bool],
    with_content: bool,
    start: int = 0,
    end: int | None = None,
) -> Iterator[dict]:
    """Yield the records whose header satisfies ``predicate``, skipping the content blocks of all others.

    Each record contains the ``FIELDS`` keys, with any other header fields in ``headers``. ``with_content`` adds
    ``http_head`` (None unless the block is an HTTP message) and the raw ``payload`` after it, as transferred.

    A record's file ``offset`` is None if it starts partway through a gzip member. Any other offset can be
    used as the ``start`` or ``end`` of a later read.
    """
    stream = _ArchiveStream(file, start, end)
    for header, offset in iter(stream.header, None):
        record = _parse_header(header) | {"offset": offset}
        is_match = predicate(record)
        if is_match and with_content:
            block = b"".join(stream.chunks(record["content_length"]))
            is_http = (
                (record["content_type"] or "").lower().startswith("application/http")
            )
            separator = _BLANK_LINE.search(block) if is_http else None
            record["http_head"] = (
                block[: separator.start()].decode("latin-1") if separator else None
            )
            record["payload"] = block[separator.end() :] if separator else block
        else:
            stream.skip(record["content_length"])
        if is_match:
            yield record


def format_record(record: Mapping, compress: bool = True) -> bytes:
    """Serialise a record of the form yielded by :func:`read_records`. Null fields are omitted."""
    http_head = record.get("http_head")
    block = (b"" if http_head is None else f"{http_head}\r\n\r\n".encode("latin-1")) + (
        record.get("payload") or b""
    )
    fields = {name: record.get(column) for column, name in FIELDS.items()}
    fields |= dict(record.get("headers") or ()) | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "".join(
        line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for line in lines
    )
    data = b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])
    if not compress:
        return data
    body = zlib.compress(data, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(data), len(data)
    )
    return (
        struct.pack(
            _SIZED_HEADER,
            _WITH_EXTRA,
            _SIZE_FIELD,
            _SIZED_HEADER_BYTES + len(body),
            len(data),
        )
        + body
    )
