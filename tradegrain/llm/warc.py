"""Read and write WARC 1.1 records. Each record is a separate gzip member, so it can be read by byte range."""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DOUBLE_CRLF = b"\r\n\r\n"
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))

# Limits for coalescing range reads: the size of a request and the gap between neighbouring members.
_REQUEST_BYTES = 2**23
_GAP_BYTES = 2**16


class Record(NamedTuple):
    """A WARC record's headers and HTTP response body."""

    headers: dict[str, str]
    payload: bytes


def build_page_record(
    archive: str,
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit record that refers to it for the payload."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(archive, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                archive, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _serialize_record(
        headers, http_header + _DOUBLE_CRLF + (b"" if original else payload)
    )


def build_warcinfo_record(archive: str, date: str, file: str) -> bytes:
    """Build the warcinfo record that starts every file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(archive, file),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tradegrain\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_record(data: bytes) -> Record:
    """Parse an uncompressed response or revisit record and validate its framing."""
    raw_headers, _, body = data.partition(_DOUBLE_CRLF)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _DOUBLE_CRLF:
        raise ValueError("damaged WARC record")
    return Record(headers, body[:length].partition(_DOUBLE_CRLF)[2])


class GzipMemberWriter:
    """Appends gzip members to a stream and reports their byte ranges."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._level = level
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Write ``data`` as a new gzip member and return its offset and length."""
        compressor = zlib.compressobj(self._level, wbits=_GZIP_WBITS)
        length = self._stream.write(compressor.compress(data) + compressor.flush())
        self.size += length
        return self.size - length, length


class GzipMemberStore:
    """Reads and writes multi-member gzip files under a directory accessible to all executors."""

    def __init__(self, uri: str):
        # Map Hadoop's s3a and s3n schemes to PyArrow's s3.
        self._system, self._root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self._name, self._file = None, None

    @contextmanager
    def create(self, name: str, level: int) -> Iterator[GzipMemberWriter]:
        """Write to a hidden temporary file and rename it on success, so a failed task publishes no partial file."""
        directory, _, basename = f"{self._root}/{name}".rpartition("/")
        self._system.create_dir(directory)
        with self._system.open_output_stream(
            f"{directory}/.{basename}", compression=None, buffer_size=2**20
        ) as stream:
            yield GzipMemberWriter(stream, level)
        self._system.move(f"{directory}/.{basename}", f"{directory}/{basename}")

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Fetch one member with a range read and decompress it."""
        return zlib.decompress(self._fetch(file, offset, length), _GZIP_WBITS)

    def read_all(self, byte_ranges: Sequence[tuple[str, int, int]]) -> Iterator[bytes]:
        """Yield the decompressed members at sorted (file, offset, length) ranges, coalescing nearby reads."""
        requests: list[list] = []
        for file, offset, length in byte_ranges:
            previous_file, start, end, members = (
                requests[-1] if requests else (None, 0, 0, [])
            )
            if file == previous_file and start <= offset <= min(
                end + _GAP_BYTES, start + _REQUEST_BYTES
            ):
                requests[-1][2] = max(end, offset + length)
                members.append((offset - start, length))
            else:
                requests.append([file, offset, offset + length, [(0, length)]])
        for file, start, end, members in requests:
            data = memoryview(self._fetch(file, start, end - start))
            yield from (
                zlib.decompress(data[offset : offset + length], _GZIP_WBITS)
                for offset, length in members
            )

    def _fetch(self, file: str, offset: int, length: int) -> bytes:
        """Read a byte range, keeping the most recently used file open."""
        if file != self._name:
            self._name, self._file = file, self._system.open_input_file(
                f"{self._root}/{file}"
            )
        return self._file.read_at(length, offset)


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_VISIBLE_ASCII) if url else "about:blank"
