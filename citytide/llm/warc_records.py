"""Parse and serialize WARC 1.1 records (ISO 28500), reading blocks lazily and writing one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# A gzip header with one extra field, "sl" (skip lengths), holding the member length and the record length.
# It lets a reader skip a member without decompressing it. Other gzip readers ignore the field.
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MEMBER_PREFIX = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD_PREFIX = b"\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEADER_BYTES = (
    len(_GZIP_MEMBER_PREFIX) + len(_SKIP_FIELD_PREFIX) + _UINT32_PAIR.size
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_CHUNK_BYTES = 512
_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}

# Headers keyed by lowercase name, and a lazy block reader that is valid only until the iterator advances.
Record = tuple[dict[str, str], Callable[[], bytes]]


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, malformed or inconsistent with its headers."""


def payload_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize one record, omitting null headers and percent-encoding control characters in the rest."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                line if line.isprintable() else line.translate(_ESCAPED_CONTROLS)
                for line in lines
            ),
        ]
    )
    record = b"".join(
        [header_text.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )
    if not compress:
        return record
    compressed = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    skip_lengths = _UINT32_PAIR.pack(
        _MEMBER_HEADER_BYTES + len(compressed) + _UINT32_PAIR.size, len(record)
    )
    return b"".join(
        [
            _GZIP_MEMBER_PREFIX,
            _SKIP_FIELD_PREFIX,
            skip_lengths,
            compressed,
            _UINT32_PAIR.pack(zlib.crc32(record), len(record)),
        ]
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, plain or gzipped.

    A block is loaded and decoded only on request. Skipped blocks are not decompressed either, unless the file
    is gzipped without skip lengths, in which case that is the only way to find the next record.
    """
    while member_header := stream.read(_MEMBER_HEADER_BYTES):
        if not (
            member_header.startswith(_GZIP_MEMBER_PREFIX[:4])
            and member_header[len(_GZIP_MEMBER_PREFIX) : -_UINT32_PAIR.size]
            == _SKIP_FIELD_PREFIX
        ):
            stream.seek(-len(member_header), io.SEEK_CUR)
            yield from _read_sequential_records(
                gzip.GzipFile(fileobj=stream, mode="rb")
                if member_header[:2] == _GZIP_MAGIC
                else stream
            )
            return
        member_length, _ = _UINT32_PAIR.unpack(member_header[-_UINT32_PAIR.size :])
        end_offset = stream.tell() + member_length - len(member_header)
        yield _read_gzip_member(stream, member_header, end_offset)
        stream.seek(end_offset - 1)
        _read_exactly(stream, 1)


def _read_gzip_member(
    stream: BinaryIO, member_header: bytes, end_offset: int
) -> Record:
    """Parse the WARC headers in the gzip member that begins with ``member_header``, deferring the block read."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    decompressed = decompressor.decompress(member_header)
    while _HEADER_TERMINATOR not in decompressed and (
        chunk := _read_exactly(
            stream, min(_HEADER_CHUNK_BYTES, end_offset - stream.tell())
        )
    ):
        decompressed += decompressor.decompress(chunk)
    raw_headers, _, block_prefix = decompressed.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(raw_headers)

    def read_block() -> bytes:
        body = block_prefix + decompressor.decompress(
            _read_exactly(stream, end_offset - stream.tell())
        )
        return _read_exactly(io.BytesIO(body), int(headers["content-length"]))

    return headers, read_block


def _read_sequential_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        header_lines = []
        while line.strip():
            header_lines.append(line)
            line = stream.readline()
        if header_lines:
            headers = _parse_headers(b"".join(header_lines))
            length, block_offset = int(headers["content-length"]), stream.tell()
            yield headers, lambda length=length: _read_exactly(stream, length)
            stream.seek(block_offset + length)
            _read_exactly(stream, 1)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.rstrip("\r\n").split("\n")
    headers = {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"not a WARC record: {raw_headers[:80]!r}")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(max(length, 0))
    if len(content) != length:
        raise CorruptArchiveError("the file ends inside a record")
    return content


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the block with any HTTP headers stripped. Transfer and content encodings are not decoded."""
    return (
        block.partition(_HEADER_TERMINATOR)[2]
        if headers.get("content-type", "").startswith("application/http")
        else block
    )
