"""Encode WARC records (ISO 28500) as gzip members and stream them back with bounded memory."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

MAX_RECORD_BYTES = 1 << 30

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")


class FramingError(ValueError):
    """Raised when the input is not a well-formed WARC record."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record or a read error (`problem`), with the `offset` of its gzip member."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_to_hex(digest: str) -> str | None:
    """Convert a labelled base32 or base16 digest to plain hex, or None if it cannot be parsed."""
    algorithm, _, value = digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return bytes.fromhex(value).hex()
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    except ValueError:
        return None


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member with its length and block digest, omitting null headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, level=4, wbits=_GZIP_WBITS
    )


class _GzipMember(io.RawIOBase):
    """A reader that lazily decompresses the gzip member at the stream's current position."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _READ_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise FramingError("truncated")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def read_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Yield an archive's records and verify their digests, holding one record in memory at a time.

    Corruption is reported as a record with `problem` set; reading resumes at the next gzip member.
    """
    recovering = False
    while stream.read(1):
        offset = stream.seek(-1, io.SEEK_CUR)
        member = io.BufferedReader(_GzipMember(stream))
        try:
            lookahead = member.peek(1)
            while lookahead:
                record = _read_record(member, offset, max_bytes)
                # At the end of the member, peeking verifies its checksum before the record is yielded.
                lookahead = member.peek(1)
                recovering = False
                yield record
        except (zlib.error, FramingError) as error:
            if not recovering:
                yield WarcRecord(
                    offset,
                    problem=str(error) if type(error) is FramingError else "gzip",
                )
            recovering = True
            _seek_member(stream, offset + 1)


def _seek_member(stream: BinaryIO, position: int) -> None:
    """Seek to the first gzip magic number at or after `position`, or to EOF if there is none."""
    stream.seek(position)
    while len(chunk := stream.read(_READ_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            stream.seek(magic_index - len(chunk), io.SEEK_CUR)
            return
        stream.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)


def _read_record(member: io.BufferedReader, offset: int, max_bytes: int) -> WarcRecord:
    if not member.readline(_READ_BYTES).startswith(b"WARC/"):
        raise FramingError("version")
    raw_headers = bytearray()
    while (line := member.readline(_MAX_HEADER_BYTES - len(raw_headers))).rstrip(
        b"\r\n"
    ):
        raw_headers += line
    headers = _parse_headers(raw_headers)
    length = headers.get("content-length", "")
    if not line or not length.isdecimal():
        raise FramingError("headers")
    if float(length) > max_bytes:
        raise FramingError("too_long")
    block = member.read(int(length))
    if member.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise FramingError("content_length")

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_head.partition(b"\n")[2])
    return WarcRecord(
        offset,
        headers,
        http_headers,
        payload,
        _find_digest_mismatch(headers, block, payload),
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining folded lines and repeated headers."""
    headers, name = {}, None
    for line in raw_headers.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        elif ":" in line:
            name, value = (part.strip() for part in line.split(":", 1))
            name = name.lower()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _find_digest_mismatch(
    headers: dict[str, str], block: bytes, payload: bytes
) -> str | None:
    contents = {"block": block}
    # Revisit, truncated and segmented records lack the full payload that their digest covers.
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers.get("warc-type") != "revisit" and not is_partial:
        contents["payload"] = payload
    for name, content in contents.items():
        expected_digest = headers.get(f"warc-{name}-digest", "")
        algorithm = expected_digest.partition(":")[0].lower()
        if algorithm in _DIGEST_ALGORITHMS:
            if hashlib.new(algorithm, content).hexdigest() != digest_to_hex(
                expected_digest
            ):
                return f"{name}_digest"
    return None
