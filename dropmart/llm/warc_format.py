"""Serialize and parse WARC 1.1 records and dictionary-compressed ``.warc.zst`` files.

A file starts with a skippable Zstandard frame that holds the dictionary. Each record follows in
its own frame, so it can be read given only the dictionary and its offset.
"""

import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# The magic numbers of Zstandard's sixteen skippable frames, and the one that marks a dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

EMPTY_FRAME = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_MAGIC_RANGE[0], 0)

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """A record's header fields and content block, with the byte offset and length of its frame."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def serialize_message(
    start_line: str, fields: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message, omitting header fields whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse the output of :func:`serialize_message` into header fields and a body."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name: value.strip(" ") for name, _, value in fields}, body


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one uncompressed WARC record."""
    return (
        serialize_message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, which holds the compressed dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed))
        + compressed
    )


def read_records(archive: memoryview) -> Iterator[WarcRecord]:
    """Yield the records in an archive. Raise an error if it is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic not in _SKIPPABLE_MAGIC_RANGE:
            data, end = _read_frame(archive, offset, decompressor)
            fields, body = parse_message(data)
            yield WarcRecord(
                fields, body[: int(fields["Content-Length"])], offset, end - offset
            )
        else:
            end = offset + len(EMPTY_FRAME) + size
            if magic == _DICTIONARY_MAGIC:
                decompressor = _make_decompressor(bytes(archive[end - size : end]))
        offset = end


def _make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(
    archive: memoryview, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        chunk = archive[offset : offset + _READ_BYTES]
        if not chunk:
            raise ValueError("The archive ends in the middle of a record.")
        parts.append(stream.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)
