"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 4096
_VERSION_PATTERN = re.compile(rb"WARC/1\.\d\r\n")


class Record(NamedTuple):
    """A record's header fields (keyed by lowercase name), content block and next record offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def serialize_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record to bytes. Header values must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *map(": ".join, fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def read_record_at(
    file: BinaryIO, offset: int, file_size: int, gzipped: bool
) -> Record | None:
    """Read the record at `offset`, or return None if no well-formed record starts there."""
    file.seek(offset)
    if not gzipped:
        return _parse_record(file, file_size)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (compressed := file.read(_READ_BYTES)):
            chunks.append(decompressor.decompress(compressed))
    except zlib.error:
        return None
    member = b"".join(chunks)
    record = decompressor.eof and _parse_record(io.BytesIO(member), len(member))
    if not record or record.successor != len(member):
        return None
    return Record(
        record.fields, record.block, file.tell() - len(decompressor.unused_data)
    )


def extract_payload(record: Record) -> bytes:
    """Return a record's content block, stripping the headers if it is an HTTP message."""
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    return record.block.partition(BLANK_LINE)[2] if is_http else record.block


def _parse_record(file: BinaryIO, file_size: int) -> Record | None:
    if not _VERSION_PATTERN.fullmatch(file.read(len(b"WARC/1.1\r\n"))):
        return None
    fields, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        fields[name := name.lower()] = value.strip()
    length = fields.get("content-length", "")
    if not (
        length.isdecimal()
        and len(length) < 20
        and int(length) <= file_size - file.tell()
    ):
        return None
    block = file.read(int(length))
    return (
        Record(fields, block, file.tell())
        if file.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )
