"""Metadata from the first bytes of a gzip file that Spark's text reader doesn't expose.

Spark silently drops the byte-order mark (BOM) and ignores the file name in the gzip header, which
each part of a restored log file uses to record its source file and line offset.
"""

import codecs
import re
import zlib
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from dayloom.sources.storage import open_folder

_HEADER_TYPE = pa.struct(
    {"source_name": pa.string(), "lines_before": pa.int64(), "marked": pa.bool_()}
)
_LINEAGE_HEADER_PATTERN = re.compile(
    rb"(?s)\x1f\x8b\x08\x08.{6}dayloom:([^:\0]*):([0-9]{1,18})\0"
)
_HEAD_BYTES = 2**14


def encode_lineage_name(source_name: str, line_offset: int) -> str:
    """Encode a part's source file and line offset as a gzip header file name."""
    return f"dayloom:{quote(source_name, safe='')}:{line_offset}"


def gzip_header_column() -> Column:
    """Return a struct of source_name, lines_before and marked (whether the file has a BOM).

    Must be selected directly on a scan of gzip files.
    """

    @arrow_udf("source_name string, lines_before bigint, marked boolean")
    def read_headers(uris: pa.Array) -> pa.Array:
        encoded_uris = uris.dictionary_encode()
        return pa.array(
            map(_read_gzip_header, encoded_uris.dictionary.to_pylist()), _HEADER_TYPE
        ).take(encoded_uris.indices)

    return read_headers(col("_metadata.file_path"))


def _read_gzip_header(uri: str) -> tuple[str | None, int, bool]:
    """Return the source name, line offset and BOM flag of a gzip file.

    Returns defaults for corrupt files, which the main read will report, and for filesystems
    that Arrow doesn't support.
    """
    folder, _, file_name = unquote(uri).rpartition("/")
    try:
        with open_folder(folder).open_input_stream(
            file_name, compression=None
        ) as stream:
            header_bytes = stream.read(_HEAD_BYTES)
        has_bom = (
            zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(header_bytes, 3)
            == codecs.BOM_UTF8
        )
    except (pa.ArrowInvalid, zlib.error):
        return None, 0, False
    lineage_match = _LINEAGE_HEADER_PATTERN.match(header_bytes)
    return (
        (unquote(lineage_match[1]), int(lineage_match[2]), has_bom)
        if lineage_match
        else (None, 0, has_bom)
    )
