"""Strict charset decoding: invalid input yields null rather than replacement characters.

UTF-8 is validated with a Spark built-in. Japanese charsets use Python codecs, because Spark only
supports them through session-wide legacy configs and then fails the task on an invalid byte.
"""

import codecs
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, try_validate_utf8

from dayloom.schemas import STRING, optional

UTF_8 = "utf-8"
SHIFT_JIS = "shift_jis"
WINDOWS_31J = "windows-31j"

_DECODED_SCHEMA = optional(charset=STRING, text=STRING)

# Python's cp932 codec maps the undefined single bytes 0x80, 0xA0 and 0xFD-0xFF to these characters.
_NOT_IN_WINDOWS_31J = re.compile("[\x80\uf8f0-\uf8f3]")


def decode(content: Column, charset: str) -> Column:
    """Decode bytes using `charset`, returning null if any byte is invalid."""
    if _get_codec_name(charset) == UTF_8:
        return try_validate_utf8(content.cast("string"))
    return decode_with_fallback(content, [charset])["text"]


def decode_with_fallback(content: Column, charsets: Sequence[str]) -> Column:
    """Return a struct (charset, text) for the first charset that decodes all bytes, or nulls."""
    candidates = [(charset, _get_codec_name(charset)) for charset in charsets]

    def decode_value(data: bytes | None) -> tuple[str | None, str | None]:
        for charset, codec in candidates if data is not None else ():
            try:
                text = data.decode(codec)
            except UnicodeDecodeError:
                continue
            if codec != "cp932" or not _NOT_IN_WINDOWS_31J.search(text):
                return charset, text
        return None, None

    @arrow_udf(_DECODED_SCHEMA)
    def decode_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.struct([("charset", pa.string()), ("text", pa.string())])
        return pa.array([decode_value(data) for data in batch.to_pylist()], result_type)

    return decode_batch(content.cast("binary"))


def _get_codec_name(charset: str) -> str:
    return "cp932" if charset.lower() == WINDOWS_31J else codecs.lookup(charset).name
