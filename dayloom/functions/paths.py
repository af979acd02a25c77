"""Conversion between object names and filesystem-safe paths.

Object stores allow arbitrary names, but file systems don't: ".." traverses to the parent, a path
can't be both a file and a folder, and Spark ignores names starting with "_" or ".". Unsafe names
are therefore percent-encoded with a marker prefix on write, and decoded on read.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

_ENCODING_MARKER = "%%"
_CONTINUATION_MARKER = f"{_ENCODING_MARKER}/{_ENCODING_MARKER}"
_PLAIN_FOLDERS = r"(?:[A-Za-z0-9][\w -]{0,200}/)*+"
_PLAIN_FILE = r"[A-Za-z0-9][\w .-]{0,200}\.[A-Za-z0-9]{1,16}"


def object_path(bucket: Column, name: Column) -> Column:
    """Build a path from a bucket and an object name, returning null if either is null."""
    return concat(bucket, lit("/"), name)


def top_folder(name: Column) -> Column:
    """Return the first path segment, or the whole name if it has no slash."""
    return substring_index(name, "/", 1)


def is_plain_file_name(name: Column) -> Column:
    """Check whether a file name is safe for Spark to read without encoding."""
    return name.rlike(rf"\A{_PLAIN_FILE}\z")


def encode_path(path: Column) -> Column:
    """Encode an object path as a relative file path, leaving safe paths unchanged."""
    pattern = rf"(?s)\A({_PLAIN_FOLDERS})(.*)"
    prefix = regexp_extract(path, pattern, 1)
    remainder = regexp_extract(path, pattern, 2)
    encoded = replace(url_encode(remainder), lit("._"), lit(".%5F"))
    segmented = regexp_replace(encoded, r".{200}(?=.)", f"$0{_CONTINUATION_MARKER}")
    encoded_path = concat(prefix, lit(_ENCODING_MARKER), segmented)
    return when(is_plain_file_name(remainder), path).otherwise(encoded_path)


def decode_path(path: Column) -> Column:
    """Reverse `encode_path`, leaving paths without the encoding marker unchanged."""
    pattern = rf"\A({_PLAIN_FOLDERS}){_ENCODING_MARKER}(.*)\z"
    encoded = replace(regexp_extract(path, pattern, 2), lit(_CONTINUATION_MARKER))
    decoded = concat(regexp_extract(path, pattern, 1), try_url_decode(encoded))
    return coalesce(when(path.rlike(pattern), decoded), path)
