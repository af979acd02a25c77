"""Column expressions for line-oriented text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_LINE = r"(?!\z)((?:[^\r\n]+|\r(?!\n))*+)(?:\r?\n|\z)"


def split_lines(text: Column) -> Column:
    """Split text into an array of lines.

    LF and CRLF terminators are removed; a bare CR is treated as data. Empty lines are preserved,
    the final terminator is optional, and empty text yields an empty array.
    """
    return regexp_extract_all(text, lit(_LINE), 1)


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def count_line_feeds(text: Column) -> Column:
    """Count the LF characters in text."""
    return count_character(text, "\n")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def add_suffix(line: Column, suffix: str) -> Column:
    """Append `suffix` to a line."""
    return concat(line, lit(suffix))


def replace_if_contains(line: Column, substring: str, replacement: str) -> Column:
    """Replace the whole line with `replacement` if it contains the exact `substring`."""
    return when(line.contains(substring), replacement).otherwise(line)
