"""Column expressions for parsing and formatting CSV.

Fields are comma-delimited. A leading double quote opens a quoted field, in which commas and line
breaks are literal and a doubled quote is an escaped quote. Other quotes, backslashes and text
after a closing quote are literal. Records end at an unquoted LF or CRLF; empty lines are skipped.

Spark's CSV reader applies one header to all files, repairs stray quotes heuristically and can't
report why a file is malformed. These regexes avoid those limitations and still run in the JVM.
None of them backtracks, so they use linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    transform,
    when,
)

from dayloom.functions.text import BYTE_ORDER_MARK, count_character, count_line_feeds

_INSIDE_QUOTES = r'(?>[^"]*)(?:""[^"]*)*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?>[^,\n]*)'
_STANDARD_FIELD = rf'(?>"{_INSIDE_QUOTES}"|[^",\r\n]*)'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n])"{_INSIDE_QUOTES}"?|"|\r(?!\n))++'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
_NEEDS_QUOTES = rf'[",\r\n{BYTE_ORDER_MARK}]'

# Matches a field and its trailing comma. A quoted field with no embedded quotes (the common case)
# is captured already unquoted; any other field is captured verbatim.
_NEXT_FIELD = rf'\G(?:"(?=[^"]*+",))?+((?<=")[^"]*+|{_FIELD})"?+,'


def split_records(text: Column) -> Column:
    """Split text into an array of raw records, keeping quotes and removing record terminators.

    An unclosed quote extends its record to the end of the text.
    """
    return regexp_extract_all(text, lit(_RECORD), 0)


def locate_records(text: Column) -> Column:
    """Split text into an array of (first_line, raw_record), with 1-based physical line numbers."""
    trimmed = regexp_replace(text, r"\r?\n\z", "")
    records = regexp_extract_all(
        trimmed, lit(rf"(?!\z)((?:{_RECORD})?+)(?:\r?\n|\z)"), 1
    )
    # Pad each record with one null per continuation line so array positions match line numbers.
    by_line = flatten(
        transform(
            records,
            lambda record: resize_fields(array(record), count_line_feeds(record) + 1),
        )
    )
    numbered = transform(
        by_line,
        lambda record, i: struct(
            (i + 1).alias("first_line"), record.alias("raw_record")
        ),
    )
    return F.filter(numbered, lambda line: line["raw_record"] != "")


def first_record_length(text: Column) -> Column:
    """Return the leading record's length including its terminator, or null if unterminated."""
    return nullifzero(length(regexp_extract(text, rf"\A{_RECORD}\r?\n", 0)))


def has_balanced_quotes(text: Column) -> Column:
    """Check that every quoted field in one or more records is closed."""
    return text.rlike(rf'\A(?:[^"]+|(?<![^,\n])"{_INSIDE_QUOTES}"|(?<=[^,\n])")*+\z')


def fits_width(text: Column, width: Column) -> Column:
    """Check that every record has balanced quotes and at most `width` fields."""
    pattern = rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,COMMAS}}+(?:\n|\z))*+\z"
    return rlike(text, _format_width_pattern(pattern, width))


def count_fields(record: Column) -> Column:
    """Count the fields in a record with balanced quotes."""
    without_quoted_text = regexp_replace(record, rf'"(?<![^,]"){_INSIDE_QUOTES}"', "")
    return count_character(without_quoted_text, ",") + 1


def split_header(record: Column) -> Column:
    """Split a header with balanced quotes into unquoted names, preserving empty names."""
    return transform(_split_fields(record), _unquote)


def split_fields(record: Column) -> Column:
    """Split a record with balanced quotes into unquoted values; empty fields become null."""
    return transform(
        _split_fields(record), lambda field: when(field != "", _unquote(field))
    )


def resize_fields(fields: Column, width: Column) -> Column:
    """Truncate or null-pad an array to `width` elements."""
    return F.slice(
        concat(fields, array_repeat(lit(None).cast("string"), width)), 1, width
    )


def quote(value: Column) -> Column:
    """Format a value as a CSV field, quoting and escaping it if needed."""
    quote_char = lit('"')
    quoted = concat(quote_char, replace(value, quote_char, lit('""')), quote_char)
    return when(value.rlike(_NEEDS_QUOTES), quoted).otherwise(value)


def format_record(fields: Column) -> Column:
    """Format an array of values as a CSV record, quoting only where needed.

    A single empty field is written as two quotes, since an empty line would be skipped on read.
    """
    record = array_join(transform(fields, quote), ",", "")
    return regexp_replace(record, r"\A\z", '""')


def resize_record(record: Column, width: Column) -> Column:
    """Truncate or pad a record with balanced quotes to `width` fields, returning standard CSV.

    If the first `width` fields are already standard CSV, they are copied without unquoting.
    """
    pattern = rf"\A{_STANDARD_FIELD}(?:,{_STANDARD_FIELD}){{COMMAS}}+(?![^,])"
    verbatim = get(
        regexp_extract_all(record, _format_width_pattern(pattern, width), 0), 0
    )
    return coalesce(verbatim, format_record(resize_fields(split_fields(record), width)))


def _format_width_pattern(pattern: str, width: Column) -> Column:
    """Replace the COMMAS placeholder with the delimiter count for `width` fields."""
    return replace(lit(pattern), lit("COMMAS"), (width - 1).cast("string"))


def _split_fields(record: Column) -> Column:
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
