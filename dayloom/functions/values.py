"""Strict conversion of CSV text to typed values.

Spark's casts trim whitespace and accept values such as "1.", "yes" or "2024-3". Here the text must
match the target type's format exactly; anything else becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from dayloom.errors import SchemaMismatch
from dayloom.schemas import STRING

_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FLOAT_TYPES = ("float", "double")
_PATTERNS_BY_TYPE = {
    **dict.fromkeys(("byte", "short", "integer", "long"), r"-?[0-9]+"),
    **dict.fromkeys(_FLOAT_TYPES, _DECIMAL + r"(?:[eE][-+]?[0-9]+)?"),
    **dict.fromkeys(
        ("timestamp", "timestamp_ntz"), _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
    ),
    "decimal": _DECIMAL,
    "date": _DATE,
    "boolean": r"(?i:true|false)",
}


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, returning null if it is malformed, out of range or not finite."""
    if data_type == STRING:
        return text
    if data_type.typeName() not in _PATTERNS_BY_TYPE:
        raise SchemaMismatch(f"CSV fields cannot be read as {data_type.simpleString()}")
    value = text.try_cast(data_type.simpleString())
    is_valid = text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type.typeName()]}\z")
    if data_type.typeName() in _FLOAT_TYPES:
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)
