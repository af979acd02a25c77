"""Quoting for SQL identifiers and string literals."""


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote a string for SQL that doesn't support bind parameters, such as a LOCATION clause."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
