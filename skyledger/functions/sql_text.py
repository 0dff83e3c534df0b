"""Quoting helpers for SQL generated from configuration, such as view definitions and data tests."""

# Spark substitutes ${name} even inside quotes, so the dollar sign is written as a Unicode escape.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: object) -> str:
    return "NULL" if value is None else f"'{str(value).translate(_ESCAPES)}'"
