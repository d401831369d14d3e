"""SQL expressions for string columns."""

from visitcast.columns import NOT_SET
from visitcast.functions.sql import literal

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_BACKSLASH = literal("\\")
_QUOTE = literal('"')


def null_if_not_set(text: str) -> str:
    """Replace the export's missing-value placeholder with null."""
    return f"nullif({text}, {literal(NOT_SET)})"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a finite double, or null if invalid. A plain cast would accept 'NaN' or '1d'."""
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE {literal(_DECIMAL_NUMBER)} AND abs({number}) < double('inf'), {number}, NULL)"


def contains_flag(text: str, substring: str | None) -> str:
    """Return 1 if `text` contains `substring`, otherwise 0 (including when either is null)."""
    return f"if(contains({text}, {literal(substring)}), 1, 0)"


def format_string_array(array_expr: str) -> str:
    """Format a string array as `["a", NULL, "b"]`, escaping quotes and backslashes."""
    escaped = f"replace(item, {_BACKSLASH}, {_BACKSLASH} || {_BACKSLASH})"
    escaped = f"replace({escaped}, {_QUOTE}, {_BACKSLASH} || {_QUOTE})"
    items = f"transform({array_expr}, item -> {_QUOTE} || {escaped} || {_QUOTE})"
    return f"'[' || array_join({items}, ', ', 'NULL') || ']'"
