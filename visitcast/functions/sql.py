"""Helpers for safely building SQL expression strings.

Operators define their expressions as SQL strings so that rules can be loaded from a settings file, and a
fifty-column projection takes one JVM call instead of hundreds.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the dollar sign because Spark applies ${...} variable substitution before parsing SQL.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | date | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Integral):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def literal_list(values: Iterable[str | float | date | None]) -> str:
    """Format values as comma-separated literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build `selectExpr` arguments from a mapping of column name to expression."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def alias_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build `agg` arguments from a mapping of column name to expression."""
    return [F.expr(expression) for expression in alias_exprs(expressions)]


def record(expressions: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field name to expression."""
    return f"struct({', '.join(alias_exprs(expressions))})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build an `inline` expression that explodes each input row into one row per record."""
    return f"inline(array({', '.join(map(record, records))}))"


def balanced_sum(terms: Iterable[str]) -> str:
    """Sum `terms` pairwise to keep the expression tree shallow for long sums."""
    terms = list(terms) or ["0D"]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return terms[0]


def bin_index(value: str, edges: Iterable[float], comparison: str = ">") -> str:
    """Compute the bin index by counting the `edges` for which the comparison is true. Nulls propagate."""
    return f"int({balanced_sum(f'int({value} {comparison} {literal(edge)})' for edge in edges)})"
