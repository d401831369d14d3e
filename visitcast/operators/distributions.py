"""How the values of columns are distributed: counts, moments, exact quantiles and histograms.

Many columns are handled in one pass by turning each row into *cells* (column_name, number, text).
Equal cells are counted on the map side, so a value that fills a third of a column is shuffled once
per task, and everything after that works on distinct values.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from visitcast.functions.sql import literal_list, alias_exprs, alias_columns, quoted
from visitcast.functions.text import null_if_not_set
from visitcast.operators.ranking import with_running_totals

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
HAS_VALUE = "(number IS NOT NULL OR text IS NOT NULL)"

# Aggregates over the value counts of one column.
COLUMN_COUNT_AGGS = {
    "rows": "sum(row_count)",
    "missing": f"sum(if({HAS_VALUE}, 0, row_count))",
    "distinct_values": f"count_if({HAS_VALUE})",
    "top_count": f"max(if({HAS_VALUE}, row_count, 0))",
    "zeros": "sum(if(number = 0, row_count, 0))",
}

# The type that a column is unpivoted as -> its cells' number and text.
_CELL_EXPRS_BY_TYPE = {
    "double": ("value", "string(NULL)"),
    # Huge integers that share a double are told apart by their text.
    "bigint": (
        "double(value)",
        f"if(abs(double(value)) < {2**53}, NULL, string(value))",
    ),
    "string": ("double(NULL)", null_if_not_set("value")),
}


@dataclass(frozen=True)
class ColumnSummary:
    """The statistics of one numeric column. Without values, all but `rows` are 0."""

    rows: int
    values: int
    mean: float
    std: float
    low: float
    high: float

    @property
    def is_constant(self) -> bool:
        return self.low == self.high

    def lacks_under(self, percent: float) -> bool:
        """Whether strictly less than `percent` of the rows are null."""
        return 100 * (self.rows - self.values) < percent * self.rows

    def lacks_over(self, percent: float) -> bool:
        """Whether strictly more than `percent` of the rows are null."""
        return 100 * (self.rows - self.values) > percent * self.rows


def unpivot_exprs(rows: DataFrame, values: Mapping[str, str], *kept: str) -> DataFrame:
    """One row per input row and entry of `values`: the `kept` columns, `place`, `column_name` and `value`.

    The values go through an array. `stack` or an aggregate per column would generate code for each one,
    and on a wide table that outgrows what the JVM is willing to compile.
    """
    spread = rows.selectExpr(
        *kept, f"posexplode(array({', '.join(values.values())})) AS (place, value)"
    )
    return spread.selectExpr(
        "*", f"array({literal_list(values)})[place] AS column_name"
    )


def as_doubles(columns: Iterable[str]) -> dict[str, str]:
    return {name: f"double({quoted(name)})" for name in columns}


def summarise_columns(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    """The summaries of numeric columns, from one aggregate that returns one row for each."""
    summaries = dict.fromkeys(columns, ColumnSummary(0, 0, 0.0, 0.0, 0.0, 0.0))
    if not columns:
        return summaries
    statistics = "struct(count(*), count(value), avg(value), stddev_samp(value), min(value), max(value))"
    by_column = (
        unpivot_exprs(rows, as_doubles(summaries))
        .groupBy("place")
        .agg(F.expr(statistics))
    )
    for name, (_, (count, values, *found)) in zip(
        list(summaries), sorted(by_column.collect())
    ):
        mean, std, low, high = (statistic or 0.0 for statistic in found)
        # Summing equal values can leave a trace of floating-point error, which would pass for spread.
        mean, std = (low, 0.0) if low == high else (mean, std)
        summaries[name] = ColumnSummary(count, values, mean, std, low, high)
    return summaries


def classify_data_type(data_type: DataType) -> str:
    """'number', 'boolean', 'date' or 'text'."""
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, BooleanType):
        return "boolean"
    return (
        "date"
        if isinstance(data_type, (DateType, TimestampType, TimestampNTZType))
        else "text"
    )


def category_string_expr(name: str) -> str:
    """A categorical column as text, with null for the export's missing marker."""
    return null_if_not_set(f"string({quoted(name)})")


def unpivot_columns(rows: DataFrame, columns: Sequence[str], *kept: str) -> DataFrame:
    """One row per input row and column: the `kept` columns, `column_name`, `number` and `text`.

    Columns of like type are unpivoted together. Each group reads its own columns, so none is read twice.
    """
    schema, parts = rows.schema, []
    for carrier, (number, text) in _CELL_EXPRS_BY_TYPE.items():
        values = {
            name: f"{carrier}({quoted(name)})"
            for name in columns
            if _get_unpivot_type(schema[name].dataType) == carrier
        }
        if values:
            spread = unpivot_exprs(rows, values, *kept)
            parts.append(
                spread.selectExpr(
                    "* EXCEPT (place, value)", f"{number} AS number", f"{text} AS text"
                )
            )
    return reduce(lambda left, right: left.unionByName(right), parts)


def _get_unpivot_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return "double" if isinstance(data_type, NumericType) else "string"


def with_placeholder_rows(
    unpivoted_rows: DataFrame, columns: Sequence[str], *values: str
) -> DataFrame:
    """Add a row of nulls, but for `values`, per column, so that a report lists it even for an empty table."""
    one_row = unpivoted_rows.sparkSession.range(1, numPartitions=1)
    blanks = one_row.selectExpr(
        *values, f"explode(array({literal_list(columns)})) AS column_name"
    )
    return unpivoted_rows.unionByName(blanks, allowMissingColumns=True)


def value_counts(
    rows: DataFrame, columns: Sequence[str], label: str | None = None
) -> DataFrame:
    """`row_count` and `converters` of every distinct cell. Each column has a null cell, if only of 0 rows."""
    found = unpivot_columns(
        rows,
        columns,
        "1L AS row_count",
        f"bigint({quoted(label) if label else 0}) AS converters",
    )
    return (
        with_placeholder_rows(found, columns, "0L AS row_count", "0L AS converters")
        .groupBy("column_name", "number", "text")
        .agg(
            *alias_columns(
                {"row_count": "sum(row_count)", "converters": "sum(converters)"}
            )
        )
    )


def describe_counts(
    counts: DataFrame,
    key: str = "column_name",
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Counts, moments, exact quantiles and label correlation per `key`, from value counts.

    Quantile q lies at position q * (n - 1) of the sorted values and is interpolated linearly. Moments
    are taken about the known mean, which keeps them accurate for large values with little spread.
    """
    amounts = {
        "numbers": "if(number IS NULL, 0, row_count)",
        "amount": "coalesce(number * row_count, 0D)",
        "positives": "if(number IS NULL, 0, converters)",
    }
    ranked = with_running_totals(
        counts, [key], [F.col("number"), F.col("text")], amounts
    ).selectExpr(
        "*",
        "number - try_divide(amount_total, numbers_total) AS deviation",
        "try_divide(positives_total, numbers_total) AS rate",
    )
    totals = {
        **COLUMN_COUNT_AGGS,
        "value_count": "max(numbers_total)",
        "amount": "max(amount_total)",
        "rate": "max(rate)",
        "min_value": "min(number)",
        "max_value": "max(number)",
        **{
            f"m{power}": f"sum(row_count * pow(deviation, {power}))"
            for power in (2, 3, 4)
        },
        "comoment": "sum(deviation * (converters - row_count * rate))",
        **{name: _quantile_expr(share) for name, share in quantiles.items()},
    }
    varies = "min_value < max_value AND m2 > 0"
    spread = "if(min_value = max_value, 0D, m2)"
    derived = {
        "mean": f"if({varies}, amount / value_count, min_value)",
        "std_sample": f"sqrt(try_divide({spread}, value_count - 1))",
        "std_population": f"sqrt(try_divide({spread}, value_count))",
        "skewness": f"if({varies}, try_divide(sqrt(value_count) * m3, pow(m2, 1.5D)), NULL)",
        "kurtosis": f"if({varies}, try_divide(value_count * m4, m2 * m2) - 3, NULL)",
        "label_correlation": f"if({varies}, try_divide(comoment, sqrt(m2 * value_count * rate * (1 - rate))), NULL)",
    }
    return (
        ranked.groupBy(key)
        .agg(*alias_columns(totals))
        .selectExpr(
            *map(
                quoted,
                [
                    key,
                    *COLUMN_COUNT_AGGS,
                    "value_count",
                    "min_value",
                    "max_value",
                    *quantiles,
                ],
            ),
            *alias_exprs(derived),
        )
    )


def _quantile_expr(share: float) -> str:
    position = f"({share!r}BD * (numbers_total - 1))"
    below, above = (
        f"min(if(numbers_so_far > {to_rank}({position}), number, NULL))"
        for to_rank in ("floor", "ceil")
    )
    return f"{below} + double(max({position} % 1)) * ({above} - {below})"


def compute_histograms(values: DataFrame, key: str, bins: int = 10) -> DataFrame:
    """Equal-width bins per `key`, empty ones included, from rows of (number, low, high).

    `low` and `high` are the extremes of the key's numbers. The highest number falls in the last bin.
    """
    bin_index = f"if(high > low, int(least(floor(({bins} * (number - low)) / (high - low)), {bins - 1})), 0)"
    per_bin = {
        "row_count": "count(*)",
        "amount": "sum(number)",
        "low": "min(low)",
        "high": "max(high)",
    }
    per_key = {
        "counts": "map_from_entries(collect_list(struct(bin_index, row_count)))",
        "value_count": "sum(row_count)",
        "mean": "sum(amount) / sum(row_count)",
        "low": "min(low)",
        "width": f"(max(high) - min(low)) / {bins}",
    }
    return (
        values.where("number IS NOT NULL")
        .selectExpr("*", f"{bin_index} AS bin_index")
        .groupBy(key, "bin_index")
        .agg(*alias_columns(per_bin))
        .groupBy(key)
        .agg(*alias_columns(per_key))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_index")
        .selectExpr(
            quoted(key),
            "bin_index",
            "low + bin_index * width AS lower_edge",
            "low + (bin_index + 1) * width AS upper_edge",
            "coalesce(try_element_at(counts, bin_index), 0) AS row_count",
            "value_count",
            "mean",
        )
    )
