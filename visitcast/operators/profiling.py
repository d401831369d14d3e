"""Data profiling reports for a feature table. '(not set)' is treated as missing throughout."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from visitcast.columns import LABEL
from visitcast.functions.draws import fingerprint
from visitcast.functions.sql import (
    literal,
    literal_list,
    alias_exprs,
    alias_columns,
    quoted,
    explode_records,
)
from visitcast.operators.cleaning import nullify_not_set
from visitcast.operators.cohorts import HLL_LG_CONFIG_K
from visitcast.operators.distributions import (
    COLUMN_COUNT_AGGS,
    HAS_VALUE,
    QUARTILES,
    as_doubles,
    unpivot_columns,
    describe_counts,
    compute_histograms,
    classify_data_type,
    summarise_columns,
    unpivot_exprs,
    value_counts,
    with_placeholder_rows,
)
from visitcast.operators.ranking import with_report_rank

# Metric name in the profile -> column of `describe_counts`.
_COMMON_METRICS = {
    "rows": "rows",
    "missing": "missing",
    "distinct": "distinct_values",
    "top_count": "top_count",
}
_NUMERIC_METRICS = {
    "zeros": "zeros",
    "mean": "mean",
    "std": "std_sample",
    "min": "min_value",
    "median": "median",
    "max": "max_value",
    "label_correlation": "label_correlation",
}


def column_quality(df: DataFrame) -> DataFrame:
    """Count the missing, distinct, duplicate and zero values in each column, ranked by missing count."""
    column_kinds = literal_list(
        item
        for field in df.schema
        for item in (field.name, classify_data_type(field.dataType))
    )
    quality_exprs = {
        "kind": f"map({column_kinds})[column_name]",
        "non_null": "`rows` - missing",
        "missing": "missing",
        "percent_missing": "try_divide(100D * missing, `rows`)",
        "distinct_values": "distinct_values",
        "repeated_values": "`rows` - distinct_values - int(missing > 0)",
        "zeros": "if(kind = 'boolean', falses, zeros)",
    }
    report = (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                {**COLUMN_COUNT_AGGS, "falses": "sum(if(text = 'false', row_count, 0))"}
            )
        )
        .selectExpr("column_name", *alias_exprs(quality_exprs))
    )
    return with_report_rank(report, ["-missing", "column_name"], "missing_rank")


def describe(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for numeric columns."""
    return describe_counts(value_counts(df, numeric_cols)).selectExpr(
        "column_name",
        "value_count",
        "mean",
        "std_sample",
        "std_population",
        "min_value",
        *QUARTILES,
        "max_value",
        "skewness",
        "kurtosis",
    )


def profile(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str = LABEL,
) -> DataFrame:
    """Profile the whole table in long format: (column_name, metric, metric_value).

    Each column is read once. Only numeric values are sorted, since categorical columns have no median.
    """
    metric_dfs = []
    if numeric_cols:
        numeric_stats = describe_counts(value_counts(df, numeric_cols, label))
        metric_dfs.append(
            _unpivot_metrics(numeric_stats, _COMMON_METRICS | _NUMERIC_METRICS)
        )
    if categorical_cols:
        categorical_stats = (
            value_counts(df, categorical_cols)
            .groupBy("column_name")
            .agg(*alias_columns(COLUMN_COUNT_AGGS))
        )
        metric_dfs.append(_unpivot_metrics(categorical_stats, _COMMON_METRICS))
    return reduce(lambda left, right: left.union(right), metric_dfs)


def _unpivot_metrics(column_stats: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    records = (
        {"metric": literal(name), "metric_value": f"double({quoted(column)})"}
        for name, column in metrics.items()
    )
    return column_stats.selectExpr("column_name", explode_records(records))


def approximate_profile(
    df: DataFrame, numeric_cols: Sequence[str], other_cols: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts and quartiles with sketches, so shuffle size does not grow with cardinality."""
    numeric_value = f"if(array_contains(array({literal_list(numeric_cols)}), column_name), number, NULL)"
    sketch_aggs = {
        "non_null": f"count_if({HAS_VALUE})",
        "approx_distinct": (
            f"hll_sketch_estimate(hll_sketch_agg(if({HAS_VALUE}, xxhash64(number, text), NULL), {HLL_LG_CONFIG_K}))"
        ),
        "quartiles": f"percentile_approx({numeric_value}, array({literal_list(QUARTILES.values())}), 1000)",
    }
    quartiles = {name: f"quartiles[{index}]" for index, name in enumerate(QUARTILES)}
    columns = [*numeric_cols, *other_cols]
    return (
        with_placeholder_rows(unpivot_columns(df, columns), columns)
        .groupBy("column_name")
        .agg(*alias_columns(sketch_aggs))
        .selectExpr(
            "column_name", "non_null", "approx_distinct", *alias_exprs(quartiles)
        )
    )


def compute_numeric_histograms(
    df: DataFrame, numeric_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of numeric columns, with one scan for min/max and one for the counts."""
    summaries = summarise_columns(df, numeric_cols).values()
    values = unpivot_exprs(df, as_doubles(numeric_cols)).selectExpr(
        "column_name",
        "value AS number",
        f"array({literal_list(summary.low for summary in summaries)})[place] AS low",
        f"array({literal_list(summary.high for summary in summaries)})[place] AS high",
    )
    return compute_histograms(values, "column_name", bins).drop("value_count", "mean")


def compute_class_balance(
    df: DataFrame, group_col: str = "target_date", label: str = LABEL
) -> DataFrame:
    """Compute the row count, percentage and balanced weight of each class per `group_col` value."""
    group_window = f"OVER (PARTITION BY {quoted(group_col)})"
    return (
        df.groupBy(group_col, label)
        .agg(*alias_columns({"class_rows": "count(*)"}))
        .selectExpr(
            "*",
            f"sum(class_rows) {group_window} AS total_rows",
            f"count(*) {group_window} AS classes",
        )
        .selectExpr(
            "* EXCEPT (classes)",
            "100D * class_rows / total_rows AS class_percent",
            "total_rows / (classes * class_rows) AS balanced_weight",
        )
    )


def find_duplicate_rows(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str = LABEL,
) -> DataFrame:
    """Return one row per group of rows with identical features, which could cause train/test leakage.

    Rows are grouped by a 128-bit fingerprint of their features, so the features are never shuffled.
    """
    feature_hash = fingerprint(map(quoted, [*numeric_cols, *categorical_cols]))
    report_aggs = {
        "first_clientid": "min(clientid)",
        "first_target_date": "min(target_date)",
        "copies": "count(*)",
        "visitors": "count(DISTINCT clientid)",
        "converters": f"count_if({quoted(label)} = 1)",
    }
    return (
        nullify_not_set(df, categorical_cols)
        .selectExpr(
            "clientid", "target_date", quoted(label), f"{feature_hash} AS features"
        )
        .groupBy("features")
        .agg(*alias_columns(report_aggs))
        .where("copies > 1")
        .selectExpr(*report_aggs)
    )
