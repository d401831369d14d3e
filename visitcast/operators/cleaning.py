"""Feature table cleaning: null markers, sparse and high-cardinality columns, imputation and rare categories.

Each rule computes a few statistics per column in a single aggregation, then applies them as literals in
a projection. The input rows are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from visitcast.columns import PRODUCT_FLAGS
from visitcast.functions.sql import (
    literal,
    literal_list,
    alias_exprs,
    alias_columns,
    quoted,
)
from visitcast.functions.text import contains_flag, null_if_not_set
from visitcast.operators.distributions import (
    COLUMN_COUNT_AGGS,
    ColumnSummary,
    as_doubles,
    category_string_expr,
    summarise_columns,
    value_counts,
)

MISSING_PERCENT_LIMIT = 30
CATEGORY_LIMIT = 50
OTHER = "Other"


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with the given expressions, preserving column order. Names not in `df` are ignored."""
    return df.selectExpr(
        *alias_exprs({name: expressions.get(name, quoted(name)) for name in df.columns})
    )


def nullify_not_set(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace '(not set)' with null in the given columns, skipping non-string columns."""
    string_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name in columns
    ]
    return replace_columns(
        df, {name: null_if_not_set(quoted(name)) for name in string_cols}
    )


def override_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given Spark types. Values that cannot be cast become null."""
    return replace_columns(
        df,
        {
            name: f"try_cast({quoted(name)} AS {data_type})"
            for name, data_type in types.items()
        },
    )


def screen_columns(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categories: Sequence[str],
    missing_percent: float = MISSING_PERCENT_LIMIT,
    category_limit: int = CATEGORY_LIMIT,
) -> DataFrame:
    """Classify each column as 'drop_sparse', 'drop_wide' (high cardinality), 'impute' or 'keep'.

    Null counts towards a category's cardinality. A numeric column that is missing in exactly
    `missing_percent` of the rows is neither dropped nor imputed.
    """
    is_category = f"array_contains(array({literal_list(categories)}), column_name)"
    missing_threshold = f"{literal(missing_percent)} * `rows`"
    cardinality = "distinct_values + int(missing > 0)"
    verdict_expr = f"""CASE
        WHEN 100 * missing > {missing_threshold} THEN 'drop_sparse'
        WHEN {is_category} AND {cardinality} >= {category_limit} THEN 'drop_wide'
        WHEN NOT {is_category} AND missing > 0 AND 100 * missing < {missing_threshold} THEN 'impute'
        ELSE 'keep' END"""
    return (
        value_counts(df, [*numeric_cols, *categories])
        .groupBy("column_name")
        .agg(*alias_columns(COLUMN_COUNT_AGGS))
        .selectExpr(
            "column_name",
            "coalesce(try_divide(100D * missing, `rows`), 0D) AS percent_missing",
            f"{cardinality} AS distinct_values",
            f"{verdict_expr} AS verdict",
        )
    )


def get_dropped_columns(screening_df: DataFrame) -> list[str]:
    """Return the sorted names of the columns that `screen_columns` marked to be dropped."""
    return sorted(
        row.column_name for row in screening_df.where("verdict LIKE 'drop%'").collect()
    )


def mean_imputation_exprs(summaries: Mapping[str, ColumnSummary]) -> dict[str, str]:
    """Build expressions that cast each column to double and replace nulls with its mean."""
    return {
        name: f"coalesce(double({quoted(name)}), {literal(summary.mean)})"
        for name, summary in summaries.items()
    }


def impute_means(
    df: DataFrame,
    numeric_cols: Sequence[str],
    missing_percent: float = MISSING_PERCENT_LIMIT,
) -> DataFrame:
    """Cast numeric columns to double and impute the mean in those with less than `missing_percent` missing."""
    summaries = summarise_columns(df, numeric_cols)
    imputable = {
        name: summary
        for name, summary in summaries.items()
        if summary.lacks_under(missing_percent)
    }
    return replace_columns(
        df, as_doubles(numeric_cols) | mean_imputation_exprs(imputable)
    )


def get_most_frequent_values(
    df: DataFrame, categories: Sequence[str], top_n: int
) -> dict[str, dict[str, int]]:
    """Return each category's `top_n` most frequent values with their counts. Ties go to the smaller value."""
    return _count_top_values(df, categories, top_n, "text IS NOT NULL")


def get_eligible_category_counts(
    df: DataFrame,
    categories: Sequence[str],
    missing_percent: float = MISSING_PERCENT_LIMIT,
    category_limit: int = CATEGORY_LIMIT,
) -> dict[str, dict[str | None, int]]:
    """Return value counts, including null, for the categories `screen_columns` would keep, in a single scan.

    Values are ordered by descending count, then by ascending value.
    """
    return {
        name: counts
        for name, counts in _count_top_values(
            df, categories, category_limit, "row_count > 0"
        ).items()
        if len(counts) < category_limit
        and 100 * counts.get(None, 0) <= missing_percent * sum(counts.values())
    }


def _count_top_values(
    df: DataFrame, categories: Sequence[str], top_n: int, predicate: str
) -> dict[str, dict]:
    counts: dict[str, dict] = {name: {} for name in categories}
    if not categories:
        return counts
    # Spark pushes the row_number() limit down to each task before the shuffle.
    rank_expr = (
        "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, text)"
    )
    ranked_df = (
        value_counts(df, categories)
        .where(predicate)
        .selectExpr("*", f"{rank_expr} AS place")
    )
    for row in sorted(
        ranked_df.where(f"place <= {top_n}").collect(), key=lambda row: row.place
    ):
        counts[row.column_name][row.text] = row.row_count
    return counts


def category_or_other_expr(category: str, levels: Sequence[str]) -> str:
    """Build a string expression for the category that maps null and values not in `levels` to 'Other'."""
    expr = category_string_expr(category)
    return (
        f"if({expr} IN ({literal_list(sorted(levels))}), {expr}, {literal(OTHER)})"
        if levels
        else literal(OTHER)
    )


def combine_rare_classes(
    df: DataFrame, categories: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Keep each category's `top_n` most frequent values and replace the rest with 'Other'."""
    top_values = get_most_frequent_values(df, categories, top_n)
    return replace_columns(
        df,
        {
            name: category_or_other_expr(name, list(counts))
            for name, counts in top_values.items()
        },
    )


def with_product_flags(
    df: DataFrame, flags: Mapping[str, str] = PRODUCT_FLAGS
) -> DataFrame:
    """Add a 0/1 column per flag indicating whether products_array contains the flag's text."""
    return df.selectExpr(
        "*",
        *alias_exprs(
            {
                name: contains_flag("products_array", text)
                for name, text in flags.items()
            }
        ),
    )
