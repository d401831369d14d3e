"""Conversion breakdowns by category, purchased product and engagement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.columns import LABEL, NOT_SET, TAG_SEPARATOR, VISIT_SEPARATOR
from visitcast.functions.sql import literal, literal_list, alias_columns, quoted
from visitcast.operators.distributions import (
    QUARTILES,
    describe_counts,
    compute_histograms,
    summarise_columns,
    value_counts,
)
from visitcast.operators.ranking import with_running_totals

_Z_SCORE_95 = 1.96


def compute_category_rates(
    df: DataFrame, categories: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the frequency rank, conversion rate and 95% margin of error for each category value."""
    ranked_df = _with_rank(
        _category_counts(df, categories, label), "row_count", "frequency_rank"
    )
    return ranked_df.selectExpr(
        "column_name",
        "category_value",
        "row_count",
        "converters",
        "proportion AS rate",
        f"{literal(_Z_SCORE_95)} * sqrt(try_divide(proportion * (1 - proportion), row_count - 1)) AS margin",
        "frequency_rank",
    )


def rank_by_conversion(
    df: DataFrame,
    category: str,
    by: str = "proportion",
    limit: int | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Rank a category's values by 'proportion' or 'converters', excluding values with no converters."""
    counts_df = _category_counts(df, [category], label).where("converters > 0")
    if limit is None:
        return _with_rank(counts_df, by, "value_rank")
    # Spark pushes the row_number() limit down to each task before the shuffle.
    rank_expr = f"row_number() OVER (PARTITION BY column_name ORDER BY {quoted(by)} DESC, category_value)"
    return counts_df.selectExpr("*", f"{rank_expr} AS value_rank").where(
        f"value_rank <= {limit}"
    )


def _category_counts(df: DataFrame, categories: Sequence[str], label: str) -> DataFrame:
    return (
        value_counts(df, categories, label)
        .where("text IS NOT NULL")
        .selectExpr(
            "column_name",
            "text AS category_value",
            "row_count",
            "converters",
            "converters / row_count AS proportion",
        )
    )


def _with_rank(counts_df: DataFrame, by: str, rank_col: str) -> DataFrame:
    ranked_df = with_running_totals(
        counts_df,
        ["column_name"],
        [F.desc(by), F.asc("category_value")],
        {"lines": "1"},
    )
    return ranked_df.selectExpr(*counts_df.columns, f"int(lines_so_far) AS {rank_col}")


def describe_label_by_category(
    df: DataFrame, category: str, values: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the label's mean, standard deviation and quartiles for each of the given category values."""
    counts_df = (
        df.where(f"{quoted(category)} IN ({literal_list(values)})")
        .selectExpr(quoted(category), f"double({quoted(label)}) AS number")
        .groupBy(category, "number")
        .agg(
            *alias_columns(
                {"row_count": "count(*)", "converters": "0L", "text": "string(NULL)"}
            )
        )
    )
    return describe_counts(counts_df, category).selectExpr(
        quoted(category), "value_count AS row_count", "mean", "std_sample", *QUARTILES
    )


def histogram_by_label(
    df: DataFrame, numeric_col: str, num_bins: int = 10, label: str = LABEL
) -> DataFrame:
    """Compute a numeric column's normalised histogram and mean per class, using shared bin edges."""
    summary = summarise_columns(df, [numeric_col])[numeric_col]
    values_df = df.selectExpr(
        quoted(label),
        f"double({quoted(numeric_col)}) AS number",
        f"{literal(summary.low)} AS low",
        f"{literal(summary.high)} AS high",
    )
    return compute_histograms(values_df, label, num_bins).selectExpr(
        quoted(label),
        "bin_index",
        "row_count",
        "value_count AS label_rows",
        "row_count / value_count AS share",
        "mean AS label_mean",
    )


def compute_product_tag_rates(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute mention, visit and row counts and the conversion rate for each tag in products_array.

    Tags are deduplicated per visit and per row with array functions, so neither step needs an ID or a shuffle.
    """
    visits_expr = f"split(products_array, {literal(VISIT_SEPARATOR)})"
    count_aggs = {
        "mentions": "count_if(level = 0)",
        "visits": "count_if(level = 1)",
        "row_count": "count_if(level = 2)",
        "converters": "count_if(level = 2 AND label = 1)",
    }
    visit_tags_expr = "flatten(transform(visits, tags -> array_distinct(tags)))"
    levels_expr = (
        f"array(flatten(visits), {visit_tags_expr}, array_distinct(flatten(visits)))"
    )
    return (
        df.selectExpr(
            f"{quoted(label)} AS label",
            f"transform({visits_expr}, visit -> split(visit, {literal(TAG_SEPARATOR)})) AS visits",
        )
        .selectExpr("label", f"posexplode({levels_expr}) AS (level, tags)")
        .selectExpr("label", "level", "explode(tags) AS tag")
        .where(f"tag NOT IN ('', {literal(NOT_SET)})")
        .groupBy("tag")
        .agg(*alias_columns(count_aggs))
        .selectExpr("*", "converters / row_count AS rate")
    )
