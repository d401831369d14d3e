"""Discretise numeric columns into ordinal bins using one-dimensional k-means or quantiles."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from visitcast.functions.sql import bin_index, literal_list, alias_columns, quoted
from visitcast.operators.cleaning import mean_imputation_exprs, replace_columns
from visitcast.operators.distributions import (
    ColumnSummary,
    describe_counts,
    summarise_columns,
    unpivot_exprs,
    value_counts,
)
from visitcast.sources.tables import materialise

# Number of k-means bins for each skewed column.
KMEANS_BINS = {
    "count_session": 2,
    "count_hit": 2,
    "totals_newvisits": 3,
    "num_interactions": 3,
    "avg_visit_time": 3,
}

# With at most this many distinct values across all columns, iterate on the driver to avoid further Spark jobs.
SMALL_HISTOGRAM = 100_000

Edges = dict[str, list[float]]
# (column, bin) -> (row count, sum of values), for non-empty bins.
BinTotals = dict[tuple[str, int], tuple[int, float]]


def fit_kmeans_edges(
    rows: DataFrame,
    bins: Mapping[str, int],
    summaries: Mapping[str, ColumnSummary],
    max_iterations: int = 300,
) -> Edges:
    """Fit k-means bin edges for each column using Lloyd's algorithm, imputing nulls with the mean.

    Centroids start at the midpoints of equal-width intervals. The input is scanned once to compute value counts,
    and each iteration updates all unconverged columns together. Constant columns have no edges.
    """
    non_constant = {
        name: summaries[name] for name in bins if not summaries[name].is_constant
    }
    centroids = {
        name: _init_uniform_centroids(summary, bins[name])
        for name, summary in non_constant.items()
    }
    aggregate_bins = _make_bin_aggregator(rows, non_constant) if non_constant else None
    unconverged = list(centroids)
    for _ in range(max_iterations):
        if not unconverged:
            break
        previous = {name: list(centroids[name]) for name in unconverged}
        totals = aggregate_bins(
            {name: _midpoints(centroids[name]) for name in unconverged}
        )
        for (name, bin_id), (count, value_sum) in totals.items():
            centroids[name][bin_id] = Fraction(value_sum) / count
        unconverged = [
            name for name in unconverged if centroids[name] != previous[name]
        ]
    return {name: _midpoints(centroids.get(name, [])) for name in bins}


def _init_uniform_centroids(summary: ColumnSummary, count: int) -> list[Fraction]:
    low = Fraction(summary.low)
    high = Fraction(summary.high)
    return [low + (high - low) * Fraction(2 * i + 1, 2 * count) for i in range(count)]


def _midpoints(centroids: Sequence[Fraction]) -> list[float]:
    """Return the midpoints of adjacent centroids. Fractions prevent rounding errors from hiding exact ties."""
    return [float((lower + upper) / 2) for lower, upper in pairwise(centroids)]


def _make_bin_aggregator(
    rows: DataFrame, summaries: Mapping[str, ColumnSummary]
) -> Callable[[Edges], BinTotals]:
    unpivoted_df = unpivot_exprs(
        rows, mean_imputation_exprs(summaries)
    ).withColumnRenamed("value", "number")
    counts = materialise(unpivoted_df.groupBy("column_name", "number").count())
    histogram = counts.limit(SMALL_HISTOGRAM + 1).toArrow()
    if histogram.num_rows <= SMALL_HISTOGRAM:
        return partial(
            _aggregate_bins_local,
            dict(iter(histogram.to_pandas().groupby("column_name"))),
        )
    return partial(_aggregate_bins_distributed, counts)


def _aggregate_bins_local(
    counts: Mapping[str, pd.DataFrame], edges: Edges
) -> BinTotals:
    totals = {}
    for name, column_edges in edges.items():
        values = counts[name]["number"].to_numpy()
        weights = counts[name]["count"].to_numpy()
        bin_ids = np.searchsorted(column_edges, values, side="right")
        for bin_id in np.unique(bin_ids):
            in_bin = bin_ids == bin_id
            totals[name, int(bin_id)] = (
                int(weights[in_bin].sum()),
                float(weights[in_bin] @ values[in_bin]),
            )
    return totals


def _aggregate_bins_distributed(counts: DataFrame, edges: Edges) -> BinTotals:
    when_clauses = " ".join(
        f"WHEN {literal_list([name])} THEN {kmeans_bin_expr('number', column_edges)}"
        for name, column_edges in edges.items()
    )
    totals = (
        counts.where(f"column_name IN ({literal_list(edges)})")
        .selectExpr("*", f"CASE column_name {when_clauses} END AS code")
        .groupBy("column_name", "code")
        .agg(
            *alias_columns(
                {"row_count": "sum(`count`)", "amount": "sum(`count` * number)"}
            )
        )
    )
    return {
        (row.column_name, row.code): (row.row_count, row.amount)
        for row in totals.collect()
    }


def kmeans_bin_expr(value: str, edges: Sequence[float]) -> str:
    """Return a SQL expression for the index of the nearest centroid. Ties go to the higher bin."""
    return bin_index(value, edges, ">=")


def kmeans_bins(rows: DataFrame, bins: Mapping[str, int] = KMEANS_BINS) -> DataFrame:
    """Replace each column in `bins` (column name -> k) with its k-means bin index."""
    summaries = summarise_columns(rows, list(bins))
    edges = fit_kmeans_edges(rows, bins, summaries)
    return replace_columns(
        rows,
        {
            name: kmeans_bin_expr(expr, edges[name])
            for name, expr in mean_imputation_exprs(summaries).items()
        },
    )


def with_quantile_tiers(
    rows: DataFrame,
    column: str,
    probabilities: Sequence[float],
    labels: Sequence[str],
    name: str = "tier",
) -> DataFrame:
    """Add a tier label based on exact quantiles of `column`. Values on an edge go to the lower tier."""
    if len(labels) != len(probabilities) + 1:
        raise ValueError(
            f"{len(probabilities)} quantiles need one more label, got {labels}"
        )
    quantiles = {
        f"edge_{i}": probability for i, probability in enumerate(probabilities)
    }
    edges = (
        describe_counts(value_counts(rows, [column]), quantiles=quantiles)
        .selectExpr(*quantiles)
        .collect()[0]
    )
    tier_expr = f"elt(1 + {bin_index(quoted(column), edges)}, {literal_list(labels)})"
    return rows.selectExpr("*", f"{tier_expr} AS {quoted(name)}")


def with_quantile_buckets(
    rows: DataFrame, column: str, buckets: int, name: str = "bucket_number"
) -> DataFrame:
    """Add a 1-based bucket number using approximate quantiles with a relative rank error of at most 0.01%."""
    probabilities = literal_list(i / buckets for i in range(1, buckets))
    edges = rows.selectExpr(
        f"percentile_approx({quoted(column)}, array({probabilities}), 10000)"
    ).collect()[0][0]
    return rows.selectExpr(
        "*", f"1 + {bin_index(quoted(column), edges or [None])} AS {quoted(name)}"
    )
