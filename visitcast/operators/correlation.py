"""Linear dependence between columns: correlations, label leakage and variance inflation factors (VIFs)."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from visitcast.columns import LABEL
from visitcast.functions.sql import literal, alias_exprs, alias_columns, quoted
from visitcast.operators.batches import batch_to_matrix, tree_aggregate_batches
from visitcast.operators.cleaning import mean_imputation_exprs
from visitcast.operators.distributions import (
    as_doubles,
    summarise_columns,
    unpivot_exprs,
    with_placeholder_rows,
)
from visitcast.operators.ranking import with_report_rank
from visitcast.sources.tables import create_local_df

VIF_LIMIT = 10.0
# Above this VIF, a column is treated as perfectly collinear with the others.
_MAX_VIF = 1e9


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, over rows where both are non-null.

    Uses a single scan, with four matrix products per batch instead of one aggregate per pair.
    """
    numeric_df = df.selectExpr(*alias_exprs(as_doubles(columns)))
    moments = tree_aggregate_batches(
        numeric_df,
        lambda batch: [_pair_moments(batch_to_matrix(batch))],
        _merge_pair_moments,
    )
    count, _, squares, products, low, high = moments or _pair_moments(
        np.empty((0, len(columns)))
    )
    norms = np.sqrt(np.where(low < high, np.maximum(squares, 0), 0))
    scale = norms * norms.T
    correlation = np.clip(products / np.where(scale > 0, scale, 1), -1, 1)
    rows = [
        (
            column_a,
            column_b,
            int(count[i, j]),
            float(correlation[min(i, j), max(i, j)]) if scale[i, j] else None,
        )
        for i, column_a in enumerate(columns)
        for j, column_b in enumerate(columns)
    ]
    schema = "column_a string, column_b string, pair_rows bigint, correlation double"
    return create_local_df(df.sparkSession, rows, schema)


def _pair_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return pairwise counts, means, centred sums of squares and cross-products, minima and maxima.

    Entry [i, j] of each matrix describes column i over the rows where both i and j are non-null.
    """
    present = ~np.isnan(values)
    shift = np.array(
        [
            np.median(column[valid]) if valid.any() else 0.0
            for column, valid in zip(values.T, present.T)
        ]
    )
    shifted = np.where(present, values - shift, 0.0)
    mask = present.astype(float)
    count, sums = mask.T @ mask, shifted.T @ mask
    mean = sums / np.maximum(count, 1)
    squares = (shifted**2).T @ mask - sums * mean
    products = shifted.T @ shifted - sums * mean.T
    low = np.empty_like(count)
    high = np.empty_like(count)
    for j, valid in enumerate(present.T):
        paired = values[valid]
        low[:, j], high[:, j] = np.fmin.reduce(paired, initial=np.inf), np.fmax.reduce(
            paired, initial=-np.inf
        )
    return count, mean + shift[:, None], squares, products, low, high


def _merge_pair_moments(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    counts, means, squares, products, lows, highs = zip(left, right)
    count, delta = sum(counts), means[1] - means[0]
    right_weight = counts[1] / np.maximum(count, 1)
    return (
        count,
        means[0] + delta * right_weight,
        sum(squares) + delta * delta * counts[0] * right_weight,
        sum(products) + delta * delta.T * counts[0] * right_weight,
        np.minimum(*lows),
        np.maximum(*highs),
    )


def leakage_ranking(
    df: DataFrame,
    numeric_cols: Sequence[str],
    threshold: float = 0.5,
    label: str = LABEL,
) -> DataFrame:
    """Rank numeric columns by absolute label correlation, flagging those above `threshold` as possible leakage."""
    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    correlation_expr = f"if({both_vary}, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"
    unpivoted_df = unpivot_exprs(
        df, as_doubles(numeric_cols), f"double({quoted(label)}) AS label"
    )
    report_df = (
        with_placeholder_rows(unpivoted_df, numeric_cols)
        .selectExpr(
            "column_name AS feature",
            "value AS x",
            "if(value IS NULL, NULL, label) AS y",
        )
        .groupBy("feature")
        .agg(*alias_columns({"correlation": correlation_expr}))
    )
    order_by = ["correlation IS NULL", "-round(abs(correlation), 9)", "feature"]
    return with_report_rank(report_df, order_by, "strength_rank").selectExpr(
        "*",
        f"coalesce(abs(correlation) > {literal(float(threshold))}, false) AS suspect",
    )


def compute_vifs(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, float | None]:
    """Compute the uncentred VIF of each expression by regressing it on the others without an intercept.

    The VIF is the total sum of squares divided by the residual sum of squares, or None under perfect
    collinearity. The expressions must not evaluate to null. The scan accumulates the R factor of a QR
    decomposition, which loses half as many digits of precision as forming X^T X.
    """

    def compute_r_factor(*blocks: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack(blocks), mode="r")

    numeric_df = df.selectExpr(
        *(f"double({expr}) AS x{i}" for i, expr in enumerate(exprs.values()))
    )
    r_factor = (
        tree_aggregate_batches(
            numeric_df,
            lambda batch: [compute_r_factor(batch_to_matrix(batch))],
            compute_r_factor,
        )
        if exprs
        else None
    )
    if r_factor is None:
        return dict.fromkeys(exprs)
    norms = np.linalg.norm(r_factor, axis=0)
    normalised = r_factor / np.where(norms > 0, norms, 1)
    vifs = {}
    for i, name in enumerate(exprs):
        target = normalised[:, i]
        predictors = np.delete(normalised, i, axis=1)
        residual = (
            target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-12)[0]
        )
        rss = float(residual @ residual)
        vifs[name] = max(1 / rss, 1.0) if rss * _MAX_VIF >= 1 else None
    return vifs


def is_collinear(vif: float | None, threshold: float = VIF_LIMIT) -> bool:
    return vif is None or vif > threshold


def variance_inflation(
    df: DataFrame, predictors: Sequence[str], threshold: float = VIF_LIMIT
) -> DataFrame:
    """Report each predictor's VIF after mean imputation, and whether it should be dropped as collinear."""
    vifs = compute_vifs(df, mean_imputation_exprs(summarise_columns(df, predictors)))
    rows = [(name, vif, is_collinear(vif, threshold)) for name, vif in vifs.items()]
    return create_local_df(
        df.sparkSession, rows, "feature string, vif double, dropped boolean"
    )
