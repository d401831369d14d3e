"""Feature selection by ANOVA, tree importance, logistic regression coefficients and recursive elimination."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.sql import alias_columns, quoted
from visitcast.learning.labelled import Labelled
from visitcast.learning.linear import FitSpec, TrainingSet
from visitcast.model import Model
from visitcast.operators.cleaning import mean_imputation_exprs
from visitcast.operators.distributions import unpivot_exprs, with_placeholder_rows
from visitcast.operators.ranking import with_report_rank
from visitcast.parallel import run_concurrently

_SMALLEST_P_VALUE = 1e-300
# The forest samples per partition, so the partition count must depend only on the data, never on the cluster.
_MAX_FOREST_TASKS = 64
_FOREST_ROWS_PER_TASK = (10_000, 1_000_000)
# Weights within this relative tolerance differ only by floating-point error, e.g. those of duplicate columns.
_WEIGHT_TIE_TOLERANCE = 1e-7


class TreeImportance(NamedTuple):
    feature: str
    importance: float
    importance_std: float
    selected: bool


class WeightImportance(NamedTuple):
    feature: str
    coefficient: float
    importance: float
    selected: bool


class EliminationResult(NamedTuple):
    feature: str
    selected: bool
    ranking: int


class SelectorVotes(NamedTuple):
    feature: str
    by_anova: bool
    by_logit: bool
    by_tree: bool
    in_intersection: bool
    in_union: bool


def compute_anova_scores(data: Labelled, keep: int = 10) -> DataFrame:
    """Compute each feature's ANOVA F statistic, p-value and importance, and flag the top `keep` as selected.

    Importance is -ln p. If p is too small for a double, importance is the largest among the other features plus 10.
    """
    class_aggs = {
        "n": "count(*)",
        "mean": "avg(x)",
        "squares": "var_pop(x) * count(*)",
        "varies": "min(x) < max(x)",
    }
    ss_between = "double(min(n)) * max(n) / sum(n) * pow(max(mean) - min(mean), 2)"
    feature_aggs = {
        "freedom": "double(sum(n) - 2)",
        "f_score": f"if(count(n) = 2 AND bool_or(varies), try_divide({ss_between} * (sum(n) - 2), sum(squares)), NULL)",
    }
    # The F distribution's tail is an incomplete beta function; Spark ships one with Commons Math.
    p_value_expr = (
        "double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        "freedom / (freedom + f_score), freedom / 2, 0.5D))"
    )
    long_df = unpivot_exprs(
        data.rows,
        mean_imputation_exprs(data.summaries),
        f"{quoted(data.label)} AS label",
    )
    stats_df = (
        long_df.withColumnRenamed("value", "x")
        .groupBy("column_name", "label")
        .agg(*alias_columns(class_aggs))
    )
    report_df = (
        with_placeholder_rows(stats_df, data.features)
        .groupBy("column_name")
        .agg(*alias_columns(feature_aggs))
        .selectExpr(
            "column_name AS feature",
            "f_score",
            f"if(f_score IS NULL, NULL, {p_value_expr}) AS p_value",
        )
        .withColumn(
            "p_value", F.expr(f"if(p_value < {_SMALLEST_P_VALUE}D, 0D, p_value)")
        )
    )
    ranked_df = with_report_rank(
        report_df,
        ["f_score IS NULL", "-f_score", "feature"],
        "place",
        {"smallest_p": "coalesce(min(nullif(p_value, 0D)), 1D)"},
    )
    return ranked_df.selectExpr(
        *report_df.columns,
        "if(p_value = 0, 10 - ln(smallest_p), abs(ln(p_value))) AS importance",
        f"f_score IS NOT NULL AND place <= {keep} AS selected",
    )


def tree_importances(
    data: Labelled, trees: int = 50, depth: int = 5, seed: int = 0
) -> list[TreeImportance]:
    """Compute each feature's mean Gini importance in a random forest, and select those at or above average."""
    importances = np.zeros((1, len(data.features)))
    if data.has_both_classes:
        # The variance of a 0/1 label is half its Gini impurity, so these are classification trees. Spark's classifier
        # prunes splits that leave the majority class unchanged, which is every split when converters are rare.
        forest = RandomForestRegressor(
            numTrees=trees,
            maxDepth=depth,
            featureSubsetStrategy="sqrt",
            weightCol="copies",
            seed=seed,
        )
        # Persist the input: the forest scans it several times before growing a tree, and each scan would redo the sort.
        train_df = _prepare_forest_input(data).persist()
        try:
            per_tree = [
                tree.featureImportances.toArray() for tree in forest.fit(train_df).trees
            ]
        finally:
            train_df.unpersist()
        importances = np.array(
            [scores for scores in per_tree if scores.any()] or importances
        )
    return [
        TreeImportance(name, mean, std, mean >= 1 / len(data.features))
        for name, mean, std in zip(
            data.features,
            importances.mean(axis=0).tolist(),
            importances.std(axis=0).tolist(),
        )
    ]


def _prepare_forest_input(data: Labelled) -> DataFrame:
    """Deduplicate into count-weighted rows and order them deterministically, since the forest samples by position."""
    min_rows, max_rows = _FOREST_ROWS_PER_TASK
    num_partitions = max(
        math.ceil(data.size / max_rows),
        min(math.ceil(data.size / min_rows), _MAX_FOREST_TASKS),
    )
    features_expr = (
        f"array({', '.join(mean_imputation_exprs(data.summaries).values())})"
    )
    return (
        data.rows.selectExpr(
            f"{features_expr} AS features", f"double({quoted(data.label)}) AS label"
        )
        .groupBy("features", "label")
        .agg(F.expr("double(count(*)) AS copies"))
        .repartition(num_partitions, F.xxhash64("features", "label"))
        .sortWithinPartitions("features", "label")
        .withColumn("features", array_to_vector(F.col("features")))
    )


def weight_importances(data: Labelled) -> list[WeightImportance]:
    """Return class-balanced L2 logistic regression coefficients, selecting those at or above the mean magnitude."""
    if not data.has_both_classes:
        return []
    with TrainingSet(data.rows, data.summaries, data.label) as dataset:
        [fit] = dataset.fit([FitSpec(data.features, data.balanced_weights, l2=1.0)])
    total = math.fsum(map(abs, fit.weights.values()))
    return [
        WeightImportance(name, w, abs(w), abs(w) * len(fit.weights) >= total)
        for name, w in fit.weights.items()
    ]


def eliminate_features(
    data: Labelled, keep: int = 15
) -> tuple[list[EliminationResult], Model | None]:
    """Run recursive feature elimination by L2 logistic coefficient magnitude until `keep` features (rank 1) remain.

    Also returns the model fitted on the selected features. Single-class data gives an empty list and no model.
    """
    if not data.has_both_classes:
        return [], None
    rankings = {}
    with TrainingSet(data.rows, data.summaries, data.label) as dataset:
        [fit] = dataset.fit([FitSpec(data.features, l2=1.0)])
        while len(fit.weights) > keep:
            rankings[_least_important_feature(fit.weights)] = (
                len(fit.weights) - keep + 1
            )
            [fit] = dataset.fit(
                [
                    FitSpec(
                        [name for name in fit.weights if name not in rankings],
                        l2=1.0,
                        start=fit,
                    )
                ]
            )
    results = [
        EliminationResult(name, name not in rankings, rankings.get(name, 1))
        for name in data.features
    ]
    return results, dataset.model("survivors", fit)


def _least_important_feature(weights: Mapping[str, float]) -> str:
    smallest = min(map(abs, weights.values()))
    return min(
        name
        for name, weight in weights.items()
        if abs(weight) <= smallest * (1 + _WEIGHT_TIE_TOLERANCE)
    )


def combine_selectors(data: Labelled) -> list[SelectorVotes]:
    """Run the ANOVA, logistic and tree selectors, and report each selection with their intersection and union."""
    if not data.has_both_classes:
        return []
    selectors = (
        lambda labelled: compute_anova_scores(labelled).collect(),
        weight_importances,
        tree_importances,
    )
    selections = run_concurrently(
        data.rows.sparkSession, lambda selector: selected(selector(data)), selectors
    )
    votes_by_feature = {
        name: [name in selection for selection in selections] for name in data.features
    }
    return [
        SelectorVotes(name, *votes, all(votes), any(votes))
        for name, votes in votes_by_feature.items()
    ]


def selected(results: Sequence, flag: str = "selected") -> list[str]:
    """Return the names of the features that have `flag` set in a selector's results."""
    return [result.feature for result in results if getattr(result, flag)]
