"""Evaluate model scores against observed labels.

Input rows have a `prob`, a 0/1 label and a column, `by`, that identifies the model. Rows with a null
prob are excluded. A row is predicted to convert if its prob is strictly above the threshold.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.columns import LABEL
from visitcast.functions.metrics import (
    CONFUSION_COUNTS,
    METRICS,
    metric_exprs,
    safe_divide,
)
from visitcast.functions.sql import (
    literal,
    literal_list,
    alias_exprs,
    alias_columns,
    quoted,
    explode_records,
)
from visitcast.operators.ranking import with_running_totals_from_slices, task_count

# One threshold for all models, or a mapping of model name -> threshold.
Threshold = float | Mapping[str, float]

# Number of quantiles used to approximate each class's scores, which keeps the AUC error within 0.002.
_QUANTILE_POINTS = 1_000

SCORES_PER_TASK = 1_000_000

_CLASS_COUNT_AGGS = {"positives": "sum(positives)", "negatives": "sum(negatives)"}

# Over scores in descending order: each negative counts the positives ranked above it, plus half of the tied ones.
_ROC_AUC_EXPR = "try_divide(sum(negatives * (tp_so_far - positives / 2)), double(sum(positives)) * sum(negatives))"


def _select_class_indicators(scored: DataFrame, by: str, label: str) -> DataFrame:
    return scored.where("prob IS NOT NULL").selectExpr(
        quoted(by),
        "prob",
        f"bigint({quoted(label)} = 1) AS positives",
        f"bigint({quoted(label)} = 0) AS negatives",
    )


def _sum_class_counts(indicators: DataFrame, *keys: str) -> DataFrame:
    return indicators.groupBy(*keys).agg(*alias_columns(_CLASS_COUNT_AGGS))


def _confusion_count_exprs(threshold: Threshold, by: str) -> dict[str, str]:
    if isinstance(threshold, Mapping):
        entries = literal_list(part for entry in threshold.items() for part in entry)
        predicted_positive = (
            f"prob > (map({entries})::map<string, double>)[{quoted(by)}]"
        )
    else:
        predicted_positive = f"prob > {literal(float(threshold))}"
    return {
        "tp": f"sum(if({predicted_positive}, positives, 0))",
        "fp": f"sum(if({predicted_positive}, negatives, 0))",
        "fn": f"sum(if({predicted_positive}, 0, positives))",
        "tn": f"sum(if({predicted_positive}, 0, negatives))",
    }


def _cumulative_counts_by_score(scored: DataFrame, by: str, label: str) -> DataFrame:
    """Return one row per model and distinct score, with running totals in descending score order.

    Most scores are distinct, so a map-side aggregation would hold all of a task's scores in memory. They are
    repartitioned into bounded partitions first. Equal scores are pre-aggregated per source partition before
    they are combined, so a very common score does not cause skew.
    """
    num_partitions = task_count(scored.sparkSession, scored.count(), SCORES_PER_TASK)
    prob_desc = F.desc("prob")
    indicators = _select_class_indicators(scored, by, label).withColumn(
        "_source", F.spark_partition_id()
    )
    counts = (
        _sum_class_counts(
            indicators.repartition(num_partitions, by, "prob", "_source"),
            by,
            "prob",
            "_source",
        )
        .drop("_source")
        .repartitionByRange(num_partitions, by, prob_desc)
        .withColumn("slice", F.spark_partition_id())
        .groupBy(by, "prob")
        .agg(*alias_columns({**_CLASS_COUNT_AGGS, "slice": "min(slice)"}))
    )
    return with_running_totals_from_slices(
        counts, [by], [prob_desc], {"points": "1", "tp": "positives", "fp": "negatives"}
    )


def confusion_counts(
    scored: DataFrame, threshold: float, by: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Count tp, fp, fn and tn per model; `functions.metrics` derives the ratios from them."""
    return (
        _select_class_indicators(scored, by, label)
        .groupBy(by)
        .agg(*alias_columns(_confusion_count_exprs(threshold, by)))
    )


def compute_model_metrics(
    scored: DataFrame,
    threshold: Threshold = 0.5,
    by: str = "model_name",
    label: str = LABEL,
) -> DataFrame:
    """Compute confusion counts, all metrics and the exact `roc_auc` (null if only one class is present) per model."""
    return (
        _cumulative_counts_by_score(scored, by, label)
        .groupBy(by)
        .agg(
            *alias_columns(
                {**_confusion_count_exprs(threshold, by), "roc_auc": _ROC_AUC_EXPR}
            )
        )
        .selectExpr("*", *alias_exprs(METRICS))
    )


def roc_curves(
    scored: DataFrame, by: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Return each model's full ROC curve: one point per distinct score, counting rows at or above it."""
    return _cumulative_counts_by_score(scored, by, label).selectExpr(
        quoted(by),
        "points_so_far AS point_number",
        "prob AS threshold",
        "tp_so_far AS tp",
        "fp_so_far AS fp",
        "try_divide(tp_so_far, tp_total) AS tpr",
        "try_divide(fp_so_far, fp_total) AS fpr",
    )


def approximate_roc_auc(
    scored: DataFrame, by: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Approximate the ROC AUC in a single pass, without sorting the scores.

    Compares quantile sketches of the two classes. Unlike fixed bins, quantiles adapt to the density
    of the scores, so the error does not depend on how the scores are distributed.
    """
    quantile_levels = ", ".join(
        f"{(i + 0.5) / _QUANTILE_POINTS}D" for i in range(_QUANTILE_POINTS)
    )
    sketch_aggs = {
        "class_rows": "count(*)",
        "points": f"percentile_approx(prob, array({quantile_levels}), 10000)",
    }
    class_sizes = {
        "positive_rows": "max(positives * class_rows)",
        "negative_rows": "max(negatives * class_rows)",
    }
    prob_desc_window = f"OVER (PARTITION BY {quoted(by)} ORDER BY prob DESC)"
    return (
        _select_class_indicators(scored, by, label)
        .groupBy(by, "positives", "negatives")
        .agg(*alias_columns(sketch_aggs))
        .selectExpr("*", "explode(points) AS prob")
        .drop("points")
        .repartition(by)
        .groupBy(by, "prob")
        .agg(
            *alias_columns(
                {
                    "positives": "sum(positives)",
                    "negatives": "sum(negatives)",
                    **class_sizes,
                }
            )
        )
        .selectExpr("*", f"sum(positives) {prob_desc_window} AS tp_so_far")
        .groupBy(by)
        .agg(
            *alias_columns(
                {
                    "positives": "max(positive_rows)",
                    "negatives": "max(negative_rows)",
                    "approx_auc": _ROC_AUC_EXPR,
                }
            )
        )
    )


def confusion_matrix(
    scored: DataFrame, threshold: float, by: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Return all four cells per model, including empty ones, as `records` and as a `share` of the true class."""
    cells = explode_records(
        {
            "actual": actual,
            "predicted": predicted,
            "records": cell,
            "share": safe_divide(cell, class_total),
        }
        for actual, predicted, cell, class_total in (
            ("0", "0", "tn", "tn + fp"),
            ("0", "1", "fp", "tn + fp"),
            ("1", "0", "fn", "fn + tp"),
            ("1", "1", "tp", "fn + tp"),
        )
    )
    return confusion_counts(scored, threshold, by, label).selectExpr(quoted(by), cells)


def classification_report(
    scored: DataFrame, threshold: float, by: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    records = f"({METRICS['records']})"
    support = ("(tn + fp)", "(tp + fn)")
    # Metric name -> expressions for class 0 and class 1.
    class_metrics = {
        "precision_score": (safe_divide("tn", "tn + fn"), METRICS["precision_score"]),
        "recall_score": (safe_divide("tn", "tn + fp"), METRICS["recall_score"]),
        "f1_score": (safe_divide("2 * tn", "2 * tn + fn + fp"), METRICS["f1_score"]),
    }
    report_rows = {
        "0": ([neg for neg, _ in class_metrics.values()], support[0]),
        "1": ([pos for _, pos in class_metrics.values()], support[1]),
        "macro avg": (
            [f"({neg} + {pos}) / 2" for neg, pos in class_metrics.values()],
            records,
        ),
        "weighted avg": (
            [
                safe_divide(f"{neg} * {support[0]} + {pos} * {support[1]}", records)
                for neg, pos in class_metrics.values()
            ],
            records,
        ),
        "accuracy": (["double(NULL)", "double(NULL)", METRICS["accuracy"]], records),
    }
    report = explode_records(
        {
            "report_line": literal(name),
            **dict(zip(class_metrics, values)),
            "support": row_support,
        }
        for name, (values, row_support) in report_rows.items()
    )
    return confusion_counts(scored, threshold, by, label).selectExpr(quoted(by), report)


def threshold_summary(
    scored: DataFrame, threshold: float, by: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Return precision, recall, TPR and FPR at the given threshold, rounded to three decimals."""
    summary_metrics = {
        name: METRICS[name] for name in ("precision_score", "recall_score")
    }
    summary_metrics |= {"tpr": METRICS["recall_score"], "fpr": METRICS["fpr"]}
    return confusion_counts(scored, threshold, by, label).selectExpr(
        quoted(by),
        *metric_exprs("records"),
        *alias_exprs(
            {name: f"round({expr}, 3)" for name, expr in summary_metrics.items()}
        ),
    )


def threshold_sweep(
    scored: DataFrame, by: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Compute counts and metrics at every whole-percent threshold. `is_best` marks the lowest with the best F1.

    Each row is counted once, in the bucket of the first threshold that it does not exceed, so the stages
    after the scan handle only 101 rows per model.
    """
    nearest_percent = "int(prob * 100 + 0.5D)"
    bucket_expr = f"{nearest_percent} + int(prob > {nearest_percent} / 100D)"
    bucket_counts = _sum_class_counts(
        _select_class_indicators(scored, by, label).selectExpr(
            "*", f"{bucket_expr} AS step"
        ),
        by,
        "step",
    )

    def sum_buckets(count_column: str, comparison: str) -> str:
        return f"aggregate(steps, 0L, (n, x) -> n + if(x.step {comparison} threshold_percent, x.{count_column}, 0))"

    counts = {
        "tp": sum_buckets("positives", ">"),
        "fp": sum_buckets("negatives", ">"),
        "fn": sum_buckets("positives", "<="),
        "tn": sum_buckets("negatives", "<="),
    }
    f1_desc_window = (
        f"OVER (PARTITION BY {quoted(by)} ORDER BY f1_score DESC, threshold_percent)"
    )
    return (
        bucket_counts.groupBy(by)
        .agg(F.expr("collect_list(struct(step, positives, negatives)) AS steps"))
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_percent")
        .selectExpr(
            quoted(by),
            "threshold_percent",
            *alias_exprs({name: counts[name] for name in CONFUSION_COUNTS}),
        )
        .selectExpr(
            "*",
            *metric_exprs("precision_score", "recall_score", "fpr", "f1_score", "mcc"),
        )
        .selectExpr("*", f"row_number() {f1_desc_window} = 1 AS is_best")
    )
