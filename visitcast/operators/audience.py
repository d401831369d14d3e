"""Build audiences from predictions, with one score, bin or predicted label per visitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.columns import LABEL
from visitcast.functions.scores import ScoreBins, predict_label, round_score
from visitcast.functions.sql import alias_columns, quoted


def explode_class_scores(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """Explode stored predictions into one row per class: (clientid, prediction_date, label, prob)."""
    return predictions.selectExpr(
        "clientid", "prediction_date", f"inline({quoted(f'predicted_{label}_probs')})"
    )


def get_max_scores(
    scores_df: DataFrame, bins: ScoreBins, *passthrough_columns: str
) -> DataFrame:
    """Return the maximum `prob`, its rounded `score` and its `score_bin` per prediction_date and visitor.

    `passthrough_columns` are kept in the output and must be constant for each visitor and date.
    """
    max_scores_df = scores_df.groupBy(
        "prediction_date", "clientid", *map(quoted, passthrough_columns)
    ).agg(F.expr("max(prob) AS prob"))
    return _with_score_and_bin(max_scores_df, bins)


def build_binned_audience(
    predictions: DataFrame, bins: ScoreBins, label: str = LABEL
) -> DataFrame:
    """Apply `get_max_scores` to the positive-class (conversion) predictions, omitting visitors who have none."""
    return get_max_scores(
        explode_class_scores(predictions, label).where("label = 1"), bins
    )


def build_binary_audience(
    predictions: DataFrame, threshold: float, label: str = LABEL
) -> DataFrame:
    """Return one row per visitor, with `predicted_<label>` set to 1 if any prediction exceeds the threshold."""
    max_prob = f"max(array_max(filter({quoted(f'predicted_{label}_probs')}, entry -> entry.label = 1).prob))"
    return predictions.groupBy("clientid").agg(
        *alias_columns({f"predicted_{label}": predict_label(max_prob, threshold)})
    )


def build_current_audience(
    predictions: DataFrame, bins: ScoreBins, label: str = LABEL
) -> DataFrame:
    """Return each visitor's score and bin for their latest prediction date, and the number of days scored.

    Also supports streaming input, as it uses a single aggregation with per-visitor state bounded by the date count.
    """
    aggregations = {
        "latest": "max(struct(prediction_date, prob))",
        "days": "collect_set(prediction_date)",
    }
    latest_df = (
        explode_class_scores(predictions, label)
        .where("label = 1")
        .groupBy("clientid")
        .agg(*alias_columns(aggregations))
        .selectExpr(
            "clientid",
            "latest.prediction_date",
            "bigint(size(days)) AS days_scored",
            "latest.prob",
        )
    )
    return _with_score_and_bin(latest_df, bins).drop("prob")


def _with_score_and_bin(df: DataFrame, bins: ScoreBins) -> DataFrame:
    scores_df = df.selectExpr("*", f"{round_score('prob')} AS score")
    return scores_df.selectExpr("*", f"{bins.label_of('score')} AS score_bin")
