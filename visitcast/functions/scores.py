"""SQL expressions over model scores: probabilities, predicted labels and audience bins."""

from dataclasses import dataclass
from itertools import pairwise

from visitcast.functions.sql import literal


def sigmoid(log_odds: str) -> str:
    """Apply the logistic function. Extreme log odds saturate at 0 or 1."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def predict_label(prob: str, threshold: float) -> str:
    """Return 1 if the probability is strictly above the threshold, otherwise 0 (including for null)."""
    return f"if({prob} > {literal(float(threshold))}, 1, 0)"


def class_probabilities(prob: str) -> str:
    """Build an array of (label, prob) structs for both classes, positive class first."""
    return f"array(struct(1 AS label, {prob} AS prob), struct(0 AS label, 1D - {prob} AS prob))"


def round_score(prob: str) -> str:
    """Round a probability half up to three decimals, the precision used in audiences."""
    return f"round({prob}, 3)"


@dataclass(frozen=True)
class ScoreBins:
    """Labelled [low, high) score bins starting at 0. Null and out-of-range scores get the last label."""

    thresholds: tuple[float, ...] = (0.25, 0.5, 0.755)
    labels: tuple[str, ...] = ("low", "medium", "high", "top")

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.thresholds) + 1:
            raise ValueError(
                f"{len(self.thresholds)} thresholds need one more label, got {self.labels}"
            )
        if not self.thresholds or any(
            low >= high for low, high in pairwise(self.thresholds)
        ):
            raise ValueError(
                f"thresholds must be given in rising order, got {self.thresholds}"
            )

    def label_of(self, score: str) -> str:
        """Build a CASE expression that maps a published score to its bin label."""
        ranges = pairwise(map(float, (0, *self.thresholds)))
        branches = " ".join(
            f"WHEN {score} >= {literal(low)} AND {score} < {literal(high)} THEN {literal(label)}"
            for (low, high), label in zip(ranges, self.labels)
        )
        return f"CASE {branches} ELSE {literal(self.labels[-1])} END"
