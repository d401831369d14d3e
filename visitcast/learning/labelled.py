"""Labelled training data and the summary statistics shared by all learners."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from visitcast.columns import LABEL
from visitcast.functions.sql import quoted
from visitcast.operators.cleaning import mean_imputation_exprs, replace_columns
from visitcast.operators.distributions import ColumnSummary, summarise_columns


@dataclass(frozen=True)
class Labelled:
    """A DataFrame with a binary label, along with its numeric feature summaries and class counts."""

    rows: DataFrame
    label: str
    summaries: Mapping[str, ColumnSummary]
    class_sizes: tuple[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label: str = LABEL
    ) -> "Labelled":
        """Compute summary statistics in one pass and validate that every label is 0 or 1."""
        class_columns = ("in_class_0", "in_class_1")
        indicator_exprs = (
            f"if(double({quoted(label)}) = {value}, 1, NULL) AS {name}"
            for value, name in enumerate(class_columns)
        )
        summaries = summarise_columns(
            df.selectExpr(*map(quoted, features), *indicator_exprs),
            [*features, *class_columns],
        )
        negatives, positives = (summaries.pop(name) for name in class_columns)
        if num_invalid := negatives.rows - negatives.values - positives.values:
            raise ValueError(
                f"the label {label} must be 0 or 1, but is not in {num_invalid} rows"
            )
        return cls(df, label, summaries, (negatives.values, positives.values))

    @property
    def features(self) -> list[str]:
        return list(self.summaries)

    @property
    def size(self) -> int:
        return sum(self.class_sizes)

    @property
    def has_both_classes(self) -> bool:
        return all(self.class_sizes)

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """Sample weights for class 0 and class 1 that give both classes the same total weight."""
        negatives, positives = self.class_sizes
        return self.size / (2 * negatives), self.size / (2 * positives)

    @property
    def filled(self) -> DataFrame:
        """The DataFrame with features cast to double and nulls imputed with the mean."""
        return replace_columns(self.rows, mean_imputation_exprs(self.summaries))
