"""Significance tests and goodness of fit for an unregularised logistic regression without an intercept."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from visitcast.learning.labelled import Labelled
from visitcast.learning.likelihood import (
    LikelihoodEstimate,
    has_unique_maximum,
    maximise_likelihood,
)
from visitcast.learning.linear import TrainingSet
from visitcast.model import Model

# Half-width of a 95% confidence interval, in standard errors.
_Z_95 = 1.959964
_SMALLEST_P_VALUE = 1e-300


class Coefficient(NamedTuple):
    """One row of a regression table. Statistics are None if the likelihood has no unique finite maximum."""

    stage: str
    feature: str
    coefficient: float | None = None
    std_error: float | None = None
    z_score: float | None = None
    p_value: float | None = None
    significant: bool = False


class FitSummary(NamedTuple):
    """A coefficient's 95% confidence interval and its stage's goodness of fit against the intercept-only null model."""

    stage: str
    feature: str
    ci_lower: float | None
    ci_upper: float | None
    observations: int
    df_model: int
    df_residual: int
    log_likelihood: float | None = None
    null_log_likelihood: float | None = None
    pseudo_r2: float | None = None
    lr_statistic: float | None = None
    lr_p_value: float | None = None
    aic: float | None = None
    bic: float | None = None


@dataclass(frozen=True)
class _RegressionStage:
    name: str
    features: Sequence[str]
    estimate: LikelihoodEstimate | None

    def table(self, alpha: float) -> list[Coefficient]:
        if self.estimate is None:
            return [Coefficient(self.name, feature) for feature in self.features]
        weights = self.estimate.coefficients.tolist()
        std_errors = self.estimate.standard_errors.tolist()
        rows = []
        for feature, weight, std_error in zip(
            self.features, weights, std_errors, strict=True
        ):
            p_value = math.erfc(abs(weight / std_error) / math.sqrt(2))
            rows.append(
                Coefficient(
                    self.name,
                    feature,
                    weight,
                    std_error,
                    weight / std_error,
                    p_value,
                    p_value < alpha,
                )
            )
        return rows


def fit_significance_stages(
    data: Labelled, features: Sequence[str], alpha: float = 0.05
) -> tuple[list[Coefficient], Model | None]:
    """Fit the 'full' stage on all features and the 'reduced' stage on those significant at level `alpha`.

    Return the combined regression table and the reduced model, which is None if there is no unique finite maximum.
    """
    stages = _fit_stages(data, features, alpha)
    table = [row for stage in stages for row in stage.table(alpha)]
    if stages[0].estimate is None:
        return table, None
    weights = {row.feature: row.coefficient for row in table if row.stage == "reduced"}
    return table, Model.linear(
        "reduced", 0.0, weights, {name: data.summaries[name].mean for name in weights}
    )


def summarise_fits(
    data: Labelled, features: Sequence[str], alpha: float = 0.05
) -> list[FitSummary]:
    """Return the confidence interval and goodness-of-fit statistics for each row from `fit_significance_stages`."""
    summaries = []
    for stage in _fit_stages(data, features, alpha):
        counts = data.size, len(stage.features) - 1, data.size - len(stage.features)
        fit_stats = (
            _goodness_of_fit(stage.estimate, data.class_sizes) if stage.estimate else {}
        )
        for row in stage.table(alpha):
            bounds = [
                row.coefficient + z * row.std_error if stage.estimate else None
                for z in (-_Z_95, _Z_95)
            ]
            summaries.append(
                FitSummary(stage.name, row.feature, *bounds, *counts, **fit_stats)
            )
    return summaries


def chi_squared_survival(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, computed as a finite sum for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (step + dof % 2 / 2 for step in range(dof // 2))
    tail = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    tail += math.erfc(math.sqrt(half)) if dof % 2 else 0
    return min(tail, 1.0) if tail >= _SMALLEST_P_VALUE else 0.0


def _fit_stages(
    data: Labelled, features: Sequence[str], alpha: float
) -> list[_RegressionStage]:
    """Fit the full and reduced stages. A unique finite maximum for all features implies one for any subset."""
    if not data.size or not features:
        return [_RegressionStage("full", features, None)]
    with TrainingSet(data.rows, data.summaries, data.label) as training_set:
        full = _RegressionStage(
            "full",
            features,
            (
                maximise_likelihood(training_set, features)
                if has_unique_maximum(training_set, features)
                else None
            ),
        )
        significant = [row.feature for row in full.table(alpha) if row.significant]
        return (
            [
                full,
                _RegressionStage(
                    "reduced",
                    significant,
                    maximise_likelihood(training_set, significant),
                ),
            ]
            if significant
            else [full]
        )


def _goodness_of_fit(
    estimate: LikelihoodEstimate, class_sizes: Sequence[int]
) -> dict[str, float | None]:
    num_rows = sum(class_sizes)
    num_params = len(estimate.coefficients)
    model_ll = estimate.log_likelihood
    null_ll = math.fsum(
        count * math.log(count / num_rows) for count in class_sizes if count
    )
    return {
        "log_likelihood": model_ll,
        "null_log_likelihood": null_ll,
        "pseudo_r2": 1 - model_ll / null_ll if null_ll else None,
        "lr_statistic": 2 * (model_ll - null_ll),
        "lr_p_value": (
            chi_squared_survival(2 * (model_ll - null_ll), num_params - 1)
            if num_params > 1
            else None
        ),
        "aic": 2 * num_params - 2 * model_ll,
        "bic": num_params * math.log(num_rows) - 2 * model_ll,
    }
