"""Tests that the solver skips loss evaluations that cannot affect the fit."""

import pytest

from visitcast.columns import LABEL
from visitcast.learning.labelled import Labelled
from visitcast.learning.linear import FitSpec, TrainingSet
from visitcast.learning.losses import log_loss


def test_zero_weight_rows_and_duplicate_fits_add_no_loss_evaluations(spark):
    df = spark.range(400, numPartitions=2).selectExpr(
        "sin(id) AS x", f"int(id % 3 = 0) AS {LABEL}", "id % 4 AS part"
    )
    summaries = Labelled.of(df, ["x"]).summaries
    spec = FitSpec(["x"], (0.5, 0, 0, 2), l2=1.0)

    def fit_and_count_evaluations(df, specs):
        evaluation_count = spark.sparkContext.accumulator(0)

        def counting_loss(margin):
            evaluation_count.add(margin.size)
            return log_loss(margin)

        with TrainingSet(df, summaries, stratum="part") as training_set:
            return training_set.fit(specs, counting_loss), evaluation_count.value

    [baseline_fit], baseline_evaluations = fit_and_count_evaluations(
        df.where("part IN (0, 3)"), [spec]
    )
    batched_fits, batched_evaluations = fit_and_count_evaluations(df, [spec] * 3)
    assert batched_evaluations == baseline_evaluations > 0
    assert [fit.weights["x"] for fit in batched_fits] == pytest.approx(
        [baseline_fit.weights["x"]] * 3
    )
