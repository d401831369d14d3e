"""Tests for computing exact ROC AUC with bounded partition sizes."""

import pytest

from tests import brute_force
from tests.support import records
from visitcast.columns import LABEL
from visitcast.operators import evaluation, ranking
from visitcast.sources.tables import materialise


@pytest.mark.parametrize("size", [1_000, 3_000])
def test_partition_size_stays_bounded_as_score_count_grows(spark, monkeypatch, size):
    materialised_dfs = []

    def materialise_spy(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(ranking, "materialise", materialise_spy)
    monkeypatch.setattr(evaluation, "SCORES_PER_TASK", 150)
    scored_df = spark.range(size, numPartitions=4).selectExpr(
        "'model' AS model_name",
        "if(id % 3 = 0, 0.5D, abs(sin(id))) AS prob",
        f"int(id % 7 < 2) AS {LABEL}",
    )
    [metrics] = records(evaluation.compute_model_metrics(scored_df))

    probs, labels = (
        brute_force.column(records(scored_df), name) for name in ("prob", LABEL)
    )
    assert metrics["roc_auc"] == pytest.approx(
        brute_force.roc_auc(probs, labels), abs=1e-12
    )
    partition_sizes = [
        count for _, count in materialised_dfs[0].groupBy("slice").count().collect()
    ]
    assert sum(partition_sizes) == len(set(probs)) and max(partition_sizes) <= 200
