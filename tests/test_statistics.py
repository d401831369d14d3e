"""Tests for correlation, variance inflation factors (VIF), quantiles, ranking and approximate reports."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_df, records, read_table_records
from visitcast.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PREDICTORS
from visitcast.operators import batches, correlation, profiling, ranking
from visitcast.queries import evaluation, exploration, sessions


def numbers(spark, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return make_df(spark, rows, ", ".join(f"{name} double" for name in columns))


def test_vif_matches_per_column_regression(spark, data_dir, many_tasks):
    expected = brute_force.variance_inflation_factors(
        brute_force.design(read_table_records(data_dir, "training_rows"))[0]
    )
    actual = {
        row["feature"]: row
        for row in records(exploration.variance_inflation(spark, data_dir))
    }
    assert [actual[name]["vif"] for name in PREDICTORS] == pytest.approx(
        expected, rel=1e-9
    )
    assert [actual[name]["dropped"] for name in PREDICTORS] == [
        vif > 10 for vif in expected
    ]


def test_vif_is_null_only_for_collinear_zero_and_all_null_columns(spark):
    a, b, c = np.random.default_rng(0).normal(size=(3, 60))
    df = numbers(
        spark,
        a=a,
        copy=-3 * a,
        zero=0 * a,
        empty=[None] * 60,
        huge=b * 1e12,
        tiny=c * 1e-12,
    )
    actual = {
        row["feature"]: row["vif"]
        for row in records(correlation.variance_inflation(df, df.columns))
    }
    _, vif_b, vif_c = brute_force.variance_inflation_factors(np.column_stack([a, b, c]))
    assert actual == pytest.approx(
        {
            "a": None,
            "copy": None,
            "zero": None,
            "empty": None,
            "huge": vif_b,
            "tiny": vif_c,
        }
    )


def test_correlation_is_numerically_stable_with_large_offset_and_unpaired_outlier(
    spark, many_tasks
):
    a, noise = np.random.default_rng(0).integers(100, size=(2, 400)).astype(float)
    df = numbers(spark, a=[*(a + 1e12), 1e18], b=[*(a + noise), None])
    [actual] = records(
        correlation.correlation_matrix(df, ["a", "b"]).where("column_a < column_b")
    )
    assert actual["pair_rows"] == 400
    assert actual["correlation"] == pytest.approx(
        np.corrcoef(a, a + noise)[0, 1], rel=1e-6
    )


def test_moments_are_numerically_stable_with_large_offset(spark):
    [actual] = records(
        profiling.describe(numbers(spark, x=[1e12 + 1, 1e12 + 2, 1e12 + 6]), ["x"])
    )
    assert actual["std_sample"] == pytest.approx(7**0.5)
    assert actual["skewness"] == pytest.approx(6 / (14 / 3) ** 1.5)


def test_tree_aggregate_merges_results_from_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 3)
    df = spark.range(1_000, numPartitions=11).selectExpr("double(id)")
    assert (
        batches.tree_aggregate_batches(
            df, lambda batch: [batch.column(0).to_numpy().sum()], np.add
        )
        == 499_500
    )


def test_running_totals_span_partitions_and_preserve_null_keys(spark, many_tasks):
    df = spark.range(900).selectExpr("if(id % 3 = 0, NULL, 'hot') AS key", "id")
    actual = records(
        ranking.with_running_totals(df, ["key"], [F.desc("id")], {"ids": "id"})
    )
    assert len(actual) == 900
    for row in actual:
        group_ids = [
            row_id for row_id in range(900) if (row_id % 3 == 0) == (row["key"] is None)
        ]
        assert row["ids_so_far"] == sum(
            row_id for row_id in group_ids if row_id >= row["id"]
        )
        assert row["ids_total"] == sum(group_ids)


def test_row_indices_are_consecutive_across_partitions(spark, many_tasks):
    indexed_df = ranking.with_row_index(
        spark.range(500).selectExpr("499 - id AS value"), ["value"], "place"
    )
    assert sorted(map(tuple, indexed_df.collect())) == [
        (index, index) for index in range(500)
    ]


def test_replicate_rows_expands_large_counts_across_partitions(spark):
    counts_df = make_df(
        spark,
        [{"name": "few", "n": 2}, {"name": "many", "n": 400_001}],
        "name string, n long",
    )
    agg_exprs = [
        "count(DISTINCT copy)",
        "count(*)",
        "max(copy)",
        "count(DISTINCT task) > 1",
    ]
    replicated_df = ranking.replicate_rows(counts_df, "n", "copy").withColumn(
        "task", F.spark_partition_id()
    )
    actual = replicated_df.groupBy("name").agg(*map(F.expr, agg_exprs)).collect()
    assert sorted(map(tuple, actual)) == [
        ("few", 2, 2, 1, False),
        ("many", 400_001, 400_001, 400_000, True),
    ]


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    rows = read_table_records(data_dir, "training_rows")
    actual = records(exploration.approx_column_profile(spark, data_dir))
    assert sorted(stats["column_name"] for stats in actual) == sorted(
        ["clientid", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    )
    for stats in actual:
        values = [
            row[stats["column_name"]]
            for row in rows
            if row[stats["column_name"]] not in (None, "(not set)")
        ]
        assert stats["non_null"] == len(values)
        assert stats["approx_distinct"] == pytest.approx(len(set(values)), rel=0.03)
        for name, quantile in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            if stats["column_name"] in NUMERIC_COLUMNS and values:
                assert stats[name] in values
                assert np.less(values, stats[name]).mean() - 0.01 <= quantile
                assert np.less_equal(values, stats[name]).mean() + 0.01 >= quantile
            else:
                assert stats[name] is None


def test_approx_rolling_cohorts_are_within_tolerance(spark, data_dir):
    ids_by_day = {}
    for row in read_table_records(data_dir, "web_sessions"):
        if row["clientid"] not in (None, "null"):
            ids_by_day.setdefault(
                datetime.strptime(row["table_suffix"], "%Y%m%d").date(), []
            ).append(row["clientid"])
    actual = records(sessions.approx_rolling_cohorts(spark, data_dir))
    assert {stats["target_date"]: stats["shard_rows"] for stats in actual} == {
        day: len(ids_by_day[day]) for day in ids_by_day
    }
    for stats in actual:
        for days in (1, 30, 90):
            cohort = set().union(
                *(
                    ids_by_day.get(stats["target_date"] + timedelta(n), ())
                    for n in range(days + 1)
                )
            )
            assert stats[f"cohort_{days}"] == pytest.approx(len(cohort), rel=0.03)


def test_approx_roc_auc_is_within_tolerance_with_clustered_and_tied_scores(
    spark, data_dir
):
    scored = [
        row
        for row in read_table_records(data_dir, "holdout_scores")
        if row["prob"] is not None
    ]
    actual = records(evaluation.approx_roc_auc(spark, data_dir))
    assert sorted(metrics["model_name"] for metrics in actual) == sorted(
        {row["model_name"] for row in scored}
    )
    for metrics in actual:
        probs, labels = brute_force.design(
            [row for row in scored if row["model_name"] == metrics["model_name"]],
            ["prob"],
        )
        assert (metrics["positives"], metrics["negatives"]) == (
            labels.sum(),
            (1 - labels).sum(),
        )
        expected = (
            brute_force.roc_auc(probs[:, 0], labels) if 0 < labels.mean() < 1 else None
        )
        assert metrics["approx_auc"] == pytest.approx(expected, abs=0.002)
