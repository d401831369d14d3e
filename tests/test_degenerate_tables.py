"""Tests that all queries handle empty tables and that training queries handle single-class tables."""

import pytest

from tests.support import get_all_queries, records, read_table_records, write_table
from visitcast.columns import LABEL

QUERIES = get_all_queries()

# Reports that return a fixed set of rows even on empty input. All other queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "anova_k_best": 22,
    "approx_column_profile": 42,
    "backtest_stored_models": 3,
    "check_run_windows": 5,
    "column_quality": 50,
    "correlation_matrix": 784,
    "custom_event_leakage": 4,
    "describe_measures": 27,
    "grid_search_logistic": 80,
    "leakage_ranking": 27,
    "logit_fit_summary": 22,
    "logit_significance": 22,
    "profile_training_table": 353,
    "screen_columns": 41,
    "tree_importance": 22,
    "tune_resampling_ratios": 9,
    "variance_inflation": 22,
}

SINGLE_CLASS_ROW_COUNTS = {
    "anova_k_best": 22,
    "combine_selected_features": 0,
    "compare_feature_sets": 0,
    "explore_select_tune_compare": 0,
    "grid_search_logistic": 80,
    "logit_fit_summary": 22,
    "logit_significance": 22,
    "logit_weight_importance": 0,
    "recursive_feature_elimination": 0,
    "retrain_monthly_warm_start": 0,
    "significant_logit_holdout": 60,
    "train_and_choose_threshold": 0,
    "train_conversion_model": 0,
    "tree_importance": 22,
    "tune_resampling_ratios": 9,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    actual = records(QUERIES[name](spark, empty_dir))
    assert len(actual) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        value == 0
        for row in actual
        for value in row.values()
        if isinstance(value, float)
    )


def training_table(output_dir, awkward_dir, converters):
    rows = read_table_records(awkward_dir, "training_rows")[:60]
    write_table(
        output_dir,
        "training_rows",
        [{**row, LABEL: int(i < converters)} for i, row in enumerate(rows)],
    )
    write_table(
        output_dir,
        "prediction_rows",
        read_table_records(awkward_dir, "prediction_rows"),
    )
    return str(output_dir)


@pytest.mark.parametrize("name", SINGLE_CLASS_ROW_COUNTS)
def test_query_handles_no_positive_labels(spark, awkward_dir, tmp_path, name):
    actual = records(
        QUERIES[name](spark, training_table(tmp_path, awkward_dir, converters=0))
    )
    assert len(actual) == SINGLE_CLASS_ROW_COUNTS[name]
    assert all(
        value == 0
        for row in actual
        for value in row.values()
        if isinstance(value, float)
    )


@pytest.mark.parametrize("name", ["grid_search_logistic", "tune_resampling_ratios"])
def test_metrics_are_zero_when_single_positive_cannot_cover_train_and_test(
    spark, awkward_dir, tmp_path, name
):
    actual = records(
        QUERIES[name](spark, training_table(tmp_path, awkward_dir, converters=1))
    )
    assert len(actual) == SINGLE_CLASS_ROW_COUNTS[name]
    assert all(
        value == 0
        for row in actual
        for value in row.values()
        if isinstance(value, float)
    )
