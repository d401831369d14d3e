"""Tests for multi-day feature backfills and production schedule replay."""

from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, get_file_mtimes, records, stopped_at_commit
from visitcast.operators.features import (
    SERVING_RULES,
    FeatureRules,
    build_daily_features,
    build_features,
)
from visitcast.operators.scoring import score
from visitcast.plans.replaying import replay_schedule
from visitcast.queries.standard import TODAY, YESTERDAY
from visitcast.settings import Settings
from visitcast.sources.models import ModelStore
from visitcast.sources.tables import read_table, get_table_path
from visitcast.windows import RunWindow


def build_single_day_features(sessions_df, day, rules):
    return build_features(sessions_df, RunWindow.daily(day + timedelta(1), 30), rules)


def test_multi_day_backfill_matches_single_day_runs(spark, data_dir):
    sessions_df = read_table(spark, data_dir, "web_sessions")
    days = [date(2021, 5, 9), date(2021, 7, 8), YESTERDAY]
    expected = [
        row
        for day in days
        for row in records(build_single_day_features(sessions_df, day, SERVING_RULES))
    ]
    assert expected
    assert_same_rows(
        build_daily_features(sessions_df, days, 30, SERVING_RULES), expected
    )


def test_replay_uses_point_in_time_models_after_interruption(
    spark, sample_dir, tmp_path
):
    settings = Settings(
        get_table_path(sample_dir, "web_sessions"), str(tmp_path), rules=FeatureRules()
    )
    with stopped_at_commit(5):
        replay_schedule(spark, settings, date(2021, 5, 1), TODAY)
    actual = records(replay_schedule(spark, settings, date(2021, 5, 1), TODAY))

    may_model_name = "prop_model_20210501_20210531_monthly"
    june_model_name = "prop_model_20210601_20210701_monthly"
    days = (date(2021, 5, 31) + timedelta(offset) for offset in range(40))
    expected_schedule = {
        (day, june_model_name if day.month == 7 else may_model_name) for day in days
    }
    assert {
        (row["prediction_date"], row["model_name"]) for row in actual
    } == expected_schedule
    day = date(2021, 6, 30)
    model = ModelStore(spark, f"{tmp_path}/models").load(may_model_name)
    scored_df = score(
        build_single_day_features(
            read_table(spark, sample_dir, "web_sessions"), day, settings.rules
        ),
        model,
    )
    expected_scores = dict(scored_df.groupBy("clientid").max("prob").collect())
    served_scores = {
        row["clientid"]: row["score"] for row in actual if row["prediction_date"] == day
    }
    assert served_scores == pytest.approx(expected_scores, abs=0.0005)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(replay_schedule(spark, settings, date(2021, 5, 1), TODAY), actual)
    assert get_file_mtimes(tmp_path) == mtimes_before
