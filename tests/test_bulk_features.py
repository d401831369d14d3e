"""Bulk and daily feature builds, which avoid shuffling each session row once per window."""

from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    to_epoch_seconds,
    make_df,
    hit,
    records,
    session,
)
from visitcast.operators import features
from visitcast.operators.features import (
    SERVING_RULES,
    build_bulk_features,
    build_daily_features,
    build_features,
)
from visitcast.queries.standard import TODAY, YESTERDAY
from visitcast.sources import schemas
from visitcast.sources.tables import read_table
from visitcast.windows import RunWindow


def test_daily_features_use_single_shuffle_for_low_volume_visitors(spark):
    days = [YESTERDAY - timedelta(offset) for offset in range(20)]
    sessions = make_df(
        spark,
        [session("regular", to_epoch_seconds(day), [hit(1)]) for day in days],
        schemas.SESSIONS_SCHEMA,
    )
    features_df = build_daily_features(sessions, days, 30)
    assert (
        features_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 1
    )
    assert sorted(row["count_session"] for row in records(features_df)) == [
        *range(2, 21),
        20,
    ]


@pytest.mark.parametrize("daily", [True, False])
def test_low_and_high_volume_visitors_match_per_window_features(
    spark, awkward_dir, monkeypatch, daily
):
    monkeypatch.setattr(features, "SMALL_VISITOR_ROWS", 7)
    sessions = read_table(spark, awkward_dir, "web_sessions")
    if daily:
        windows = [RunWindow.daily(today, 30) for today in (YESTERDAY, TODAY)]
        actual = build_daily_features(
            sessions, [window.target_date for window in windows], 30, SERVING_RULES
        )
    else:
        windows = [RunWindow.plan(TODAY - timedelta(70), 30, 30, TODAY)]
        actual = build_bulk_features(sessions, windows[0], SERVING_RULES)
    expected = [
        row
        for window in windows
        for row in records(build_features(sessions, window, SERVING_RULES))
    ]
    assert expected
    assert_same_rows(actual, expected)
