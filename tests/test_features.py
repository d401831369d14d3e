"""Feature tests using handcrafted visitors with known feature values, each covering one edge case."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from tests.support import PAYMENT_PAGE, to_epoch_seconds, make_df, hit, records, session
from visitcast.functions import hits
from visitcast.operators import visitors
from visitcast.operators.features import SERVING_RULES, FeatureRules, build_features
from visitcast.operators.journeys import FeatureGroup, JourneySpec, summarise_visitors
from visitcast.operators.sessionize import to_session_schema, sessionize
from visitcast.sources import schemas
from visitcast.windows import FutureWindowError, RunWindow

TODAY = date(2021, 7, 10)
WINDOW = RunWindow.plan(date(2021, 2, 1), 90, 30, TODAY)
NOON = to_epoch_seconds(date(2021, 4, 1))
DAY = 86_400
SALE = {"transaction": {"transactionid": "", "transactionrevenue": 2_500_000}}


def source(name):
    return {"trafficsource": {"source": name}}


def bought(*categories):
    return {
        **SALE,
        "product": [{"v2productcategory": category} for category in categories],
    }


SESSIONS = [
    session(None, NOON, [hit(1)]),
    session("null", NOON, [hit(1)]),
    session("no hits", NOON, []),
    session("converts at once", NOON, [hit(1, PAYMENT_PAGE), hit(2)]),
    session("left before the window", to_epoch_seconds(date(2021, 1, 31)), [hit(1)]),
    session(
        "converts midway",
        NOON,
        [hit(1), hit(2, "/b", 61.9), hit(3, PAYMENT_PAGE), hit(4, **bought("b", "a"))],
    ),
    session("converts midway", NOON + DAY, [hit(1, **bought("later"))], 2),
    session(
        "converted before the scan",
        to_epoch_seconds(date(2021, 1, 1)),
        [hit(1, PAYMENT_PAGE, **SALE)],
    ),
    session("converted before the scan", NOON, [hit(1)], 2),
    session("on the threshold", NOON - 30 * DAY, [hit(1)], **source("old")),
    session("on the threshold", NOON, [hit(1)], 2, **source("new")),
    session("forgets the channel", NOON, [hit(1)], channelgrouping="Direct"),
    session(
        "forgets the channel",
        NOON + 1_800,
        [hit(1, None), hit(2, None, 5), hit(3, isinteraction=False)],
        2,
    ),
    session("split at midnight", NOON, [hit(1), hit(3, "/b", 10)], **source("before")),
    session(
        "split at midnight",
        NOON,
        [hit(2, PAYMENT_PAGE)],
        visitstarttime=NOON + DAY // 2,
        **source("after"),
    ),
    session("returns without hits", to_epoch_seconds(date(2021, 1, 20)), [hit(1)]),
    session("returns without hits", NOON, None, 2),
]


@pytest.fixture(scope="module")
def sessions(spark):
    return make_df(spark, SESSIONS, schemas.SESSIONS_SCHEMA)


@pytest.fixture(scope="module")
def features(sessions):
    return records(build_features(sessions, WINDOW, SERVING_RULES))


@pytest.mark.parametrize(
    ("visitor", "expected"),
    [
        (
            "converts midway",
            {
                "count_session": 1,
                "count_hit": 2,
                "historic_session": 61,
                "has_converted": 1,
            },
        ),
        (
            "converts midway",
            {
                "num_interactions": 5,
                "transactionrevenue": 2.5,
                "products_array": "b---a",
            },
        ),
        (
            "converted before the scan",
            {"has_converted": 0, "count_hit": 1, "days_since_last_visit": 0},
        ),
        (
            "on the threshold",
            {
                "count_session": 1,
                "days_since_first_visit": 30,
                "earliest_source": "old",
            },
        ),
        (
            "on the threshold",
            {"days_since_last_visit": 31, "products_array": "(not set)"},
        ),
        (
            "forgets the channel",
            {
                "channelgrouping": None,
                "days_since_last_visit": 1,
                "time_latest_visit": 12.5,
            },
        ),
        (
            "forgets the channel",
            {"count_hit": 3, "num_interactions": 4, "single_page_rate": 1.0},
        ),
        (
            "split at midnight",
            {"count_session": 1, "count_hit": 1, "days_since_first_visit": 1},
        ),
        ("returns without hits", {"count_session": 1, "latest_visit_number": 1}),
    ],
)
def test_features_match_expected_values(features, visitor, expected):
    actual = [
        {name: row[name] for name in expected}
        for row in features
        if row["clientid"] == visitor
    ]
    assert actual and all(row == expected for row in actual)


def test_excludes_ineligible_visitors(features):
    excluded_ids = {row["clientid"] for row in SESSIONS} - {
        row["clientid"] for row in features
    }
    assert excluded_ids == {
        None,
        "null",
        "no hits",
        "converts at once",
        "left before the window",
    }


def test_split_visit_yields_all_touch_pairs_unless_single_touch_is_set(
    sessions, features
):
    def get_touch_pairs(rows):
        return sorted(
            (r["earliest_source"], r["latest_source"])
            for r in rows
            if r["clientid"] == "split at midnight"
        )

    assert get_touch_pairs(features) == [
        ("after", "after"),
        ("after", "before"),
        ("before", "after"),
        ("before", "before"),
    ]
    assert get_touch_pairs(
        records(build_features(sessions, WINDOW, FeatureRules(single_touch=True)))
    ) == [("before", "before")]


def test_serving_features_match_feature_table_schema(sessions):
    expected_schema = StructType.fromDDL(schemas.FEATURE_ROWS_SCHEMA)
    assert (
        build_features(sessions, WINDOW, SERVING_RULES).schema.simpleString()
        == expected_schema.simpleString()
    )


def test_supports_custom_label_conversion_and_flags(sessions):
    rules = FeatureRules(
        label_column="saw b",
        positive_terms=("hit.pagepath RLIKE '^/b$'", "hit.type = 'NEVER'"),
        conversion="hit.pagepath = '/b'",
        flags={"conversion": "NOT hit.isinteraction"},
    )
    by_visitor = {
        row["clientid"]: row for row in records(build_features(sessions, WINDOW, rules))
    }
    assert {visitor for visitor, row in by_visitor.items() if row["saw b"]} == {
        "converts midway",
        "split at midnight",
    }
    assert [visitor for visitor, row in by_visitor.items() if row["conversion"]] == [
        "forgets the channel"
    ]
    assert (
        by_visitor["converts midway"]["count_hit"],
        by_visitor["converts at once"]["count_hit"],
    ) == (1, 2)


def test_rejects_invalid_feature_rules(sessions):
    with pytest.raises(ValueError, match="count_hit"):
        build_features(
            sessions,
            WINDOW,
            replace(SERVING_RULES, flags={"count_hit": hits.IS_INTERACTION}),
        )
    with pytest.raises(ValueError, match="hit fields"):
        build_features(sessions, WINDOW, FeatureRules(conversion="pagepath = '/'"))


def test_hit_traces_preserve_null_positions(sessions):
    [trace] = (
        visitors.build_hit_traces(sessions).where(f"visitid = {NOON + 1_800}").collect()
    )
    assert trace.hits_pagepath == "[NULL, NULL]"
    assert trace.hits_time == '["2021-04-01 12:30:00.000", "2021-04-01 12:30:05.000"]'


def test_summarise_visitors_supports_custom_feature_group(sessions):
    shard_group = FeatureGroup(
        {"shard": "table_suffix"},
        visit={"shard": "min(shard)"},
        visitor={"first_shard": "min(shard)"},
    )
    for days, expected in ((30, "20210302"), (29, "20210401")):
        summary = summarise_visitors(
            sessions, [shard_group], JourneySpec(lookback_days=days)
        )
        assert (
            summary.where("clientid = 'on the threshold'").first().first_shard
            == expected
        )


@pytest.mark.parametrize(
    ("ts_type", "zone"), [("timestamp", UTC), ("timestamp_ntz", None)]
)
def test_builds_features_from_sessionized_event_log(spark, ts_type, zone):
    # This time falls in the DST gap of the Spark session time zone.
    start = datetime(2021, 3, 14, 2, 30, tzinfo=zone)
    event_log = [(0, "view"), (90, "click"), (120, "purchase"), (DAY, "view")]
    events = make_df(
        spark,
        [
            {
                "user_id": 7,
                "ts": start + timedelta(seconds=offset),
                "event_type": event_type,
            }
            for offset, event_type in event_log
        ],
        f"event_id long, ts {ts_type}, user_id long, event_type string",
    )
    rules = FeatureRules(
        positive_terms=(hits.is_event("purchase"),),
        conversion=hits.is_event("purchase"),
    )
    [row] = build_features(
        to_session_schema(sessionize(events)), WINDOW, rules
    ).collect()
    assert (row.last_visitid, row.time_latest_visit) == (
        to_epoch_seconds(start.date(), 2, 30),
        2.5,
    )
    assert (
        row.count_hit,
        row.historic_session,
        row.totals_newvisits,
        row.has_converted,
    ) == (2, 90, 1, 1)


def test_run_windows_are_clamped_to_today_and_cannot_start_today():
    assert (WINDOW.scan_start, WINDOW.end) == (date(2021, 1, 2), date(2021, 5, 2))
    assert WINDOW.following(90, TODAY) == RunWindow(date(2021, 5, 3), TODAY, 30)
    assert RunWindow.daily(TODAY, 30) == RunWindow(date(2021, 7, 9), TODAY, 30)
    with pytest.raises(FutureWindowError):
        RunWindow.plan(TODAY, 1, 30, TODAY)
