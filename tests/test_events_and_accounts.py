"""Tests for custom event timing and cross-device identity resolution."""

from datetime import date

from tests.support import PAYMENT_PAGE, to_epoch_seconds, make_df, hit, session
from visitcast.functions.hits import is_event
from visitcast.operators.event_timing import days_since_event, measure_event_leakage
from visitcast.operators.identity import resolve_customer_devices, sign_in_map
from visitcast.sources import schemas

LATE = to_epoch_seconds(date(2021, 4, 1), 23, 59)
DAY = 86_400
JOINS = {"eventinfo": {"eventcategory": "join"}}
BUYS = {"transaction": {"transactionid": ""}}


def test_event_leakage_counts_events_before_on_and_after_conversion_date(spark):
    rows = [
        session("over midnight", LATE, [hit(1, **JOINS), hit(2, seconds=60, **BUYS)]),
        session("just before", LATE, [hit(1, **JOINS), hit(2, seconds=59, **BUYS)]),
        session("at once", LATE, [hit(1, **JOINS, **BUYS)]),
        session("never buys", LATE, [hit(1, **JOINS)]),
        session("never joins", LATE, [hit(1, **BUYS)]),
    ]
    events = {name: is_event(name) for name in ("join", "video")}
    actual = measure_event_leakage(
        make_df(spark, rows * 2, schemas.SESSIONS_SCHEMA), events
    )
    assert actual.collect() == [
        ("join", 4, 3, 1, 1, 1, 2 / 3),
        ("video", 0, 0, 0, 0, 0, None),
    ]


def test_days_since_event_is_cut_off_at_conversion(spark):
    rows = [
        session("early", LATE, [hit(1, **JOINS)]),
        session("early", LATE + 60, [hit(1), hit(2, PAYMENT_PAGE)]),
        session("early", LATE + 9 * DAY, [hit(1)]),
        session("while paying", LATE, [hit(1), hit(2, PAYMENT_PAGE, **JOINS)]),
        session("passive", LATE, [hit(1, isinteraction=False, **JOINS), hit(2)]),
    ]
    actual = (
        days_since_event(
            make_df(spark, rows, schemas.SESSIONS_SCHEMA), is_event("join")
        )
        .orderBy("clientid")
        .collect()
    )
    assert actual == [
        ("early", LATE + 60, LATE, 2),
        ("passive", LATE, None, 0),
        ("while paying", LATE, None, 0),
    ]


def test_resolves_customers_across_devices_without_transitive_links(spark):
    sign_ins = [
        ("phone", 1),
        ("laptop", 1),
        ("kiosk", 1),
        ("kiosk", 2),
        ("kiosk", 3),
        ("stranger", 3),
    ]
    rows = [
        session(
            device, LATE, [], customdimensions=[{"index": 11, "value": str(crm_id)}]
        )
        for device, crm_id in sign_ins
    ]
    customers = make_df(
        spark,
        [{"crm_id": 1, "clientid": "phone"}, {"crm_id": 2}] * 2,
        schemas.CRM_USERS_SCHEMA,
    )
    actual = resolve_customer_devices(
        sign_in_map(make_df(spark, rows * 2, schemas.SESSIONS_SCHEMA), customers),
        customers,
    )
    assert sorted(actual.collect()) == [
        ("kiosk", 2, "account"),
        ("laptop", 1, "account"),
        ("phone", 1, "cookie"),
    ]
