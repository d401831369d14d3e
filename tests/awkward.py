"""Generate small input tables dominated by edge cases. All ids and texts are synthetic."""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support import PAYMENT_PAGE, format_day, to_epoch_seconds, write_table
from visitcast.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PREDICTORS
from visitcast.sources.schemas import BEHAVIOUR_TYPES, HISTORY_TYPES

SECONDS_PER_DAY = 86_400
EDGE_CASE_IDS = [
    "NULL",
    "",
    " 7",
    "7",
    "7.10",
    "7.1",
    'a,"b"',
    "back\\slash",
    "two\nlines",
    "é😀",
    "#1",
    "null ",
]
TEXTS = [
    None,
    "",
    "(not set)",
    "a",
    "A",
    "a ",
    "Other",
    "é",
    "😀",
    "￮",
    'it\'s "so"',
    "x\\y",
    "${user.home}",
]
PAGES = [None, "/", "/a", '/"q"\\', PAYMENT_PAGE.lower(), "/Buy/Success/1"]
COORDINATES = [
    None,
    "",
    "(not set)",
    "12.5",
    " -3.25 ",
    "+.5",
    "7.",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1,5",
    "1e999",
]
TAGS = [
    "fresh_food",
    "breakfast_bars",
    "Fresh_Food",
    "cleaning_&_household",
    "pet_supplies",
    "",
    "(not set)",
    "-x/",
]
PROBS = [
    None,
    0.0,
    1.0,
    0.21,
    0.2100001,
    0.2494,
    0.2495,
    0.25,
    0.4995,
    0.5,
    0.58,
    0.7545,
    0.755,
    0.07,
    0.29,
    1e-9,
]


def write_edge_case_tables(output_dir: str, seed: int = 1) -> None:
    rng = Random(seed)
    visitors = [*EDGE_CASE_IDS, *(f"v{i}" for i in range(110))]
    training_days = [
        date(2021, 2, 1),
        date(2021, 2, 1),
        date(2021, 3, 1),
        date(2021, 4, 1),
    ]
    prediction_days = [
        date(2021, 5, 3),
        date(2021, 7, 2),
        date(2021, 7, 3),
        date(2021, 7, 6),
        date(2021, 7, 9),
    ]
    tables = {
        "web_sessions": _sessions(rng, [None, "null", *visitors, *["kiosk"] * 40]),
        "training_rows": _make_feature_rows(rng, visitors, training_days, 400),
        "prediction_rows": _make_feature_rows(rng, visitors, prediction_days, 200),
        "daily_results": [
            _make_prediction(rng, rng.choice(visitors), rng.choice(prediction_days[2:]))
            for _ in range(500)
        ],
        "holdout_scores": _make_holdout_scores(rng, visitors),
        "crm_users": [
            {"crm_id": rng.randrange(4), "clientid": clientid}
            for clientid in [None, "null", "7", "7", "v1 ", "v2"]
        ],
        "model_terms": _terms(rng, "m2020_all_features") + _terms(rng, "it's another"),
        "upload_destinations": _make_destinations(),
        "events": _make_events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows, files=3)


def _maybe_null(rng: Random, value: object, null_rate: float = 0.15) -> object:
    return None if rng.random() < null_rate else value


def _sessions(rng: Random, visitors: list[str | None]) -> list[dict]:
    rows = []
    for clientid in visitors:
        last_visit_ts = to_epoch_seconds(
            rng.choice(
                [
                    date(2021, 2, 1),
                    date(2021, 3, 14),
                    date(2021, 5, 3),
                    date(2021, 7, 9),
                ]
            ),
            0,
        )
        last_visit_ts += rng.randrange(2 * SECONDS_PER_DAY)
        # Cover visits within the same hour, and at, just inside and just outside the last visit's lookback boundary.
        gaps = [
            0,
            1,
            600,
            3_600,
            SECONDS_PER_DAY,
            9 * SECONDS_PER_DAY,
            30 * SECONDS_PER_DAY - 1,
            30 * SECONDS_PER_DAY,
            30 * SECONDS_PER_DAY + 1,
            31 * SECONDS_PER_DAY,
            45 * SECONDS_PER_DAY,
        ]
        for i, gap in enumerate(
            sorted({0, *rng.sample(gaps, rng.randrange(7))}, reverse=True)
        ):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                row = _make_session(
                    rng,
                    clientid,
                    last_visit_ts - gap,
                    number=i + rng.choice([1, 1, 1, 0, 4]),
                )
                rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _make_session(rng: Random, clientid: str | None, visitid: int, number: int) -> dict:
    def make_text_fields(*names: str) -> dict:
        return {name: rng.choice(TEXTS) for name in names}

    start_ts = visitid + rng.choice([0, 0, 0, 1_800, 50_000])
    nullable_bools = [None, True, False]
    totals = {name: rng.choice([None, 1]) for name in ("newvisits", "bounces")}
    totals |= {
        name: _maybe_null(rng, rng.randrange(100))
        for name in ("sessionqualitydim", "timeonsite")
    }
    account_ids = [
        None,
        "",
        "1",
        "01",
        "3",
        "5",
        " 5",
        "5\n",
        "-5",
        "٥",
        "9" * 18,
        "9" * 19,
    ]
    dimensions = [
        {"index": rng.choice([11, 11, 3, None]), "value": rng.choice(account_ids)}
        for _ in range(2)
    ]
    return {
        "clientid": clientid,
        "visitid": visitid,
        "visitnumber": number,
        "visitstarttime": start_ts,
        "visitdate": format_day(start_ts),
        "table_suffix": format_day(
            start_ts + rng.choice([0, 0, 0, 0, 0, 2, 70]) * SECONDS_PER_DAY
        ),
        "channelgrouping": rng.choice(TEXTS),
        "totals": _maybe_null(rng, totals),
        "trafficsource": _maybe_null(
            rng,
            {
                **make_text_fields("source", "medium", "keyword"),
                "istruedirect": rng.choice(nullable_bools),
            },
        ),
        "device": _maybe_null(
            rng,
            {
                **make_text_fields("browser", "operatingsystem", "devicecategory"),
                "ismobile": rng.choice(nullable_bools),
            },
        ),
        "geonetwork": {
            **make_text_fields("region"),
            "latitude": rng.choice(COORDINATES),
            "longitude": rng.choice(COORDINATES),
        },
        "customdimensions": _maybe_null(rng, dimensions[: rng.randrange(3)]),
        "hits": _maybe_null(
            rng, [_make_hit(rng) for _ in range(rng.randrange(6))], 0.08
        ),
    }


def _make_hit(rng: Random) -> dict:
    products = [
        {
            "productbrand": rng.choice(["Velmoraq", "Velmoraq", "velmoraq", None]),
            "v2productcategory": _maybe_null(rng, rng.choice(TAGS)),
            "isimpression": rng.choice([True, True, False, None]),
        }
        for _ in range(rng.randrange(3))
    ]
    event = {
        "eventcategory": rng.choice(
            [None, "account", "cta", "scroll", "video", "youtube", "YouTube", "cta "]
        ),
        "eventaction": rng.choice([None, "create", "join", "Join", "", 'say "hi"']),
    }
    transaction = {
        "transactionid": rng.choice([None, "", "t1", "T1"]),
        "transactionrevenue": _maybe_null(rng, 1_234_567),
    }
    return {
        "hitnumber": rng.randrange(1, 6),
        "time": rng.choice([0, 0, 999, 1_000, 61_001, 7_200_500]),
        "type": rng.choice([None, "PAGE", "EVENT"]),
        "isinteraction": rng.choice([True, True, True, False, None]),
        "page": _maybe_null(
            rng,
            {
                "pagepath": (
                    f"/x{PAYMENT_PAGE}?y" if rng.random() < 0.03 else rng.choice(PAGES)
                )
            },
        ),
        "eventinfo": _maybe_null(rng, event, 0.5),
        "transaction": _maybe_null(rng, transaction, 0.9),
        "product": _maybe_null(rng, products),
    }


def _make_feature_rows(
    rng: Random, visitors: list[str], days: list[date], num_rows: int
) -> list[dict]:
    rows = [
        _make_feature_row(rng, rng.choice(visitors), rng.choice(days))
        for _ in range(num_rows * 9 // 10)
    ]
    rows += [dict(rng.choice(rows[-10:])) for _ in range(num_rows // 10)]
    for i, row in enumerate(rows):
        row["sessionqualitydim"] = (
            None if i < num_rows * 3 // 10 else row["sessionqualitydim"] or 1
        )
        row["time_on_site"] = (
            None if i <= num_rows * 3 // 10 else row["time_on_site"] or 1
        )
    return rows


def _make_feature_row(rng: Random, clientid: str, day: date) -> dict:
    column_types = {**BEHAVIOUR_TYPES, **HISTORY_TYPES}
    converted = int(rng.random() < 0.2)
    row = {
        "clientid": clientid,
        "target_date": day,
        "has_converted": converted,
        "youtube": 0,
    }
    for i, name in enumerate(NUMERIC_COLUMNS):
        value = rng.expovariate(1 / (3 + i)) * (1 + converted * (i % 3 == 0))
        row[name] = _maybe_null(
            rng,
            round(value, 2) if column_types.get(name) == "double" else int(value),
            0.05,
        )
    row |= {
        name: rng.choice(TEXTS if column_types[name] == "string" else [True, False])
        for name in CATEGORICAL_COLUMNS
    }
    visit_tags = [
        "---".join(rng.choices(TAGS, k=rng.randrange(3)))
        for _ in range(rng.randrange(3))
    ]
    return row | {
        "count_session": row["count_session"] or 1,
        "count_hit": row["count_hit"] or 1,
        "totals_newvisits": rng.randrange(2),
        "days_since_last_visit": rng.choice([0, 0, 0, -2, 1, 40]),
        "avg_visit_time": _maybe_null(rng, float(rng.randrange(25))),
        "create_account": int(rng.random() < 0.1 + 0.6 * converted),
        "clicks_join": _maybe_null(rng, rng.randrange(2)),
        "geonetwork_latitude": None,
        "geonetwork_longitude": _maybe_null(rng, 0.1),
        "transactionrevenue": rng.choice([None, 0.0, 0.0, 19.99 * converted]),
        "bounces": rng.randrange(4) if converted else None,
        "last_visitid": 2**62 + rng.randrange(3),
        "geonetwork_region": f"region {rng.randrange(70)}",
        "device_operatingsystem": rng.choice(
            ["Windows", "windows", "iOS", "Android", None, f"os {rng.randrange(40)}"]
        ),
        "products_array": _maybe_null(rng, "////".join(visit_tags)),
    }


def _make_prediction(rng: Random, clientid: str, day: date) -> dict:
    label_probs = [
        {"label": rng.choice([1, 1, 0, None]), "prob": rng.choice(PROBS)}
        for _ in range(rng.randrange(3))
    ]
    return {
        "clientid": clientid,
        "prediction_date": day,
        "predicted_has_converted_probs": _maybe_null(rng, label_probs),
    }


def _make_holdout_scores(rng: Random, visitors: list[str]) -> list[dict]:
    samplers_by_model = {
        "coarse": lambda: (rng.choice(PROBS), rng.randrange(2)),
        "crowded": lambda: (
            0.5 + (rng.random() + (label := rng.randrange(2)) / 3) * 1e-12,
            label,
        ),
        "no converter": lambda: (rng.random(), 0),
        "only converters": lambda: (rng.random(), 1),
        "unscored": lambda: (None, 1),
    }
    return [
        {
            "clientid": rng.choice(visitors),
            "model_name": name,
            **dict(zip(("prob", "has_converted"), sampler())),
        }
        for name, sampler in samplers_by_model.items()
        for _ in range(80)
    ]


def _terms(rng: Random, model_name: str) -> list[dict]:
    terms = [("intercept", "", None), ("equals", "latest_source", None)]
    terms += [(rng.choice(["scaled", "minmax"]), column, None) for column in PREDICTORS]
    terms += [("equals", "channelgrouping", text) for text in TEXTS[:-3] + TEXTS[-1:]]
    terms += [
        ("contains", "products_array", text)
        for text in (None, "", "fresh_food", "_&_", ".*")
    ]
    return [
        {
            "model_name": model_name,
            **dict(zip(("kind", "input_column", "category"), term)),
            "center": rng.uniform(-1, 5),
            "spread": rng.choice([0.0, 3.0, 900.0, -5_000.0]),
            "fill_value": rng.uniform(0, 9),
            "weight": rng.uniform(-0.4, 0.4),
        }
        for term in terms
    ]


def _make_destinations() -> list[dict]:
    keys = [
        ("007", "WP-1", "feed"),
        ("007", "WP-1", "feed"),
        ("7", "a/b=c %", "é"),
        ("", " ", "_x"),
        ("1", None, "f"),
    ]
    return [
        {},
        *(
            dict(zip(("account_id", "web_property_id", "custom_data_source_id"), key))
            for key in keys
        ),
    ]


def _make_events(rng: Random) -> list[dict]:
    half_day = timedelta(hours=12)
    microsecond = timedelta(microseconds=1)
    rows = []
    for user_id, year in [
        (None, 2024),
        (-3, 1969),
        *((user_id, 2024) for user_id in range(8)),
    ]:
        event_ts = datetime(year, 3, 9, tzinfo=UTC) + rng.randrange(10**9) * microsecond
        for _ in range(25):
            event_ts += rng.choice(
                [
                    0 * microsecond,
                    1_999 * microsecond,
                    half_day / 7,
                    half_day,
                    half_day + microsecond,
                ]
            )
            event = {
                "event_id": rng.randrange(3),
                "ts": _maybe_null(rng, event_ts, 0.05),
                "user_id": user_id,
            }
            rows += [
                {**event, "event_type": rng.choice([None, "error", "Error", "view"])}
            ] * rng.choice([1, 1, 2])
    return rows
