"""Tests for batch job outputs, idempotent reruns and recovery from interruptions."""

from dataclasses import replace
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import brute_force
from tests.support import (
    PAYMENT_PAGE,
    assert_same_rows,
    to_epoch_seconds,
    get_file_mtimes,
    make_df,
    hit,
    records,
    run_sql,
    session,
    stopped_at_commit,
)
from visitcast.columns import LABEL
from visitcast.functions.scores import ScoreBins, round_score
from visitcast.operators import bloom
from visitcast.operators.features import FeatureRules
from visitcast.operators.journeys import JourneySpec
from visitcast.operators.visitors import visitor_rollup
from visitcast.plans import backtesting, filling, loading, refreshing, serving
from visitcast.queries.equivalents import load_equivalent_sql
from visitcast.queries.fills import MONTHLY_DATES
from visitcast.queries.standard import (
    PRODUCTION_MODEL,
    TODAY,
    TRAINING_DATE,
    YESTERDAY,
    load_production_model,
)
from visitcast.settings import Settings
from visitcast.sources import schemas
from visitcast.sources.models import ModelStore, ModelUnavailableError
from visitcast.sources.stored import KeyedTable
from visitcast.sources.tables import read_sessions, read_table, get_table_path
from visitcast.windows import FutureWindowError

NOON = to_epoch_seconds(date(2021, 4, 1))
DAY = 86_400


@pytest.fixture
def settings(awkward_dir, tmp_path):
    return Settings(
        sessions=get_table_path(awkward_dir, "web_sessions"),
        output=str(tmp_path),
        model_name=PRODUCTION_MODEL,
        model_terms=get_table_path(awkward_dir, "model_terms"),
        destinations=get_table_path(awkward_dir, "upload_destinations"),
        exclude_users=True,
        crm_users=get_table_path(awkward_dir, "crm_users"),
    )


def test_load_shards_resumes_and_reloads_only_requested_shards(spark, tmp_path):
    export_path = f"{tmp_path}/export"
    table_path = f"{tmp_path}/table"

    def write_source_rows(*rows):
        writer = make_df(spark, rows, schemas.SESSIONS_SCHEMA).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(export_path, mode="overwrite", partitionBy="table_suffix")

    def load(**options):
        return sorted(
            map(
                tuple,
                loading.load_shards(
                    spark, export_path, table_path, **options
                ).collect(),
            )
        )

    duplicate = session("a", NOON, [hit(1), hit(2)])
    late = session("b", NOON, None, table_suffix="20210403")
    write_source_rows(
        duplicate,
        duplicate,
        session("null", NOON, []),
        session(None, NOON + DAY, [hit(1)]),
        late,
    )
    with stopped_at_commit(3):
        load(shards_per_step=1)
    first_shard_mtimes = get_file_mtimes(f"{table_path}/table_suffix=20210401")
    expected_report = [
        ("20210401", 3, 1, 2, 1, 1, 4, 0, 0),
        ("20210402", 1, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert (
        load()
        == load(reload=["20210403"])
        == [*expected_report, ("20210403", 1, 0, 1, 1, 1, 0, 1, 1)]
    )

    write_source_rows({**late, "clientid": None})
    assert load(reload=["20210403"]) == [
        *expected_report,
        ("20210403", 1, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert get_file_mtimes(f"{table_path}/table_suffix=20210401") == first_shard_mtimes
    assert_same_rows(
        spark.read.schema(schemas.SESSIONS_SCHEMA).parquet(table_path),
        make_df(spark, [duplicate] * 2, schemas.SESSIONS_SCHEMA),
    )


def test_fills_overwrite_only_their_target_table(spark, settings, tmp_path):
    initial_rows = records(filling.fill_training(spark, settings, TRAINING_DATE, TODAY))
    assert_same_rows(
        filling.fill_training(spark, settings, TRAINING_DATE, TODAY), initial_rows
    )
    mtimes_before = get_file_mtimes(tmp_path / "training_table")
    filling.fill_backtest(spark, settings, TRAINING_DATE, TODAY)
    filling.fill_training(
        spark, replace(settings, rules=FeatureRules(brand="a/b")), TRAINING_DATE, TODAY
    )
    with pytest.raises(FutureWindowError):
        filling.fill_training(spark, settings, TODAY, TODAY)
    assert get_file_mtimes(tmp_path / "training_table") == mtimes_before
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "brand_a%2Fb",
        "prediction_table",
        "training_table",
    ]


def test_interrupted_backfill_exposes_only_committed_dates_and_resumes(
    spark, awkward_dir, settings
):
    settings = replace(settings, rules=FeatureRules())
    expected = run_sql(awkward_dir, load_equivalent_sql("backfill_monthly_training"))
    with stopped_at_commit(3):
        filling.backfill(spark, settings, MONTHLY_DATES, TODAY)
    table = filling.get_monthly_table(spark, settings)
    committed_dates = table.finished()
    assert len(committed_dates) == 2
    assert_same_rows(
        table.read(),
        [row for row in expected if str(row["target_date"]) in committed_dates],
    )

    mtimes_before = [
        get_file_mtimes(f"{table.path}/target_date={day}") for day in committed_dates
    ]
    assert_same_rows(filling.backfill(spark, settings, MONTHLY_DATES, TODAY), expected)
    assert [
        get_file_mtimes(f"{table.path}/target_date={day}") for day in committed_dates
    ] == mtimes_before
    filling.backfill(spark, settings, MONTHLY_DATES[:1], TODAY, refill=True)
    assert_same_rows(table.read(), expected)


def test_daily_scoring_recovers_from_interruption_and_preserves_other_days(
    spark, awkward_dir, settings, tmp_path
):
    serving.run_daily_scoring(spark, settings, YESTERDAY)
    mtimes_before = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path).items()
        if "staging_table" not in file.parts
    }
    with stopped_at_commit(2):
        serving.run_daily_scoring(spark, settings, TODAY)
    audience = records(serving.run_daily_scoring(spark, settings, TODAY))

    assert_same_rows(
        audience, run_sql(awkward_dir, load_equivalent_sql("serve_daily_audience"))
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    staged_rows = spark.read.parquet(f"{tmp_path}/staging_table").collect()
    assert sorted(map(tuple, staged_rows)) == sorted(
        (row["clientid"], row["score_bin"]) for row in audience
    )
    assert len(list(tmp_path.glob("exports/uploads_20210709/*/*/*/"))) == 3
    headers = {
        file.read_text().partition("\n")[0]
        for file in tmp_path.glob("exports/audience_20210710/*.csv")
    }
    assert headers == {"clientid,predicted_has_converted"}


def test_daily_scoring_writes_nothing_when_model_is_unavailable(
    spark, settings, tmp_path
):
    for invalid_settings in (
        replace(settings, model_name="other"),
        replace(settings, model_terms=None),
    ):
        with pytest.raises(ModelUnavailableError):
            serving.run_daily_scoring(spark, invalid_settings, TODAY)
    assert not get_file_mtimes(tmp_path)


def test_uploads_respect_exclusion_flag_and_current_destinations(
    spark, awkward_dir, tmp_path
):
    results = read_table(spark, awkward_dir, "daily_results")
    destinations = read_table(spark, awkward_dir, "upload_destinations")

    def upload(targets, exclude):
        return serving.export_day_uploads(
            results,
            YESTERDAY,
            targets,
            str(tmp_path),
            "dimension3",
            customers=results,
            exclude_customers=exclude,
        )

    assert upload(destinations, exclude=True).isEmpty()
    assert not upload(destinations, exclude=False).select("dimension3").isEmpty()
    assert upload(
        destinations.where("web_property_id IS NULL"), exclude=False
    ).isEmpty()
    assert not list(tmp_path.rglob("*.csv"))


def test_catch_up_rewrites_uncommitted_day_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    features = read_table(spark, awkward_dir, "prediction_rows")
    model = load_production_model(spark, awkward_dir)

    def catch_up(first_day=date(2021, 7, 3)):
        return serving.catch_up(
            features, model, first_day, str(tmp_path), days_per_step=1
        )

    assert catch_up(TODAY).isEmpty() and not get_file_mtimes(tmp_path)
    with stopped_at_commit(2):
        catch_up()
    first_day_mtimes = get_file_mtimes(tmp_path / "prediction_date=2021-07-03")
    assert_same_rows(
        catch_up(), run_sql(awkward_dir, load_equivalent_sql("catch_up_daily_scoring"))
    )
    assert get_file_mtimes(tmp_path / "prediction_date=2021-07-03") == first_day_mtimes

    mtimes_before = get_file_mtimes(tmp_path)
    catch_up()
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("filter_words", [bloom.FILTER_WORDS, 1])
def test_refresh_writes_only_changed_visitors_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", filter_words)
    existing_rows = [
        session(name, NOON, [hit(1)])
        for name in ("idle", "returns", "converted earlier", "sends no hits")
    ]
    new_rows = [
        session("new", NOON + DAY, [hit(1)]),
        session("returns", NOON + 40 * DAY, [hit(1), hit(2)]),
        session(
            "converted earlier",
            NOON - DAY,
            [hit(1, PAYMENT_PAGE)],
            table_suffix="20210402",
        ),
        session("sends no hits", NOON + DAY, []),
    ]
    initial_rollup = refreshing.refresh_rollup(
        make_df(spark, existing_rows, schemas.SESSIONS_SCHEMA), str(tmp_path)
    )
    sessions = make_df(spark, existing_rows + new_rows, schemas.SESSIONS_SCHEMA)
    table = KeyedTable(spark, str(tmp_path), ["clientid"])
    with stopped_at_commit(1):
        refreshing.refresh_rollup(sessions, str(tmp_path))
    assert_same_rows(table.read(), initial_rollup)

    assert_same_rows(
        refreshing.refresh_rollup(sessions, str(tmp_path)), visitor_rollup(sessions)
    )
    changes = (
        spark.read.parquet(f"{tmp_path}/version=1")
        .select("clientid", "is_deleted")
        .collect()
    )
    assert dict(changes) == {"new": False, "returns": False, "converted earlier": True}
    assert table.notes()["shards"] == ["20210401", "20210402", "20210511"]
    with pytest.raises(ValueError, match="needs a new table"):
        refreshing.refresh_rollup(sessions, str(tmp_path), JourneySpec(lookback_days=7))

    mtimes_before = get_file_mtimes(tmp_path)
    refreshing.refresh_rollup(sessions, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rollup_reflects_reloaded_shard(spark, tmp_path):
    export_path = f"{tmp_path}/export"
    table_path = f"{tmp_path}/table"
    for visitor in ("first", "second"):
        rows = [
            session("steady", NOON, [hit(1)]),
            session(visitor, NOON + DAY, [hit(1)]),
        ]
        make_df(spark, rows, schemas.SESSIONS_SCHEMA).write.parquet(
            export_path, mode="overwrite", partitionBy="table_suffix"
        )
        loading.load_shards(spark, export_path, table_path, reload=["20210402"])
        rollup = refreshing.refresh_rollup(
            read_sessions(spark, table_path), f"{tmp_path}/rollup"
        )
        assert {row.clientid for row in rollup.collect()} == {"steady", visitor}


def test_partial_month_is_refilled_and_retrained_when_more_data_is_available(
    spark, tiny_dir, tmp_path
):
    settings = Settings(
        get_table_path(tiny_dir, "web_sessions"), str(tmp_path), rules=FeatureRules()
    )
    row_counts = []
    settings = replace(settings, monthly_days=120)
    for today in (date(2021, 4, 20), TODAY):
        training_df = filling.backfill(spark, settings, [TRAINING_DATE], today)
        [month] = (
            backtesting.create_trainer(training_df, settings, settings.monthly_days)
            .retrain_monthly()
            .collect()
        )
        assert month.train_rows == training_df.count() and month.is_current
        row_counts.append(month.train_rows)
    assert row_counts[0] < row_counts[1]


def test_train_and_backtest_predicts_later_visitors_and_reuses_tables(
    spark, sample_dir, tmp_path
):
    settings = Settings(
        get_table_path(sample_dir, "web_sessions"), str(tmp_path), rules=FeatureRules()
    )
    with stopped_at_commit(3):
        backtesting.train_and_backtest(spark, settings, TRAINING_DATE, TODAY)
    mtimes_by_table = {
        name: get_file_mtimes(tmp_path / name)
        for name in ("training_table", "prediction_table")
    }
    evaluation, report = map(
        records, backtesting.train_and_backtest(spark, settings, TRAINING_DATE, TODAY)
    )

    assert all(
        mtimes and get_file_mtimes(tmp_path / name) == mtimes
        for name, mtimes in mtimes_by_table.items()
    )
    assert ModelStore(spark, f"{tmp_path}/models").names() == {
        "prop_model_20210201_20210502_conversions"
    }
    backtest_rows = run_sql(sample_dir, load_equivalent_sql("fill_backtest_table"))
    assert_same_rows(
        [{name: row[name] for name in backtest_rows[0]} for row in evaluation],
        backtest_rows,
    )
    assert (
        brute_force.roc_auc(
            brute_force.column(evaluation, "prob"),
            brute_force.column(evaluation, LABEL),
        )
        > 0.6
    )
    assert report[0]["tp"] == sum(
        row[LABEL] * row["predicted_has_converted"] for row in evaluation
    )


def test_table_filled_for_different_window_is_not_reused(spark, settings):
    filling.fill_training(spark, settings, TRAINING_DATE, TODAY)
    refilled = filling.fill_training(
        spark, settings, date(2021, 3, 1), TODAY, reuse=True
    )
    assert {row.target_date for row in refilled.collect()} == {date(2021, 3, 1)}


@pytest.mark.parametrize(
    ("thresholds", "labels"),
    [((0.5,), ("a",)), ((0.5, 0.4), ("a", "b", "c")), ((), ("a",))],
)
def test_invalid_score_bins_are_rejected(thresholds, labels):
    with pytest.raises(ValueError, match="thresholds"):
        ScoreBins(thresholds, labels)


def test_round_score_matches_decimal_half_up_rounding(spark):
    midpoints = spark.range(1_000).selectExpr("(10 * id + 5) / 10000D AS prob")
    for prob, score in midpoints.selectExpr("prob", round_score("prob")).collect():
        assert score == float(
            Decimal(repr(prob)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        )
