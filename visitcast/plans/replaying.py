"""Replay the production schedule on historical sessions to simulate the daily job's output."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.sql import literal, literal_list, quoted
from visitcast.operators.audience import get_max_scores
from visitcast.operators.scoring import score
from visitcast.plans.backtesting import create_trainer
from visitcast.plans.filling import backfill, backfill_daily_features
from visitcast.settings import Settings
from visitcast.sources.models import ModelStore
from visitcast.sources.stored import PartitionedTable
from visitcast.sources.tables import create_local_df


def replay_schedule(
    spark: SparkSession, settings: Settings, first_target_date: date, today: date
) -> DataFrame:
    """Retrain monthly, and score each day before `today` with the model that was active on that day.

    Training windows after the first start on the first of the month. A model becomes active on the day its window
    ends, which prevents leakage from later shards. Returns one row per day and visitor, with the label from that
    day's features. Every step skips completed work, so an interrupted replay resumes and a later run extends it.
    """
    label = quoted(settings.label)
    schedule = _train_models(spark, settings, first_target_date, today)
    if not schedule:
        key_schema = "prediction_date date, clientid string, model_name string"
        return create_local_df(
            spark, [], f"{key_schema}, {label} long, score double, score_bin string"
        )

    store = ModelStore(spark, settings.path(settings.tables.models))
    results_table = PartitionedTable(
        spark, settings.path(settings.tables.replay), "prediction_date"
    )
    if pending_days := results_table.unfinished(schedule):
        models = store.load_all(sorted({schedule[day] for day in pending_days}))
        features_df = backfill_daily_features(spark, settings, pending_days)
        scored_dfs = []
        for model in models:
            period_df = features_df.where(
                f"target_date IN ({literal_list(day for day in pending_days if schedule[day] == model.name)})"
            )
            columns = [
                "target_date AS prediction_date",
                "clientid",
                f"{literal(model.name)} AS model_name",
                label,
            ]
            scored_dfs.append(score(period_df, model).selectExpr(*columns, "prob"))
        max_scores_df = get_max_scores(
            reduce(DataFrame.union, scored_dfs),
            settings.bins,
            "model_name",
            settings.label,
        )
        results_table.replace(
            max_scores_df.drop("prob").hint("rebalance", "prediction_date"),
            pending_days,
        )
    return results_table.read(schedule)


def _train_models(
    spark: SparkSession, settings: Settings, target_date: date, today: date
) -> dict[date, str]:
    """Backfill and train on completed monthly windows, and return the active model name for each day that has one."""
    window_length = timedelta(settings.monthly_days)
    window_starts = []
    while target_date + window_length < today:
        window_starts.append(target_date)
        target_date = (target_date.replace(day=1) + timedelta(31)).replace(day=1)
    if not window_starts:
        return {}
    trainer = create_trainer(
        backfill(spark, settings, window_starts, today), settings, settings.monthly_days
    )
    schedule = {}
    for training_run in trainer.retrain_monthly().orderBy("target_date").collect():
        active_from = training_run.target_date + window_length
        schedule |= {
            active_from + timedelta(offset): training_run.model_name
            for offset in range((today - active_from).days)
        }
    return schedule
