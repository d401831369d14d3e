"""Daily jobs for batch scoring, staging score bins, exporting audiences and backfilling after an outage."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import LABEL
from visitcast.functions.scores import ScoreBins, predict_label
from visitcast.functions.sql import literal, literal_list, quoted
from visitcast.model import Model
from visitcast.operators.audience import (
    get_max_scores,
    build_binned_audience,
    build_binary_audience,
)
from visitcast.operators.hits import filter_identified_visitors
from visitcast.operators.identity import (
    resolve_customer_devices,
    exclude_visitors,
    sign_in_map,
)
from visitcast.operators.scoring import score, with_predictions
from visitcast.plans.filling import (
    daily_table,
    write_daily_features,
    read_shop_sessions,
)
from visitcast.settings import Settings
from visitcast.sources import schemas
from visitcast.sources.exports import export_audience, export_uploads
from visitcast.sources.models import ModelStore, load_model
from visitcast.sources.stored import PartitionedTable
from visitcast.sources.tables import (
    collect_distinct_days,
    filter_by_day,
    overwrite_table,
)
from visitcast.windows import RunWindow

log = logging.getLogger(__name__)


def load_serving_model(spark: SparkSession, settings: Settings) -> Model:
    """Load the model configured in `settings`. Raises `ModelUnavailableError` if it has not been saved."""
    if settings.model_terms is not None:
        return load_model(
            spark.read.schema(schemas.MODEL_TERMS_SCHEMA).parquet(settings.model_terms),
            settings.model_name,
        )
    return ModelStore(spark, settings.path(settings.tables.models)).load(
        settings.model_name
    )


def get_excluded_customers(spark: SparkSession, settings: Settings) -> DataFrame | None:
    """Return known customers' client IDs, or None if exclusion is disabled. Overwrites the sign-in map if one is used."""
    if not settings.exclude_users:
        return None
    customers = spark.read.schema(schemas.CRM_USERS_SCHEMA).parquet(settings.crm_users)
    if settings.sign_in_dimension is None:
        return customers
    sign_ins_df = sign_in_map(
        read_shop_sessions(spark, settings), customers, settings.sign_in_dimension
    )
    return resolve_customer_devices(
        overwrite_table(sign_ins_df, settings.path(settings.tables.sign_ins)), customers
    )


def predict_day(
    features_df: DataFrame,
    model: Model,
    day: date,
    results_path: str,
    threshold: float = 0.5,
    label: str = LABEL,
) -> DataFrame:
    """Score the features for `day`, overwrite that partition of the results table, and return it."""
    results_df = with_predictions(
        score(filter_by_day(features_df, day), model), threshold, label
    ).selectExpr(
        "clientid",
        quoted(f"predicted_{label}"),
        "prob",
        quoted(f"predicted_{label}_probs"),
        "target_date AS prediction_date",
    )
    table = PartitionedTable(features_df.sparkSession, results_path, "prediction_date")
    table.replace(results_df, [day])
    return table.read([day])


def predict_stored_day(
    spark: SparkSession,
    settings: Settings,
    day: date,
    model_name: str,
    threshold: float | None = None,
) -> DataFrame:
    """Score a daily feature partition with the named model, excluding known customers, and write to the results table.

    `threshold` defaults to the model's registered threshold, or 0.5 if it has none.
    """
    model = load_serving_model(spark, replace(settings, model_name=model_name))
    if threshold is None:
        threshold = ModelStore(spark, settings.path(settings.tables.models)).threshold(
            model.name
        )
    table = daily_table(spark, settings)
    if table.unfinished([day]):
        raise FileNotFoundError(f"{table.path} has not been filled for {day}")
    prospects_df = exclude_visitors(
        table.read([day]), get_excluded_customers(spark, settings)
    )
    return predict_day(
        prospects_df,
        model,
        day,
        settings.path(settings.tables.results),
        threshold,
        settings.label,
    )


def stage_bins(
    results_df: DataFrame,
    day: date,
    staging_path: str,
    bins: ScoreBins = ScoreBins(),
    label: str = LABEL,
) -> DataFrame:
    """Overwrite the staging table with each visitor's score bin for `day`, aliased as `predicted_<label>`."""
    binned_df = build_binned_audience(
        filter_by_day(results_df, day, "prediction_date"), bins, label
    )
    return overwrite_table(
        binned_df.selectExpr(
            "clientid", f"score_bin AS {quoted(f'predicted_{label}')}"
        ),
        staging_path,
    )


def export_day_audience(
    results_df: DataFrame,
    day: date,
    today: date,
    output_dir: str,
    threshold: float,
    label: str = LABEL,
) -> DataFrame:
    """Export the binary audience for `day` as a CSV dated `today`, then read it back and return it."""
    audience_df = build_binary_audience(
        filter_by_day(results_df, day, "prediction_date"), threshold, label
    )
    return export_audience(audience_df, output_dir, today)


def export_day_uploads(
    results_df: DataFrame,
    day: date,
    destinations_df: DataFrame,
    output_dir: str,
    dimension: str,
    bins: ScoreBins = ScoreBins(),
    customers: DataFrame | None = None,
    exclude_customers: bool = True,
    label: str = LABEL,
) -> DataFrame:
    """Export the day's score bins, aliased as `dimension`, to every destination, then read them back and return them."""
    binned_df = build_binned_audience(
        filter_by_day(results_df, day, "prediction_date"), bins, label
    )
    audience_df = binned_df.selectExpr("clientid", f"score_bin AS {quoted(dimension)}")
    return export_uploads(
        exclude_visitors(audience_df, customers, exclude_customers),
        destinations_df,
        output_dir,
        day,
    )


def run_daily_scoring(
    spark: SparkSession, settings: Settings, today: date
) -> DataFrame:
    """Run the daily job from sessions to exports, and return each visitor's score, bin and predicted label.

    Every step overwrites its own output and reads the previous step's saved output, so the job is safe to
    rerun after an interruption at any point.
    """
    return _run_scoring_pipeline(
        spark,
        settings,
        today,
        load_serving_model(spark, settings),
        get_excluded_customers(spark, settings),
    )


def run_daily_scoring_with_reasons(
    spark: SparkSession, settings: Settings, today: date
) -> DataFrame:
    """Run the daily job, and return every visitor in the session history with their exclusion reason or score, if any."""
    if not settings.exclude_users or settings.sign_in_dimension is None:
        raise ValueError(
            "reasons for exclusion need exclude_users and a sign_in_dimension"
        )
    model = load_serving_model(spark, settings)
    devices_df = get_excluded_customers(spark, settings)
    audience_df = _run_scoring_pipeline(
        spark, settings, today, model, devices_df
    ).select("clientid", "score", "score_bin")
    visitors_df = (
        filter_identified_visitors(read_shop_sessions(spark, settings))
        .select("clientid")
        .distinct()
    )
    return (
        visitors_df.join(devices_df, "clientid", "left")
        .fillna(0, "known_accounts")
        .join(audience_df, "clientid", "left")
    )


def _run_scoring_pipeline(
    spark: SparkSession,
    settings: Settings,
    today: date,
    model: Model,
    customers: DataFrame | None,
) -> DataFrame:
    day = RunWindow.daily(today, settings.lookback_days).target_date
    label = settings.label
    threshold = settings.audience_threshold
    export_dir = settings.path(settings.tables.exports)

    prospects_df = exclude_visitors(
        write_daily_features(spark, settings, today), customers
    )
    results_df = predict_day(
        prospects_df,
        model,
        day,
        settings.path(settings.tables.results),
        threshold,
        label,
    )
    stage_bins(
        results_df, day, settings.path(settings.tables.staging), settings.bins, label
    )
    export_day_audience(results_df, day, today, export_dir, threshold, label)
    if settings.destinations is not None:
        destinations_df = spark.read.schema(schemas.DESTINATIONS_SCHEMA).parquet(
            settings.destinations
        )
        export_day_uploads(
            results_df,
            day,
            destinations_df,
            export_dir,
            settings.dimension,
            settings.bins,
            label=label,
        )
    log.info("served %s with the model %s", day, model.name)

    return get_max_scores(results_df, settings.bins).selectExpr(
        "clientid",
        "prediction_date",
        "score",
        "score_bin",
        f"{predict_label('prob', threshold)} AS {quoted(f'predicted_{label}')}",
    )


def catch_up(
    features_df: DataFrame,
    model: Model,
    start_date: date,
    scores_path: str,
    bins: ScoreBins = ScoreBins(),
    days_per_step: int = 7,
) -> DataFrame:
    """Backfill scores and bins from `start_date` onward, skipping completed days, and return the full date range."""

    def compute_scores(df: DataFrame) -> DataFrame:
        return get_max_scores(
            score(df, model).withColumnRenamed("target_date", "prediction_date"), bins
        ).drop("prob")

    days = collect_distinct_days(
        features_df.where(f"target_date >= {literal(start_date)}")
    )
    if not days:
        return compute_scores(features_df.limit(0))
    table = PartitionedTable(features_df.sparkSession, scores_path, "prediction_date")
    pending_days = table.unfinished(days)
    for start in range(0, len(pending_days), days_per_step):
        batch = pending_days[start : start + days_per_step]
        table.replace(
            compute_scores(
                features_df.where(f"target_date IN ({literal_list(batch)})")
            ),
            batch,
        )
        log.info("scored %s to %s", batch[0], batch[-1])
    return table.read(days)
