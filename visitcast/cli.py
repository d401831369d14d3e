"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from visitcast.functions.hits import any_of
from visitcast.operators.cohorts import check_windows
from visitcast.operators.design import DesignOptions
from visitcast.operators.event_timing import measure_event_leakage
from visitcast.operators.identity import exclude_visitors
from visitcast.operators.journeys import JourneySpec
from visitcast.operators.profiling import profile
from visitcast.plans import (
    backtesting,
    filling,
    loading,
    refreshing,
    replaying,
    serving,
    study,
    training,
)
from visitcast.session import build_session
from visitcast.settings import Settings, load_settings
from visitcast.sources.models import ModelUnavailableError
from visitcast.sources.tables import overwrite_table
from visitcast.streaming import jobs
from visitcast.windows import FutureWindowError


@dataclass(frozen=True)
class Commands:
    """Context for one CLI run. Each public method is a subcommand, and its parameters are the CLI arguments."""

    spark: SparkSession
    settings: Settings
    today: date

    def load_shards(self, export: str, reload: Sequence[str]) -> DataFrame:
        """Load the daily export folders that are not in the session table yet."""
        return loading.load_shards(
            self.spark,
            export,
            self.settings.sessions,
            reload,
            visitor_id_column=self.settings.visitor_id_column,
        )

    def check_window(self, target_date: date) -> DataFrame:
        """Validate a training window and show its shard, row and visitor counts."""
        windows = {"training": (target_date, self.settings.training_days)}
        return check_windows(
            self._sessions(), windows, self.today, self.settings.lookback_days
        )

    def fill_training(self, target_date: date) -> DataFrame:
        """Rebuild the training table."""
        return filling.fill_training(self.spark, self.settings, target_date, self.today)

    def fill_backtest(self, target_date: date) -> DataFrame:
        """Rebuild the backtest table from the window that follows the training window."""
        return filling.fill_backtest(self.spark, self.settings, target_date, self.today)

    def fill_daily(self) -> DataFrame:
        """Write features for yesterday's and today's visitors."""
        return filling.write_daily_features(self.spark, self.settings, self.today)

    def backfill(self, target_dates: Sequence[date], refill: bool) -> DataFrame:
        """Backfill missing or incomplete monthly training sets."""
        return filling.backfill(
            self.spark, self.settings, target_dates, self.today, refill
        )

    def profile(self) -> DataFrame:
        """Profile the training table and save the report."""
        training_df = self._stored(self.settings.tables.training)
        report = profile(
            training_df,
            self._measures(training_df),
            CATEGORICAL_COLUMNS,
            self.settings.label,
        )
        return overwrite_table(report, self.settings.path(self.settings.tables.profile))

    def study(self) -> DataFrame:
        """Clean, split and resample the training table, select features, then tune and compare models."""
        training_df = self._stored(self.settings.tables.training)
        options = DesignOptions(
            columns=(*self._measures(training_df), *CATEGORICAL_COLUMNS)
        )
        path = self.settings.path(self.settings.tables.study)
        return study.run_study(
            training_df, path, self.today, options, label=self.settings.label
        )

    def train(
        self, target_date: date, suffix: str, threshold: float = 0.5
    ) -> DataFrame:
        """Build the training and backtest tables if needed, then train and backtest a model."""
        return backtesting.train_and_backtest(
            self.spark, self.settings, target_date, self.today, suffix, threshold
        ).report

    def compare_variants(self, target_date: date) -> DataFrame:
        """Train models with and without the custom variables and compare them on the backtest table."""
        tables = self.settings.tables
        trainer = backtesting.create_trainer(
            self._stored(tables.training), self.settings, self.settings.training_days
        )
        variants = training.build_leakage_variants(self.settings.custom_variables)
        return backtesting.compare_variants(
            trainer, target_date, self._stored(tables.backtest), variants
        )

    def check_events(self) -> DataFrame:
        """Check each custom event for target leakage, based on its timing relative to conversion."""
        rules = self.settings.rules
        return measure_event_leakage(
            self._sessions(), rules.flags, any_of(rules.positive_terms)
        )

    def choose_threshold(self, target_date: date, suffix: str) -> DataFrame:
        """Train on the training table, save the threshold with the best F1, and show its backtest results."""
        tables = self.settings.tables
        trainer = backtesting.create_trainer(
            self._stored(tables.training), self.settings, self.settings.training_days
        )
        backtest_df = self._stored(tables.backtest)
        path = self.settings.path(tables.thresholds)
        return backtesting.train_and_choose_threshold(
            trainer, target_date, backtest_df, path, suffix
        ).where("is_chosen")

    def replay(self, target_date: date) -> DataFrame:
        """Replay monthly retraining from a past date, scoring each day with the model active on that day."""
        return replaying.replay_schedule(
            self.spark, self.settings, target_date, self.today
        )

    def retrain(self, from_scratch: bool) -> DataFrame:
        """Retrain on each new monthly set, warm-starting from the previous model, and promote the result."""
        monthly_df = filling.get_monthly_table(self.spark, self.settings).read()
        return backtesting.create_trainer(
            monthly_df, self.settings, self.settings.monthly_days
        ).retrain_monthly(from_scratch)

    def serve(self) -> DataFrame:
        """Run the daily job: build features, score visitors, bin the scores and export the results."""
        return serving.run_daily_scoring(self.spark, self.settings, self.today)

    def predict(
        self, day: date, model: str | None = None, threshold: float | None = None
    ) -> DataFrame:
        """Score one day of stored features and write the predictions to the results table."""
        model_name = model or self.settings.model_name
        return serving.predict_stored_day(
            self.spark, self.settings, day, model_name, threshold
        )

    def catch_up(self, first_day: date) -> DataFrame:
        """Backfill scores and bins for pending days that have stored features."""
        spark, settings = self.spark, self.settings
        model = serving.load_serving_model(spark, settings)
        customers = serving.get_excluded_customers(spark, settings)
        prospects = exclude_visitors(
            filling.daily_table(spark, settings).read(), customers
        )
        return serving.catch_up(
            prospects,
            model,
            first_day,
            settings.path(settings.tables.scores),
            settings.bins,
        )

    def refresh_rollup(self) -> DataFrame:
        """Merge new shards into the stored visitor rollup."""
        journey = JourneySpec(
            self.settings.rules.conversion, self.settings.lookback_days
        )
        return refreshing.refresh_rollup(
            self._sessions(), self.settings.path(self.settings.tables.rollup), journey
        )

    def stream(
        self, table: str, arrivals: str, interval: str | None = None
    ) -> DataFrame:
        """Run a streaming job that updates a table from new files in a folder."""
        settings = self.settings
        rules = self.settings.rules
        source = jobs.FileStreamSource(
            arrivals, interval=interval, visitor_id_column=settings.visitor_id_column
        )
        job_args = (
            self.spark,
            source,
            settings.path(f"{settings.tables.streams}/{table}"),
        )
        match table:
            case "daily-cohorts":
                job = jobs.track_daily_cohorts(*job_args, any_of(rules.positive_terms))
            case "visitor-labels":
                job = jobs.track_visitor_labels(
                    *job_args, any_of(rules.positive_terms), rules.conversion
                )
            case "visits":
                job = jobs.track_visits(*job_args)
            case "audience":
                job = jobs.track_audience(*job_args, settings.bins, settings.label)
            case _:
                model = serving.load_serving_model(self.spark, settings)
                customers = serving.get_excluded_customers(self.spark, settings)
                job = jobs.start_scoring_stream(
                    *job_args, model, settings.audience_threshold, customers, rules
                )
        return job.result()

    def _sessions(self) -> DataFrame:
        return filling.read_shop_sessions(self.spark, self.settings)

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.settings.path(table))

    def _measures(self, df: DataFrame) -> list[str]:
        return [
            name
            for name in df.columns
            if name in NUMERIC_COLUMNS or name in self.settings.rules.flags
        ]


_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Maps each subcommand parameter to its argparse name or flag and its options.
_ARGUMENTS = {
    "export": (
        "export",
        {"help": "the folder that holds one table_suffix= folder per day"},
    ),
    "reload": (
        "--reload",
        {
            "nargs": "+",
            "default": (),
            "metavar": "YYYYMMDD",
            "help": "shards to load again",
        },
    ),
    "target_date": (
        "target_date",
        {**_DATE, "help": "the first day of the training window"},
    ),
    "target_dates": (
        "target_dates",
        {**_DATE, "nargs": "+", "help": "the first day of each monthly window"},
    ),
    "refill": (
        "--refill",
        {"action": "store_true", "help": "also redo the finished dates"},
    ),
    "suffix": (
        "--suffix",
        {
            "default": "conversions",
            "help": "the end of the model's name, and its alias",
        },
    ),
    "threshold": (
        "--threshold",
        {"type": float, "help": "predict 1 above this probability"},
    ),
    "from_scratch": (
        "--from-scratch",
        {"action": "store_true", "help": "start the next model from zero weights"},
    ),
    "day": ("day", {**_DATE, "help": "the target date of the feature rows"}),
    "model": (
        "--model",
        {"help": "a model's name or alias, instead of the one in the settings"},
    ),
    "first_day": (
        "first_day",
        {**_DATE, "help": "the first day that may be outstanding"},
    ),
    "table": (
        "table",
        {
            "choices": (
                "daily-cohorts",
                "visitor-labels",
                "visits",
                "audience",
                "scores",
            )
        },
    ),
    "arrivals": ("arrivals", {"help": "the folder in which Parquet files arrive"}),
    "interval": (
        "--interval",
        {"help": "keep running and look this often, for example '5 minutes'"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="visitcast", description="Visitor propensity jobs on Spark."
    )
    parser.add_argument(
        "--settings", required=True, help="a TOML file; see settings.example.toml"
    )
    parser.add_argument(
        "--environment",
        default="local",
        help="the section of the file to use (default: local)",
    )
    parser.add_argument(
        "--today", **_DATE, default=datetime.now(UTC).date(), help="the day to run as"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for name_or_flag, options in map(_ARGUMENTS.get, _get_parameter_names(job)):
                subparser.add_argument(name_or_flag, **options)
    return parser


def _get_parameter_names(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)[1:]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    settings = load_settings(args.settings, args.environment)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    commands = Commands(spark or build_session(), settings, args.today)
    job_kwargs = {name: getattr(args, name) for name in _get_parameter_names(args.job)}
    try:
        result = args.job(
            commands,
            **{name: value for name, value in job_kwargs.items() if value is not None},
        )
    except (FutureWindowError, ModelUnavailableError) as error:
        raise SystemExit(f"visitcast: {error}") from error
    result.show()
