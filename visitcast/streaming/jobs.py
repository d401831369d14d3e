"""Streaming job entry points. Each query resumes from the checkpoint in its table directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitcast.columns import LABEL
from visitcast.functions.hits import HAS_TRANSACTION, ON_PAYMENT_PAGE
from visitcast.functions.scores import ScoreBins, predict_label
from visitcast.functions.sql import alias_exprs
from visitcast.model import Model
from visitcast.operators.audience import build_current_audience
from visitcast.operators.features import SERVING_RULES, FeatureRules
from visitcast.operators.identity import exclude_visitors
from visitcast.operators.scoring import score
from visitcast.session import STREAM_SETTINGS, apply_defaults
from visitcast.sources import schemas
from visitcast.sources.files import Folder
from visitcast.sources.stored import KeyedTable
from visitcast.streaming import summaries


@dataclass(frozen=True)
class FileStreamSource:
    """A Parquet streaming source and its trigger settings.

    Without an `interval` (e.g. '5 minutes'), the query processes all available files and then stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    visitor_id_column: str = "clientid"

    def sessions(self, spark: SparkSession) -> DataFrame:
        """Read the session stream and rename the visitor ID column to `clientid`."""
        sessions_df = self.read(spark, schemas.sessions(self.visitor_id_column))
        return sessions_df.withColumnRenamed(self.visitor_id_column, "clientid")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if Folder(spark, self.path).exists():
            return reader.parquet(self.path)
        # The file source requires a directory or glob, so wrap a single filename in a glob pattern.
        parent, separator, filename = self.path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{filename}}}")

    def start(self, writer: DataStreamWriter, table_path: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{table_path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def track_daily_cohorts(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    positive: str = HAS_TRANSACTION,
) -> RunningStream:
    """Upsert exact daily row, visitor, visit and converter counts from the session stream."""
    cohorts_df = summaries.daily_cohorts(feed.sessions(spark), positive)
    return _start_upsert_stream(cohorts_df, ["visit_day"], feed, table_path)


def track_visitor_labels(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    positive: str = HAS_TRANSACTION,
    conversion: str = ON_PAYMENT_PAGE,
) -> RunningStream:
    """Upsert each visitor's label, conversion point and interaction count from the session stream."""
    labels_df = summaries.visitor_labels(feed.sessions(spark), positive, conversion)
    return _start_upsert_stream(labels_df, ["clientid"], feed, table_path)


def track_visits(
    spark: SparkSession, feed: FileStreamSource, table_path: str
) -> RunningStream:
    """Upsert one merged row per visit from the session stream."""
    return _start_upsert_stream(
        summaries.merge_visits(feed.sessions(spark)),
        ["clientid", "visitid"],
        feed,
        table_path,
    )


def track_audience(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    bins: ScoreBins = ScoreBins(),
    label: str = LABEL,
) -> RunningStream:
    """Upsert each visitor's latest score and bin from the daily results stream."""
    audience_df = build_current_audience(
        feed.read(spark, schemas.daily_results(label)), bins, label
    )
    return _start_upsert_stream(audience_df, ["clientid"], feed, table_path)


def start_scoring_stream(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    model: Model,
    threshold: float,
    customers_df: DataFrame | None = None,
    rules: FeatureRules = SERVING_RULES,
) -> RunningStream:
    """Score streaming features built with `rules`, excluding `customers_df`, and append by date exactly once."""
    features_df = feed.read(
        spark, schemas.build_feature_schema(rules.flags, rules.label_column)
    )
    predictions_df = score(
        exclude_visitors(features_df, customers_df), model
    ).selectExpr(
        "clientid",
        "target_date AS prediction_date",
        "prob",
        *alias_exprs(
            {f"predicted_{rules.label_column}": predict_label("prob", threshold)}
        ),
    )
    writer = (
        predictions_df.writeStream.format("parquet")
        .partitionBy("prediction_date")
        .option("path", table_path)
    )
    return RunningStream(
        feed.start(writer, table_path),
        lambda: spark.read.schema(predictions_df.schema)
        .parquet(table_path)
        .select(*predictions_df.columns),
    )


def _start_upsert_stream(
    summary_df: DataFrame, keys: Sequence[str], feed: FileStreamSource, table_path: str
) -> RunningStream:
    """Upsert each micro-batch's changed rows. Rows contain totals rather than deltas, so replays are idempotent."""
    spark = summary_df.sparkSession
    apply_defaults(spark, STREAM_SETTINGS)
    table = KeyedTable(spark, table_path, keys)
    writer = summary_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return RunningStream(
        feed.start(writer, table_path),
        lambda: (
            table.read()
            if table.exists()
            else spark.createDataFrame([], summary_df.schema)
        ),
    )
