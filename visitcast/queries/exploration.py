"""Exploratory reports on the training table."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import CATEGORICAL_COLUMNS, LABEL, NUMERIC_COLUMNS, PREDICTORS
from visitcast.operators import breakdowns, correlation, profiling
from visitcast.queries.standard import training_rows
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import overwrite_table

MAIN_OPERATING_SYSTEMS = ("Windows", "Android", "Macintosh", "iOS")


def profile_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a profile of all numeric and categorical columns, one row per column and metric."""
    profile_df = profiling.profile(
        training_rows(spark, data_dir), NUMERIC_COLUMNS, CATEGORICAL_COLUMNS
    )
    return overwrite_table(profile_df, generate_run_path(spark, "profile"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost profile for very large tables, using approximate distinct counts and quartiles."""
    return profiling.approximate_profile(
        training_rows(spark, data_dir),
        NUMERIC_COLUMNS,
        ["clientid", *CATEGORICAL_COLUMNS],
    )


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, distinct, duplicate and zero values for each column."""
    return profiling.column_quality(training_rows(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics, including exact quartiles, for each numeric column."""
    return profiling.describe(training_rows(spark, data_dir), NUMERIC_COLUMNS)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column."""
    return profiling.compute_numeric_histograms(
        training_rows(spark, data_dir), NUMERIC_COLUMNS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, conversion rate and balanced class weights for each monthly partition."""
    return profiling.compute_class_balance(training_rows(spark, data_dir))


def duplicate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of rows with identical features, which could leak across a train/test split."""
    return profiling.find_duplicate_rows(
        training_rows(spark, data_dir), NUMERIC_COLUMNS, CATEGORICAL_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across the numeric columns and the label."""
    return correlation.correlation_matrix(
        training_rows(spark, data_dir), [*NUMERIC_COLUMNS, LABEL]
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors (VIF) and flag predictors to drop for multicollinearity."""
    return correlation.variance_inflation(training_rows(spark, data_dir), PREDICTORS)


def leakage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by correlation with the label and flag possible label leakage."""
    return correlation.leakage_ranking(training_rows(spark, data_dir), NUMERIC_COLUMNS)


def category_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical value's frequency and conversion rate, with a 95% margin of error."""
    return breakdowns.compute_category_rates(
        training_rows(spark, data_dir), CATEGORICAL_COLUMNS
    )


def top_converting_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by conversion share, and the top 20 operating systems by converter count."""
    df = training_rows(spark, data_dir)
    channels_df = breakdowns.rank_by_conversion(df, "channelgrouping", by="proportion")
    return channels_df.unionByName(
        breakdowns.rank_by_conversion(
            df, "device_operatingsystem", by="converters", limit=20
        )
    )


def label_spread_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the label distribution for the four main operating systems."""
    return breakdowns.describe_label_by_category(
        training_rows(spark, data_dir), "device_operatingsystem", MAIN_OPERATING_SYSTEMS
    )


def engagement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of time spent by label, for visitors who stayed longer than one second."""
    engaged_df = training_rows(spark, data_dir).where("historic_session > 1")
    return breakdowns.histogram_by_label(engaged_df, "historic_session")


def product_tag_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product tag's frequency in purchase histories and its buyers' conversion rate."""
    return breakdowns.compute_product_tag_rates(training_rows(spark, data_dir))
