"""Clean, bin, encode and scale the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PRODUCT_FLAGS,
    ROW_KEYS,
)
from visitcast.learning.inputs import ModelInputs
from visitcast.operators import binning, cleaning, encoding
from visitcast.plans import preparing
from visitcast.queries.standard import TRAINING_DATE, training_rows
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import filter_by_day, read_table, overwrite_table

DUMMY_CATEGORIES = ("channelgrouping", "device_operatingsystem", "earliest_medium")


def prepare_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all preprocessing on the training table and return feature names and values as parallel arrays."""
    path = generate_run_path(spark, "design")
    design_df = preparing.write_design_matrix(training_rows(spark, data_dir), path)
    return preparing.load_design_rules(spark, path).as_arrays(design_df)


def screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sparse or high-cardinality columns and write the table without them."""
    df = training_rows(spark, data_dir)
    return preparing.write_screened(
        df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, generate_run_path(spark, "screened")
    )


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mean imputation to numeric columns with less than 30% missing values."""
    return cleaning.impute_means(
        training_rows(spark, data_dir).selectExpr(*ROW_KEYS, *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    )


def combine_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the three most frequent values of each categorical column and group the rest as 'Other'."""
    df = training_rows(spark, data_dir).selectExpr(*ROW_KEYS, *CATEGORICAL_COLUMNS)
    return cleaning.combine_rare_classes(df, CATEGORICAL_COLUMNS)


def product_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of four product categories appear in each visitor's purchase history."""
    return cleaning.with_product_flags(training_rows(spark, data_dir)).selectExpr(
        *ROW_KEYS, *PRODUCT_FLAGS
    )


def kmeans_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin five skewed numeric columns into ordinal codes using one-dimensional k-means."""
    return binning.kmeans_bins(
        training_rows(spark, data_dir).selectExpr(*ROW_KEYS, *binning.KMEANS_BINS)
    )


def revenue_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin revenue into 'zero', 'low' and 'high' tiers at its exact 75th and 90th percentiles."""
    df = training_rows(spark, data_dir).selectExpr(*ROW_KEYS, "transactionrevenue")
    return binning.with_quantile_tiers(
        df, "transactionrevenue", (0.75, 0.9), ("zero", "low", "high")
    )


def recency_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin days since the last visit into four buckets using approximate quartiles."""
    df = training_rows(spark, data_dir).selectExpr(*ROW_KEYS, "days_since_last_visit")
    return binning.with_quantile_buckets(df, "days_since_last_visit", buckets=4)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode training and prediction rows using category levels fitted on the training data only."""
    train_df, prediction_df = (
        read_table(spark, data_dir, f"{origin}_rows").selectExpr(
            f"'{origin}' AS origin", *ROW_KEYS, *DUMMY_CATEGORIES
        )
        for origin in ("training", "prediction")
    )
    levels = encoding.fit_category_levels(train_df, DUMMY_CATEGORIES)
    return encoding.with_dummies(train_df.unionByName(prediction_df), levels).drop(
        *DUMMY_CATEGORIES
    )


def hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the categorical columns and write one sparse vector per row. Return the tokens and their indices."""
    hashed_df = encoding.with_hashed_tokens(
        training_rows(spark, data_dir), CATEGORICAL_COLUMNS
    )
    stored_df = overwrite_table(
        hashed_df.selectExpr(*ROW_KEYS, "tokens", "indices", "vector"),
        generate_run_path(spark, "hashed"),
    )
    return stored_df.drop("vector")


def encode_channel_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the marketing channel as zero-based class indices so it can be used as a label."""
    df = training_rows(spark, data_dir).selectExpr(*ROW_KEYS, "channelgrouping")
    return encoding.with_label_index(df, "channelgrouping")


def scale_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the prediction rows' numeric inputs using statistics saved at training time."""
    path = generate_run_path(spark, "scaling")
    inputs = ModelInputs()
    preparing.save_scaling(
        filter_by_day(training_rows(spark, data_dir), TRAINING_DATE), path, inputs
    )
    prediction_df = read_table(spark, data_dir, "prediction_rows")
    return preparing.apply_saved_scaling(
        prediction_df.selectExpr(*ROW_KEYS, *inputs.standardised, *inputs.unit_ranged),
        path,
    )
