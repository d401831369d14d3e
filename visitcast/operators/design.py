"""Preprocessing pipeline that turns a raw feature table into a numeric design matrix."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from visitcast.columns import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    PRODUCT_FLAGS,
    ROW_KEYS,
)
from visitcast.functions.sql import literal, literal_list, alias_exprs, quoted
from visitcast.operators import binning, cleaning, correlation
from visitcast.operators.distributions import (
    ColumnSummary,
    classify_data_type,
    summarise_columns,
)

# Columns that earlier studies found uninformative, and the three that leak the label.
EXCLUDED_COLUMNS = (
    "device_browser",
    "device_devicecategory",
    "device_ismobile",
    "latest_medium",
    "earliest_istruedirect",
    "latest_istruedirect",
    "geonetwork_latitude",
    "geonetwork_longitude",
    "transactionrevenue",
    "days_since_last_visit",
    "bounces",
)


@dataclass(frozen=True)
class DesignOptions:
    """Options for building a design matrix. Listed columns that are missing from the input are ignored.

    Columns are classified as numeric or categorical after applying `type_overrides` (name -> Spark type).
    """

    columns: Sequence[str] = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
    unwanted: Sequence[str] = EXCLUDED_COLUMNS
    type_overrides: Mapping[str, str] = field(default_factory=dict)
    product_flags: Mapping[str, str] = field(default_factory=PRODUCT_FLAGS.copy)
    kmeans_bins: Mapping[str, int] = field(default_factory=binning.KMEANS_BINS.copy)
    frequent_values: int = 3
    missing_percent: float = cleaning.MISSING_PERCENT_LIMIT
    vif_limit: float = correlation.VIF_LIMIT


@dataclass(frozen=True)
class FittedDesign:
    """Preprocessing parameters fitted on the training data, stored as JSON-serialisable values.

    `features` maps each feature name, in sorted order, to the SQL expression that computes it.
    """

    type_overrides: Mapping[str, str]
    product_flags: Mapping[str, str]
    features: Mapping[str, str]

    @property
    def column_names(self) -> list[str]:
        """Feature names sanitised for use as columns: word characters only, and unique ignoring case."""
        names: dict[str, str] = {}
        for feature in self.features:
            name = re.sub(r"\W", "_", feature)
            while name.casefold() in names:
                name += "_"
            names[name.casefold()] = name
        return list(names.values())

    def apply(
        self, df: DataFrame, passthrough_cols: Sequence[str] = (*ROW_KEYS, LABEL)
    ) -> DataFrame:
        """Transform training or new data into `passthrough_cols` plus one double column per feature."""
        prepared_df = _apply_flags_and_casts(
            df, self.type_overrides, self.product_flags
        )
        feature_exprs = {
            name: f"double({expr})"
            for name, expr in zip(self.column_names, self.features.values())
        }
        return prepared_df.selectExpr(
            *map(quoted, passthrough_cols), *alias_exprs(feature_exprs)
        )

    def as_arrays(self, matrix_df: DataFrame) -> DataFrame:
        """Replace the feature columns with `feature_names` and `feature_values` arrays."""
        feature_cols = self.column_names
        return matrix_df.selectExpr(
            *(quoted(name) for name in matrix_df.columns if name not in feature_cols),
            f"array({literal_list(self.features)})::array<string> AS feature_names",
            f"array({', '.join(map(quoted, feature_cols))})::array<double> AS feature_values",
        )


def fit_design(df: DataFrame, options: DesignOptions = DesignOptions()) -> FittedDesign:
    """Fit the pipeline: screen columns, impute, combine rare classes, bin, drop collinear columns and dummy-encode."""
    product_flags = options.product_flags if "products_array" in df.columns else {}
    prepared_df = _apply_flags_and_casts(df, options.type_overrides, product_flags)
    types = {
        column.name: classify_data_type(column.dataType)
        for column in prepared_df.schema
    }
    input_cols = [
        name
        for name in (*options.columns, *product_flags)
        if name in types and name not in options.unwanted
    ]
    numeric_cols = [name for name in input_cols if types[name] == "number"]
    categories = [name for name in input_cols if types[name] != "number"]

    features = _fit_numeric_features(
        prepared_df, summarise_columns(prepared_df, numeric_cols), options
    )
    if categories:
        features |= _fit_dummy_features(prepared_df, categories, options)
    return FittedDesign(
        dict(options.type_overrides),
        dict(product_flags),
        dict(sorted(features.items())),
    )


def _apply_flags_and_casts(
    df: DataFrame, type_overrides: Mapping[str, str], product_flags: Mapping[str, str]
) -> DataFrame:
    return cleaning.override_types(
        cleaning.with_product_flags(df, product_flags), type_overrides
    )


def _fit_numeric_features(
    df: DataFrame, summaries: Mapping[str, ColumnSummary], options: DesignOptions
) -> dict[str, str]:
    summaries = {
        name: summary
        for name, summary in summaries.items()
        if not summary.lacks_over(options.missing_percent)
    }
    imputed_exprs = cleaning.mean_imputation_exprs(summaries)
    num_bins = {
        name: count for name, count in options.kmeans_bins.items() if name in summaries
    }
    for name, edges in binning.fit_kmeans_edges(df, num_bins, summaries).items():
        imputed_exprs[name] = binning.kmeans_bin_expr(imputed_exprs[name], edges)
    return {
        name: (
            imputed_exprs[name]
            if name in num_bins or summaries[name].lacks_under(options.missing_percent)
            else quoted(name)
        )
        for name, vif in correlation.compute_vifs(df, imputed_exprs).items()
        if not correlation.is_collinear(vif, options.vif_limit)
    }


def _fit_dummy_features(
    df: DataFrame, categories: Sequence[str], options: DesignOptions
) -> dict[str, str]:
    features = {}
    for name, counts in cleaning.get_eligible_category_counts(
        df, categories, options.missing_percent
    ).items():
        top_values = [value for value in counts if value is not None][
            : options.frequent_values
        ]
        levels = (
            {*top_values, cleaning.OTHER}
            if len(top_values) < len(counts)
            else set(top_values)
        )
        category_expr = cleaning.category_or_other_expr(name, top_values)
        features |= {
            f"{name}_{level}": f"{category_expr} = {literal(level)}"
            for level in sorted(levels)[1:]
        }
    return features
