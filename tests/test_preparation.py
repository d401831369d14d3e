"""Tests for binning, encoding and the design matrix."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from tests import brute_force
from tests.support import assert_same_rows, make_df, records, read_table_records
from visitcast.columns import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    PRODUCT_FLAGS,
    ROW_KEYS,
)
from visitcast.operators import binning, encoding
from visitcast.operators.design import EXCLUDED_COLUMNS, DesignOptions, fit_design
from visitcast.queries import preparation
from visitcast.sources.tables import read_table


@pytest.mark.parametrize("small_histogram", [binning.SMALL_HISTOGRAM, 0])
def test_kmeans_bins_match_lloyds_algorithm(
    spark, data_dir, monkeypatch, small_histogram
):
    monkeypatch.setattr(binning, "SMALL_HISTOGRAM", small_histogram)
    rows = read_table_records(data_dir, "training_rows")
    expected = [{key: row[key] for key in ROW_KEYS} for row in rows]
    for name, num_bins in binning.KMEANS_BINS.items():
        for expected_row, bin_index in zip(
            expected,
            brute_force.kmeans_labels(
                brute_force.column(rows, name), num_bins
            ).tolist(),
        ):
            expected_row[name] = bin_index
    assert_same_rows(preparation.kmeans_bins(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("values", "count", "codes"),
    [
        ([0, 1, 2], 2, [0, 1, 1]),
        ([0, 0, 1], 3, [0, 0, 2]),
        ([7, 7, None], 3, [0, 0, 0]),
        ([None, None], 2, [0, 0]),
    ],
    ids=["a tie goes up", "an empty centre keeps its place", "constant", "all null"],
)
def test_kmeans_edge_cases(spark, values, count, codes):
    df = make_df(
        spark, [{"id": i, "x": x} for i, x in enumerate(values)], "id int, x long"
    )
    assert [
        row.x for row in sorted(binning.kmeans_bins(df, {"x": count}).collect())
    ] == codes


def test_recency_buckets_split_at_quartiles(spark, data_dir):
    actual = records(preparation.recency_quantile_buckets(spark, data_dir))
    days = brute_force.column(
        read_table_records(data_dir, "training_rows"), "days_since_last_visit"
    )
    assert sorted(row["days_since_last_visit"] for row in actual) == sorted(days)
    lower_bounds, upper_bounds = (
        np.quantile(days, np.add([0.25, 0.5, 0.75], offset), method="inverted_cdf")
        for offset in (-0.001, 0.001)
    )
    for row in actual:
        value = row["days_since_last_visit"]
        assert (
            1 + (upper_bounds < value).sum()
            <= row["bucket_number"]
            <= 1 + (lower_bounds < value).sum()
        )


def normalise_category(value):
    return (
        str(value).lower()
        if isinstance(value, bool)
        else None if value == "(not set)" else value
    )


def test_hash_index_depends_only_on_token(spark, sample_dir, awkward_dir):
    index_by_token = {}
    for data_dir in (sample_dir, awkward_dir):
        actual = records(preparation.hash_encode(spark, data_dir))
        expected_tokens = [
            sorted(
                f"{name}={normalise_category(row[name])}"
                for name in CATEGORICAL_COLUMNS
                if normalise_category(row[name]) is not None
            )
            for row in read_table_records(data_dir, "training_rows")
        ]
        assert sorted(encoded_row["tokens"] for encoded_row in actual) == sorted(
            expected_tokens
        )
        for encoded_row in actual:
            for token, index in zip(
                encoded_row["tokens"], encoded_row["indices"], strict=True
            ):
                assert (
                    index_by_token.setdefault(token, index) == index
                    and 0 <= index < encoding.NUM_HASH_FEATURES
                )
    assert len(index_by_token) - len(set(index_by_token.values())) <= 5


def test_hash_collisions_are_summed_in_sparse_vector(spark, awkward_dir):
    hashed_df = encoding.with_hashed_tokens(
        read_table(spark, awkward_dir, "training_rows"),
        CATEGORICAL_COLUMNS[:3],
        width=4,
    )
    for indices, vector in hashed_df.select("indices", "vector").collect():
        assert vector == SparseVector(4, dict(Counter(indices)))


def test_exceeding_max_levels_raises_instead_of_truncating(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 20)
    with pytest.raises(ValueError, match="more than 20"):
        encoding.fit_category_levels(
            read_table(spark, awkward_dir, "training_rows"), ["geonetwork_region"]
        )


def build_reference_design_matrix(rows):
    """Build the expected design matrix columns by applying each preprocessing step in sequence."""
    numeric = {name: brute_force.column(rows, name) for name in NUMERIC_COLUMNS}
    for name, value in PRODUCT_FLAGS.items():
        numeric[name] = np.array(
            [float(value in (row["products_array"] or "")) for row in rows]
        )
    numeric = {
        name: x for name, x in numeric.items() if 10 * np.isnan(x).sum() <= 3 * len(x)
    }
    numeric = {name: x for name, x in numeric.items() if name not in EXCLUDED_COLUMNS}
    for name, x in numeric.items():
        if name in binning.KMEANS_BINS:
            numeric[name] = brute_force.kmeans_labels(
                x, binning.KMEANS_BINS[name]
            ).astype(float)
        elif 10 * np.isnan(x).sum() < 3 * len(x):
            numeric[name] = np.nan_to_num(x, nan=brute_force.mean_or_zero(x))
    imputed = np.column_stack(
        [np.nan_to_num(x, nan=brute_force.mean_or_zero(x)) for x in numeric.values()]
    )
    features = {
        name: numeric[name]
        for name, vif in zip(numeric, brute_force.variance_inflation_factors(imputed))
        if vif and vif <= 10
    }

    for name in set(CATEGORICAL_COLUMNS) - set(EXCLUDED_COLUMNS):
        values = [normalise_category(row[name]) for row in rows]
        counts = Counter(values)
        if 10 * counts[None] <= 3 * len(rows) and len(counts) < 50:
            top_levels = sorted(
                set(values) - {None}, key=lambda value: (-counts[value], value)
            )[:3]
            collapsed = [value if value in top_levels else "Other" for value in values]
            for level in sorted(set(collapsed))[1:]:
                features[f"{name}_{level}"] = np.array(
                    [float(value == level) for value in collapsed]
                )
    return dict(sorted(features.items()))


def test_design_matrix_matches_reference_implementation(spark, data_dir):
    rows = read_table_records(data_dir, "training_rows")
    features = build_reference_design_matrix(rows)
    expected = [
        {
            **{key: row[key] for key in (*ROW_KEYS, LABEL)},
            "feature_names": list(features),
            "feature_values": [
                None if np.isnan(x[i]) else float(x[i]) for x in features.values()
            ],
        }
        for i, row in enumerate(rows)
    ]
    assert_same_rows(preparation.prepare_design_matrix(spark, data_dir), expected)


def test_fit_design_applies_type_overrides_and_ignores_missing_columns(spark):
    df = make_df(
        spark,
        [{"hour": hour % 3, "spend": str(hour)} for hour in range(9)],
        "hour long, spend string",
    )
    options = DesignOptions(
        ["hour", "spend", "absent"],
        ["also_absent"],
        {"hour": "string", "spend": "double"},
    )
    assert list(fit_design(df, options).features) == ["hour_1", "hour_2", "spend"]
