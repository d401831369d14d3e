"""Tests for saving and loading models and indexes."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words
from visitcast.llm import storage
from visitcast.llm.languages import FilterConfig, fit_language_filters, detect_language
from visitcast.llm.quality import fit_quality_model, predict_quality
from visitcast.llm.vector_index import IndexConfig, build_index
from visitcast.llm.vector_search import find_nearest_neighbours
from visitcast.sources.tables import create_local_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
# Sample texts in two synthetic languages.
TEXTS = [
    " ".join(generate_words(200, 0)),
    " ".join(generate_words(200, 1, "ÖX ZY QÜ JÄ")),
]


def test_language_filters_round_trip_preserves_predictions(spark, tmp_path):
    labelled_df = create_local_df(
        spark, zip(TEXTS, ["soft", "hard"], strict=True), "text string, lang string"
    )
    filters = fit_language_filters(
        labelled_df, FilterConfig(longest_ngram=3, slot_bits=14, probes=3)
    )
    storage.save_language_filters(spark, filters, str(tmp_path))
    loaded = storage.load_language_filters(spark, str(tmp_path))
    predictions = (
        documents(spark, TEXTS + EDGE_CASE_TEXTS)
        .select(detect_language(filters), detect_language(loaded))
        .collect()
    )
    assert all(before == after for before, after in predictions)
    assert [after.name for _, after in predictions[:3]] == ["soft", "hard", "und"]


def test_latest_saved_quality_model_preserves_scores(spark, tmp_path):
    labels_df = create_local_df(spark, [(0, 1), (1, 0)], "doc_id long, quality int")
    model = fit_quality_model(
        documents(spark, TEXTS), labels_df, passage_words=16, steps=50
    )
    storage.save_quality_model(spark, replace(model, passage_words=99), str(tmp_path))
    storage.save_quality_model(spark, model, str(tmp_path))
    loaded = storage.load_quality_model(spark, str(tmp_path))
    predictions = (
        documents(spark, TEXTS + EDGE_CASE_TEXTS)
        .select(predict_quality(model), predict_quality(loaded))
        .collect()
    )
    assert all(before == after for before, after in predictions)
    assert predictions[0][1].score > 0.5 > predictions[1][1].score

    with pytest.raises(FileNotFoundError, match="no language filters"):
        storage.load_language_filters(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds something else"):
        storage.save_vector_index(
            spark,
            build_index(create_local_df(spark, [], EMBEDDING_SCHEMA)),
            str(tmp_path),
        )


def test_saved_index_returns_same_neighbours_after_failed_overwrite(spark, tmp_path):
    vectors_df = create_local_df(
        spark,
        enumerate(np.random.default_rng(0).normal(size=(300, 20)).tolist()),
        EMBEDDING_SCHEMA,
    )
    index = build_index(vectors_df, IndexConfig(shard_values=2000, block_width=8))
    queries_df = vectors_df.where("vec_id < 10")
    storage.save_vector_index(spark, index, str(tmp_path))
    failing_index = replace(
        index, segments=index.segments.where(F.assert_true(F.col("list") < 0).isNull())
    )
    with pytest.raises(PySparkException):
        storage.save_vector_index(spark, failing_index, str(tmp_path))

    actual = sorted(
        find_nearest_neighbours(
            storage.load_vector_index(spark, str(tmp_path)), queries_df, 5
        ).collect()
    )
    assert len(actual) == 50 and actual == sorted(
        find_nearest_neighbours(index, queries_df, 5).collect()
    )


def test_empty_index_round_trip(spark, tmp_path):
    storage.save_vector_index(
        spark, build_index(create_local_df(spark, [], EMBEDDING_SCHEMA)), str(tmp_path)
    )
    loaded = storage.load_vector_index(spark, str(tmp_path))
    assert (
        find_nearest_neighbours(
            loaded, create_local_df(spark, [(1, [1.0])], EMBEDDING_SCHEMA), 5
        ).collect()
        == []
    )
