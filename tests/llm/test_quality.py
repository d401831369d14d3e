"""Tests for the attention network and the quality classifier."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    make_documents_df,
    read_records,
    with_conflicting_columns,
)
from visitcast.llm.arrays import Ragged, lengths_to_offsets
from visitcast.llm.attention import AttentionNetwork
from visitcast.llm.passages import extract_passage_features
from visitcast.llm.quality import fit_quality_model, predict_quality
from visitcast.llm.queries import score_document_quality
from visitcast.sources.tables import create_local_df

LABEL_SCHEMA = "doc_id long, quality int"


def generate_document(seed: int, num_passages: int, corrupted_index: int | None) -> str:
    """Generate synthetic text in 16-word passages, optionally corrupting one passage."""
    words = generate_words(16 * num_passages, seed)
    return " ".join(
        f"{word.upper()}$$" if i // 16 == corrupted_index else word
        for i, word in enumerate(words)
    )


def generate_labelled_documents(count: int) -> tuple[list[str], list[tuple[int, int]]]:
    rng = random.Random(0)
    texts = [
        generate_document(seed, 12, None if seed % 2 else rng.randrange(12))
        for seed in range(count)
    ]
    return texts, [(seed, seed % 2) for seed in range(count)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        *(
            rng.normal(0, 0.4, param.shape)
            for param in AttentionNetwork.untrained(5, rng)
        )
    )
    bags = Ragged(rng.normal(size=(9, 5)), lengths_to_offsets([1, 3, 5]))
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        scores = network.forward(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(network, network.gradient(bags, labels), strict=True):
        delta = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c a b c",
        "a b c",
        generate_document(1, 3, 1),
        "",
    ]
    for text, features in zip(
        texts, extract_passage_features(pa.array(texts), 16).lists(), strict=True
    ):
        assert np.array_equal(
            features, extract_passage_features(pa.array([text]), 16).values
        ) and len(features)


def test_attention_identifies_corrupted_passage(spark):
    texts, labels = generate_labelled_documents(300)
    model = fit_quality_model(
        documents(spark, texts),
        create_local_df(spark, labels, LABEL_SCHEMA),
        passage_words=16,
    )
    test_df = documents(
        spark,
        [
            generate_document(1000, 30, None),
            generate_document(1001, 30, 29),
            generate_document(1002, 12, 4),
        ],
    )
    predictions = index_by_id(
        test_df.select("doc_id", predict_quality(model).alias("quality")).select(
            "doc_id", "quality.*"
        )
    )
    assert [predictions[doc_id]["score"] >= 0.5 for doc_id in range(3)] == [
        True,
        False,
        False,
    ]
    assert [np.argmax(predictions[doc_id]["attention"]) for doc_id in (1, 2)] == [29, 4]
    assert sum(predictions[0]["attention"]) == pytest.approx(1)


def test_training_sample_is_independent_of_partitioning_and_duplicates(
    spark, many_tasks
):
    texts, labels = generate_labelled_documents(200)
    docs_df, labels = documents(spark, texts), create_local_df(
        spark, labels, LABEL_SCHEMA
    )
    fit_params = {
        "passage_words": 16,
        "max_documents": 150,
        "max_passages": 600,
        "steps": 5,
    }
    model_a, model_b = (
        fit_quality_model(df, labels, **fit_params)
        for df in (docs_df, docs_df.union(docs_df).repartition(5))
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_held_out_documents_meet_per_class_recall_target(spark, sample_dir):
    predictions = index_by_id(score_document_quality(spark, sample_dir))
    assert set(predictions) == {
        row["doc_id"] for row in read_records(sample_dir, "documents")
    }
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    for quality in (0, 1):
        rows = [
            predictions[row["doc_id"]]
            for row in read_records(sample_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean([row["predicted"] == quality for row in rows if row["held_out"]])
            >= 0.9
        )


def test_fit_and_predict_handle_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_document(2, 10_000, None)]),
        (None, "x"),
        (4, "x"),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    labels_df = create_local_df(
        spark,
        [(0, 0), (1, 0), (4, None), (None, 1), (5, 1), (5, 1), (5, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(input_df, with_conflicting_columns(labels_df), steps=50)
    scores = [
        row[0] for row in input_df.select(predict_quality(model)["score"]).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == pytest.approx(scores[1])
        and scores[0] < 0.5
        and scores[-1] == pytest.approx(scores[-2])
    )


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        documents(spark, ["some text"])
        .select(predict_quality(model)["score"])
        .first()[0]
        == 0.5
    )
