"""Tests for the embedding index and nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.samples import read_records, with_conflicting_columns
from visitcast.llm.dimension_scan import BlockScanner
from visitcast.llm.queries import find_embedding_neighbours
from visitcast.llm.vector_index import IndexConfig, build_index
from visitcast.llm.vector_search import find_nearest_neighbours
from visitcast.sources.tables import create_local_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(
    result_df, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Validate ranks, ordering and scores, and return recall@k against an exact search."""
    neighbours = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours[row.query_id].append((-row.score, row.vec_id))
        assert (
            row["rank"] == len(neighbours[row.query_id]) and row.vec_id != row.query_id
        )
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12, abs=1e-12
        )
    assert sorted(neighbours) == query_ids
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id in query_ids:
        assert (
            neighbours[query_id] == sorted(set(neighbours[query_id]))
            and len(neighbours[query_id]) == k
        )
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in neighbours[query_id]}
        )
    return hits / k / len(query_ids)


def test_pruning_skips_most_blocks_and_retains_true_neighbours():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 256))[rng.integers(50, size=4000)] + rng.normal(
        0, 0.5, (4000, 256)
    )
    vectors *= rng.uniform(0.8, 1.25, (4000, 1))
    scanner = BlockScanner.draw(256, 16, 0.001, rng)
    candidates = scanner.prepare(np.arange(4000), vectors)
    scores = vectors[:100] @ vectors.T
    thresholds = np.sort(scores, axis=1)[:, -20]
    rows, columns, blocks_read = scanner.survivors(
        candidates.take(np.arange(100)), candidates, thresholds
    )
    assert blocks_read < 0.15 * scores.size * 16
    assert (scores[rows, columns] >= thresholds[rows]).sum() >= 0.99 * 100 * 20


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(sample_dir, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        check_and_compute_recall(
            find_embedding_neighbours(spark, sample_dir), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_handles_varying_norms_and_many_duplicates_with_small_shards(spark, many_tasks):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.4, (3000, 40)
    )
    matrix *= rng.lognormal(0, 0.2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_local_df(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(
        vectors_df, IndexConfig(sample_size=1000, shard_values=40 * 200)
    )
    shard_sizes = (
        index.segments.selectExpr("shard", "length(ids) DIV 8 AS size")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert (
        sum(size for _, size in shard_sizes) == 3000
        and max(size for _, size in shard_sizes) < 260
    )
    assert index.recall.searchsorted(0.97) < len(index.centroids) / 2

    result_df = find_nearest_neighbours(
        index, vectors_df.where("vec_id % 20 = 0"), 20, queries_per_task=40
    )
    assert (
        check_and_compute_recall(result_df, vectors, list(range(0, 3000, 20)), 20)
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (4, [-1e30, 0.0]),
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDING_SCHEMA)
    )
    actual = sorted(
        map(
            tuple,
            find_nearest_neighbours(build_index(vectors_df), vectors_df, 20).collect(),
        )
    )
    assert (
        actual[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e30)]
        and len(actual) == 12
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    rows = create_local_df(spark, rows, EMBEDDING_SCHEMA)
    result_df = find_nearest_neighbours(build_index(rows), rows, 5)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )
