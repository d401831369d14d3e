"""Inverted file (IVF) index of embeddings, stored as rotated column blocks, with a measured recall curve."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.arrays import lengths_to_offsets
from visitcast.llm.dimension_scan import BlockScanner, Vectors
from visitcast.operators.batches import tree_aggregate_batches, vectors_to_matrix
from visitcast.sources.tables import materialise, create_local_df

MAX_MATRIX_CELLS = 1 << 22
_KMEANS_ITERATIONS = 8
_SAMPLE_PER_LIST = 16
_SEGMENT_SCHEMA = "shard long, list long, ids binary, originals binary, blocks binary"


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. Centroids are fitted on at most `sample_size` vectors, but every vector is indexed.

    The number of inverted lists is about the square root of the vector count, capped at 1/16 of the sample size.
    Each task holds one shard of about `shard_values` components: small lists share a shard, and large lists span many.
    Recall is measured against the `trial_neighbours` exact nearest neighbours of `trial_queries` sampled vectors.
    """

    sample_size: int = 16_384
    shard_values: int = 1 << 19
    block_width: int = 16
    significance: float = 0.001
    trial_queries: int = 256
    trial_neighbours: int = 20
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """IVF index with one `segments` row per (shard, list). `recall[n - 1]` is the measured recall with n probes."""

    segments: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    shard_size: int
    scanner: BlockScanner
    recall: np.ndarray


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) in double precision, dropping null ids and null, zero, partly null or non-finite vectors."""
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    has_no_nulls = "NOT array_contains(embedding, double('inf'))"
    return vectors.where(
        f"vec_id IS NOT NULL AND {has_no_nulls} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )


def build_index(
    embeddings: DataFrame, config: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Build an index of the valid (vec_id, embedding) rows in shared storage. Other columns are ignored.

    Only vectors with the most common dimension are indexed, preferring the larger dimension on ties. Rows are
    deduplicated by id, keeping the lexicographically largest vector. With no valid vectors, the index is empty
    and searches return no results.
    """
    spark = embeddings.sparkSession
    rng = np.random.default_rng(config.seed)
    vectors = filter_valid_vectors(embeddings)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        F.desc("count"), F.desc("dimensions")
    ).first() or (1, 0)
    scanner = BlockScanner.draw(
        dimensions, config.block_width, config.significance, rng
    )
    if not num_vectors:
        return VectorIndex(
            create_local_df(spark, [], _SEGMENT_SCHEMA),
            np.zeros((0, 1)),
            np.zeros(0),
            1,
            scanner,
            np.zeros(0),
        )

    vectors = vectors.where(F.size("embedding") == dimensions)
    sample_table = (
        vectors.orderBy(F.xxhash64("vec_id", F.lit(config.seed)), "embedding")
        .limit(config.sample_size)
        .toArrow()
    )
    sample = vectors_to_matrix(sample_table["embedding"])
    centroids = _fit_centroids(
        sample, max(1, min(math.isqrt(num_vectors), len(sample) // _SAMPLE_PER_LIST))
    )

    @F.arrow_udf("long")
    def assign_list(column: pa.Array) -> pa.Array:
        return pa.array(_assign_to_centroids(vectors_to_matrix(column), centroids))

    deduplicated_df = vectors.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    assigned_df = materialise(
        deduplicated_df.withColumn("list", assign_list("embedding"))
    )
    list_sizes, recall = _measure_sizes_and_recall(
        assigned_df,
        sample_table[-config.trial_queries :],
        centroids,
        config.trial_neighbours,
    )
    shard_size = max(1, config.shard_values // dimensions)
    segments = materialise(
        _build_segments(assigned_df, list_sizes, shard_size, scanner)
    )
    return VectorIndex(segments, centroids, list_sizes, shard_size, scanner, recall)


def get_probe_order(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the list ids for each query, sorted by descending inner product with their centroids."""
    return np.argsort(-queries @ centroids.T, axis=1, kind="stable")


def decode_segment(segment: dict, block_width: int) -> Vectors:
    """Deserialise the vectors in one row of `VectorIndex.segments`."""
    ids = np.frombuffer(segment["ids"], np.int64)
    blocks = np.frombuffer(segment["blocks"], np.float32).reshape(
        -1, len(ids), block_width
    )
    return Vectors(
        ids, np.frombuffer(segment["originals"]).reshape(len(ids), -1), blocks
    )


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield consecutive row slices that split a matrix into chunks of bounded size."""
    step = max(1, MAX_MATRIX_CELLS // num_columns)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    row_slices = iter_row_slices(len(vectors), len(centroids))
    return np.concatenate(
        [
            (vectors[row_slice] @ centroids.T - half_squared_norms).argmax(axis=1)
            for row_slice in row_slices
        ]
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm, initialised from the first vectors of a shuffled sample."""
    centroids = np.unique(sample[:num_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(sample, centroids)
        cluster_ids, cluster_sizes = np.unique(assignments, return_counts=True)
        sums = np.add.reduceat(
            sample[np.argsort(assignments, kind="stable")],
            lengths_to_offsets(cluster_sizes)[:-1],
        )
        centroids[cluster_ids] = sums / cluster_sizes[:, None]
    return centroids


def _measure_sizes_and_recall(
    assigned_df: DataFrame, queries: pa.Table, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the list sizes and the recall for each probe count in one brute-force pass over all vectors."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = vectors_to_matrix(queries["embedding"])

    def select_top_k(
        scores: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[
            :, :k
        ]
        return np.take_along_axis(scores, top_indices, 1), np.take_along_axis(
            list_ids, top_indices, 1
        )

    def summarise_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for chunk in (
            batch[row_slice]
            for row_slice in iter_row_slices(batch.num_rows, len(query_ids))
        ):
            scores = query_vectors @ vectors_to_matrix(chunk["embedding"]).T
            list_ids = chunk["list"].to_numpy()
            scores[query_ids[:, None] == chunk["vec_id"].to_numpy()] = -np.inf
            yield np.bincount(list_ids, minlength=len(centroids)), *select_top_k(
                scores, np.broadcast_to(list_ids, scores.shape)
            )

    def merge(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], *select_top_k(
            np.hstack([left[1], right[1]]), np.hstack([left[2], right[2]])
        )

    list_sizes, scores, list_ids = tree_aggregate_batches(
        assigned_df, summarise_batch, merge
    )
    probe_ranks = np.take_along_axis(
        np.argsort(get_probe_order(query_vectors, centroids), axis=1), list_ids, 1
    )[np.isfinite(scores)]
    cumulative_hits = np.cumsum(np.bincount(probe_ranks, minlength=len(centroids)))
    return list_sizes, (
        cumulative_hits / len(probe_ranks)
        if len(probe_ranks)
        else np.ones(len(centroids))
    )


def _build_segments(
    assigned_df: DataFrame,
    list_sizes: np.ndarray,
    shard_size: int,
    scanner: BlockScanner,
) -> DataFrame:
    """Concatenate the inverted lists and partition them into shards, hashing each id to an offset within its list."""
    list_ranges = zip(
        range(len(list_sizes)),
        lengths_to_offsets(list_sizes)[:-1].tolist(),
        list_sizes.tolist(),
        strict=True,
    )
    layout_df = create_local_df(
        assigned_df.sparkSession,
        list_ranges,
        "list long, list_start long, list_size long",
    )
    shard_expr = (
        f"(list_start + pmod(xxhash64(vec_id), list_size)) DIV {shard_size} AS shard"
    )

    def encode_segment(group: pa.Table) -> pa.Table:
        vectors = scanner.prepare(
            group["vec_id"].to_numpy(), vectors_to_matrix(group["embedding"])
        )
        binary_columns = {
            name: [values.tobytes()] for name, values in vectors._asdict().items()
        }
        return pa.table(
            {"shard": group["shard"][:1], "list": group["list"][:1], **binary_columns}
        )

    sharded_df = assigned_df.join(F.broadcast(layout_df), "list").selectExpr(
        shard_expr, "list", "vec_id", "embedding"
    )
    return sharded_df.groupBy("shard", "list").applyInArrow(
        encode_segment, _SEGMENT_SCHEMA
    )
