"""Approximate nearest neighbour search by inner product, for any number of queries."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from visitcast.llm.dimension_scan import TopKHits
from visitcast.llm.vector_index import (
    VectorIndex,
    get_probe_order,
    decode_segment,
    iter_row_slices,
    filter_valid_vectors,
)
from visitcast.operators.batches import vectors_to_matrix
from visitcast.sources.tables import materialise, create_local_df

_SHARD_PROBE_SCHEMA = (
    "query_id long, embedding array<double>, bar double, shard long, lists array<long>"
)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    target_recall: float = 0.97,
    queries_per_task: int = 4096,
) -> DataFrame:
    """Return the top `count` neighbours of each valid (vec_id, embedding) query as (query_id, rank, vec_id, score).

    The score is the exact inner product of the original vectors. Ranks start at 1, and ties go to the smaller id. A
    query never matches its own id, and returns all other vectors if there are at most `count`. Queries whose dimension
    differs from the index are dropped. The rest are deduplicated by id, keeping the lexicographically largest vector.

    The probe count is the smallest that reaches `target_recall` on the index's recall curve. Each query first scans
    its nearest lists. Those results set the score threshold for pruning candidates early in the remaining lists.
    """
    if not len(index.centroids):
        return create_local_df(
            queries.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )
    valid_queries = filter_valid_vectors(queries).where(
        F.size("embedding") == index.centroids.shape[1]
    )
    valid_queries = materialise(
        valid_queries.groupBy(F.col("vec_id").alias("query_id")).agg(
            F.max("embedding").alias("embedding")
        )
    )
    num_probes = int(index.recall.searchsorted(target_recall)) + 1

    initial_queries = valid_queries.withColumn("bar", F.lit(-math.inf))
    initial_hits = materialise(
        _select_top_k(
            _scan_shards(
                index,
                _plan_shard_probes(index, initial_queries, count, None),
                count,
                queries_per_task,
            ),
            count,
        )
    )
    queries_with_threshold = valid_queries.join(
        initial_hits.where(F.col("rank") == count).selectExpr(
            "query_id", "score AS bar"
        ),
        "query_id",
    )
    remaining_hits = _scan_shards(
        index,
        _plan_shard_probes(index, queries_with_threshold, count, num_probes),
        count,
        queries_per_task,
    )
    return _select_top_k(initial_hits.drop("rank").unionByName(remaining_hits), count)


def _select_top_k(hits: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )


def _plan_shard_probes(
    index: VectorIndex, queries: DataFrame, count: int, num_probes: int | None
) -> DataFrame:
    """Return one row per (query, shard) pair to probe, with the inverted lists to scan in that shard.

    If `num_probes` is None, select the nearest lists that together hold more than `count` vectors. Otherwise, select
    the remaining lists among the nearest `num_probes`.
    """
    centroids = index.centroids
    list_sizes = index.list_sizes
    list_offsets = lengths_to_offsets(list_sizes)
    first_shards = list_offsets[:-1] // index.shard_size
    shard_counts = np.where(
        list_sizes > 0, (list_offsets[1:] - 1) // index.shard_size + 1 - first_shards, 0
    )
    num_shards = int(list_offsets[-1]) // index.shard_size + 1

    def plan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        order = get_probe_order(vectors_to_matrix(batch["embedding"]), centroids)
        in_first_pass = (
            np.cumsum(list_sizes[order], axis=1) - list_sizes[order] <= count
        )
        probe_mask = np.zeros(order.shape, bool)
        np.put_along_axis(
            probe_mask,
            order,
            (
                in_first_pass
                if num_probes is None
                else ~in_first_pass & (np.arange(len(list_sizes)) < num_probes)
            ),
            1,
        )
        query_indices, list_ids = np.nonzero(probe_mask)
        probe_keys = np.repeat(
            query_indices, shard_counts[list_ids]
        ) * num_shards + concat_ranges(first_shards[list_ids], shard_counts[list_ids])
        probe_keys, lengths = np.unique(probe_keys, return_counts=True)
        lists_by_probe = Ragged(
            np.repeat(list_ids, shard_counts[list_ids]), lengths_to_offsets(lengths)
        ).to_lists()
        probes = batch.take(probe_keys // num_shards)
        return probes.append_column(
            "shard", pa.array(probe_keys % num_shards)
        ).append_column("lists", lists_by_probe)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_slices = iter_row_slices(
                batch.num_rows, len(list_sizes) + num_shards * centroids.shape[1]
            )
            yield from (plan_batch(batch[row_slice]) for row_slice in row_slices)

    return queries.select("query_id", "embedding", "bar").mapInArrow(
        route_queries, _SHARD_PROBE_SCHEMA
    )


def _scan_shards(
    index: VectorIndex, probes_df: DataFrame, count: int, queries_per_task: int
) -> DataFrame:
    """Return the top hits per (query, shard). Each shard is replicated across tasks according to its query count."""
    scanner = index.scanner

    def scan_shard(probes: pa.Table, segments: pa.Table) -> pa.Table:
        top_k = TopKHits(probes.num_rows, count)
        query_ids = probes["query_id"].to_numpy()
        if probes.num_rows:
            queries = scanner.prepare(query_ids, vectors_to_matrix(probes["embedding"]))
            thresholds = probes["bar"].to_numpy()
            lists = probes["lists"].combine_chunks()
            list_ids = pc.list_flatten(lists).to_numpy()
            query_indices = pc.list_parent_indices(lists).to_numpy()
            for segment in segments.sort_by("list").to_pylist():
                candidates = decode_segment(segment, scanner.block_width)
                active_indices = query_indices[list_ids == segment["list"]]
                for chunk in (
                    active_indices[row_slice]
                    for row_slice in iter_row_slices(
                        len(active_indices), candidates.originals.size
                    )
                ):
                    hits = scanner.hits(
                        queries.take(chunk),
                        candidates,
                        np.maximum(thresholds, top_k.bars)[chunk],
                    )
                    top_k.offer(hits._replace(queries=chunk[hits.queries]))
        top_hits = top_k.hits()
        return pa.table(
            {
                "query_id": query_ids[top_hits.queries],
                "vec_id": top_hits.ids,
                "score": top_hits.scores,
            }
        )

    tasks_per_shard = materialise(
        probes_df.groupBy("shard").agg(
            F.expr(f"ceil(count(1) / {queries_per_task}) AS parts")
        )
    )
    salted_probes = probes_df.join(tasks_per_shard, "shard").withColumn(
        "part", F.expr("pmod(xxhash64(query_id), parts)")
    )
    replicated_segments = index.segments.join(tasks_per_shard, "shard").withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    cogrouped = (
        salted_probes.drop("parts")
        .groupBy("shard", "part")
        .cogroup(replicated_segments.drop("parts").groupBy("shard", "part"))
    )
    return cogrouped.applyInArrow(
        scan_shard, "query_id long, vec_id long, score double"
    )
