"""Near-duplicate detection: SuperMinHash LSH candidates, exact Jaccard verification, and union-find clustering.

LSH buckets are never expanded into pairs. Their documents are assigned to *tiles* of bounded size, and each task
compares the documents in one tile and returns only a spanning forest of the matches.

1. Deduplicate documents with identical shingle sets, so that only one representative is bucketed.
2. Compare each document with the pivot (smallest id) of each of its buckets. This resolves nearly all buckets.
3. In unresolved buckets, prune documents that share too few shingles with other components to reach the threshold.
   This eliminates large groups that only share boilerplate.
4. Compare the remaining documents in each bucket across components, tile by tile. Candidates are never truncated.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.sql import alias_columns
from visitcast.llm.arrays import Ragged
from visitcast.llm.components import connected_components, union_find
from visitcast.llm.minhash import (
    MinHashConfig,
    compute_band_keys,
    hash_shingles,
    find_similar_pairs,
    factorize_shingles,
    super_minhash,
)
from visitcast.llm.texts import map_slices, sanitize_text
from visitcast.operators.joins import SaltedGroups, join_large
from visitcast.sources.tables import materialise

# Add a fixed per-document overhead, in shingles, which also bounds the number of short documents in a block.
_WEIGHT_EXPR = "n_shingles + 256"


def find_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row. Other columns are ignored.

    Text is split on ASCII whitespace and A-Z is lowercased. component_id is the smallest id in the connected component
    of matches, and that document is kept. `block_shingles` controls tile size and does not affect the result.

    A text shorter than one shingle is treated as a single shingle. Rows with null or blank text, or a null id, match
    nothing and are kept. Rows with the same id and text get the same result; if rows share an id but differ in text,
    a match on either text applies to that id. Long texts are never truncated.
    """
    sketches = materialise(_compute_sketches(documents, config))
    by_digest = SaltedGroups(sketches, "set_digest", spread_by="doc_id")
    representatives = by_digest.summary(
        node="min(doc_id)", set_size="min(n_shingles)", set_buckets="first(buckets)"
    )
    representatives = materialise(representatives.where("set_digest IS NOT NULL"))

    memberships = materialise(_find_candidate_buckets(representatives))
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    texts = materialise(
        texts.join(
            memberships.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )
    roots = _CandidateVerifier(texts, config, block_shingles).components(memberships)

    with_roots = representatives.drop("set_size", "set_buckets").join(
        roots, "node", "left"
    )
    return by_digest.attach(with_roots, "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns, deduplicated on (doc_id, text)."""
    by_id = find_near_duplicates(documents, config).groupBy("doc_id")
    decisions = by_id.agg(
        *alias_columns({"kept": "bool_or(kept)", "copies": "count(1)"})
    )
    duplicates = materialise(decisions.where("NOT kept OR copies > 1"))
    same_id = documents["doc_id"].eqNullSafe(duplicates["doc_id"])
    unique_docs = documents.join(duplicates, same_id, "left_anti")
    repeated_ids = duplicates.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        documents.join(repeated_ids, same_id, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's shingle count, band keys and shingle set digest (null if it has no id or no shingles)."""
    num_bands = config.bands

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = hash_shingles(texts, config.shingle_words)
        keys = compute_band_keys(
            super_minhash(sets, num_bands * config.band_rows), num_bands
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets.lists()], pa.binary()
        )
        buckets = Ragged(keys.ravel(), np.arange(sets.size + 1) * num_bands).to_lists()
        return pa.StructArray.from_arrays(
            [sets.lengths(), digests, buckets], ["n_shingles", "digest", "buckets"]
        )

    sketch_col = map_slices(
        sketch_batch,
        sanitize_text(),
        "n_shingles long, digest binary, buckets array<long>",
    )
    return documents.select(
        F.col("doc_id").cast("long"), sketch_col.alias("sketch")
    ).selectExpr(
        "doc_id",
        "sketch.n_shingles",
        "if(doc_id IS NOT NULL AND sketch.n_shingles > 0, sketch.digest, NULL) AS set_digest",
        "sketch.buckets",
    )


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, n_shingles, pivot) for buckets with more than one representative."""
    entries = representatives.selectExpr(
        "node AS doc_id", "set_size AS n_shingles", "explode(set_buckets) AS bucket"
    )
    by_bucket = SaltedGroups(entries, "bucket", spread_by="doc_id")
    candidate_buckets = by_bucket.summary(
        pivot="min(doc_id)", members="count(1)"
    ).where("members > 1")
    return by_bucket.attach(candidate_buckets.drop("members"))


class _CandidateVerifier:
    """Verifies LSH candidates by exact Jaccard similarity. `texts` holds every document that shares a bucket."""

    def __init__(
        self, texts: DataFrame, config: MinHashConfig, block_shingles: int
    ) -> None:
        self._texts = texts
        self._resemblance = config
        self._block_shingles = block_shingles

    def components(self, memberships: DataFrame) -> DataFrame:
        """Return (node, root) for each document connected to a smaller id."""
        pivot_tiles = materialise(self._home_tiles(memberships))
        assignments = pivot_tiles.selectExpr(
            "tile", "explode(array_append(pivots, doc_id)) AS doc_id"
        ).distinct()
        roots = connected_components(
            self._links(assignments.withColumn("node", F.col("doc_id")))
        )

        unresolved = materialise(self._contested(memberships, pivot_tiles, roots))
        if unresolved.isEmpty():
            return roots
        cross_edges = materialise(
            self._links(self._cross_tiles(materialise(self._within_reach(unresolved))))
        )
        return (
            roots
            if cross_edges.isEmpty()
            else connected_components(roots.union(cross_edges))
        )

    def _home_tiles(self, memberships: DataFrame) -> DataFrame:
        """Return (doc_id, tile, pivots), grouping documents by smallest pivot into as few tiles as size allows."""
        non_pivots = (
            memberships.where("doc_id != pivot")
            .groupBy("doc_id", "n_shingles")
            .agg(
                *alias_columns({"anchor": "min(pivot)", "pivots": "collect_set(pivot)"})
            )
        )
        by_anchor = SaltedGroups(non_pivots, "anchor", spread_by="doc_id")
        with_blocks = by_anchor.attach(
            by_anchor.summary(
                blocks=f"ceil(sum({_WEIGHT_EXPR}) / {self._block_shingles})"
            )
        )
        return with_blocks.selectExpr(
            "doc_id",
            "xxhash64(anchor, pmod(xxhash64(doc_id), blocks)) AS tile",
            "pivots",
        )

    @staticmethod
    def _contested(
        memberships: DataFrame, pivot_tiles: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Return the members of unresolved buckets, which span multiple components and multiple tiles."""
        members = (
            memberships.join(pivot_tiles.select("doc_id", "tile"), "doc_id", "left")
            .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumns(
                {
                    "node": F.coalesce("root", "doc_id"),
                    "tile": F.expr("if(doc_id = pivot, NULL, tile)"),
                }
            )
        )
        by_bucket = SaltedGroups(members, "bucket", spread_by="doc_id")
        stats = by_bucket.summary(
            smallest="min(n_shingles)",
            is_open="min(node) < max(node) AND min(tile) < max(tile)",
        )
        return by_bucket.attach(stats.where("is_open")).select(
            "bucket", "doc_id", "node", "n_shingles", "smallest"
        )

    def _within_reach(self, unresolved: DataFrame) -> DataFrame:
        """Keep only members that share enough shingles with other components to possibly reach the threshold."""
        width = self._resemblance.shingle_words
        percent = self._resemblance.percent

        def shingle_batch(texts: pa.Array) -> pa.Array:
            sets = hash_shingles(texts, width)
            return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

        documents = join_large(
            self._texts, unresolved.select("doc_id", "node").distinct(), "doc_id"
        )
        shingle_col = F.explode(
            map_slices(shingle_batch, F.col("text"), "array<long>")
        ).alias("shingle")
        by_shingle = SaltedGroups(
            documents.select("doc_id", "node", shingle_col),
            "shingle",
            spread_by="doc_id",
        )
        shared_shingles = by_shingle.attach(
            by_shingle.summary(crosses="min(node) < max(node)").where("crosses")
        )
        max_overlap = shared_shingles.groupBy("doc_id").agg(
            F.count("*").alias("shared")
        )
        min_union = "n_shingles + greatest(smallest - shared, 0)"
        candidates = join_large(unresolved, max_overlap, "doc_id").where(
            f"100 * shared >= {percent} * ({min_union})"
        )
        return candidates.drop("smallest", "shared")

    def _cross_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles that cover every pair in a bucket, except pairs within its largest component."""
        weights = members.groupBy("bucket", "node").agg(
            F.expr(f"sum({_WEIGHT_EXPR}) AS weight")
        )
        layout_exprs = {
            "largest": "max(struct(weight, node)).node",
            "inner_blocks": f"ceil(max(weight) / {self._block_shingles})",
            "outer_blocks": f"ceil((sum(weight) - max(weight)) / {self._block_shingles})",
        }
        layouts = (
            weights.groupBy("bucket")
            .agg(*alias_columns(layout_exprs))
            .where("outer_blocks > 0")
        )
        by_bucket = SaltedGroups(members, "bucket", spread_by="doc_id")
        block_pairs = by_bucket.attach(
            by_bucket.summary().join(layouts, "bucket")
        ).selectExpr(
            "*",
            "if(node = largest, outer_blocks + pmod(xxhash64(doc_id), inner_blocks), "
            "pmod(xxhash64(doc_id), outer_blocks)) AS block",
            "explode(sequence(0, outer_blocks + if(node = largest, 0, inner_blocks) - 1)) AS other",
        )
        tile_expr = (
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
        )
        return block_pairs.selectExpr(tile_expr, "doc_id", "node")

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Return a spanning forest of the verified matches in each tile, using `node` as each document's vertex."""
        width = self._resemblance.shingle_words
        percent = self._resemblance.percent

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            nodes, node_indices = np.unique(
                tile["node"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left, right in find_similar_pairs(
                factorize_shingles(tile["text"].combine_chunks(), width), percent
            ):
                roots = union_find(
                    len(nodes), roots[node_indices[left]], roots[node_indices[right]]
                )[roots]
            is_non_root = nodes[roots] != nodes
            return pa.table(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )

        by_tile = (
            join_large(assignments, self._texts, "doc_id")
            .select("tile", "node", "text")
            .groupBy("tile")
        )
        return by_tile.applyInArrow(build_spanning_forest, "node long, root long")
