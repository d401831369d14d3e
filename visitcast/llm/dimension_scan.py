"""Block-wise vector scan that prunes candidates early based on their partial distance.

After a random rotation, the fraction of a squared distance that lies in the first d of D dimensions follows a
Beta(d / 2, (D - d) / 2) distribution, regardless of the vectors (see Gao and Long, 2023). A candidate is pruned as
soon as its partial distance rejects the hypothesis that it is a nearest neighbour.

Inner products map to distances between unit vectors: q . x >= t iff |q/|q| - x/|x||^2 <= 2 - 2 t / (|q| |x|).
"""

from typing import NamedTuple

import numpy as np

# Unit vectors are stored as float32. This tolerance keeps rounding errors from pruning a candidate.
_ROUNDING_TOLERANCE = 1e-4
_GRID_POINTS = 20_000


class Vectors(NamedTuple):
    """Original vectors and their rotated unit vectors, laid out as `blocks[block, vector, column]`."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray

    def take(self, indices: np.ndarray) -> "Vectors":
        return Vectors(
            self.ids[indices], self.originals[indices], self.blocks[:, indices]
        )


class Hits(NamedTuple):
    """Scored (query, candidate) pairs. Queries are identified by their index in the batch."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class TopKHits:
    """Running top-k hits for each query in a batch, ordered by score descending, then id ascending."""

    def __init__(self, queries: int, count: int) -> None:
        self._ids = np.zeros((queries, count), np.int64)
        self._scores = np.full((queries, count), -np.inf)

    @property
    def bars(self) -> np.ndarray:
        """The score threshold for entering each query's top k."""
        return self._scores[:, -1]

    def offer(self, hits: Hits) -> None:
        affected = np.unique(hits.queries)
        k = self._ids.shape[1]
        current_hits = (
            np.repeat(affected, k),
            self._ids[affected].ravel(),
            self._scores[affected].ravel(),
        )
        queries, ids, scores = map(np.concatenate, zip(current_hits, hits, strict=True))
        order = np.lexsort((ids, -scores, queries))
        top_k = order[np.searchsorted(queries[order], affected)[:, None] + np.arange(k)]
        self._ids[affected], self._scores[affected] = ids[top_k], scores[top_k]

    def hits(self) -> Hits:
        is_filled = np.isfinite(self._scores)
        return Hits(
            np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]
        )


class BlockScanner(NamedTuple):
    """A random rotation matrix and the critical values for the pruning test after each block of columns."""

    rotation: np.ndarray
    block_width: int
    critical_shares: list[float]

    @classmethod
    def draw(
        cls,
        dimensions: int,
        block_width: int,
        significance: float,
        rng: np.random.Generator,
    ) -> "BlockScanner":
        """Sample a random scanner. Each test prunes a true neighbour with probability at most `significance`."""
        orthogonal, triangular = np.linalg.qr(
            rng.standard_normal((dimensions, dimensions))
        )
        rotation = np.pad(
            orthogonal * np.sign(np.diag(triangular)),
            ((0, 0), (0, -dimensions % block_width)),
        )
        prefix_dims = range(block_width, dimensions, block_width)
        critical_values = [
            _beta_quantile(d / 2, (dimensions - d) / 2, 1 - significance)
            for d in prefix_dims
        ]
        return cls(rotation, block_width, [*critical_values, 1.0])

    def prepare(self, ids: np.ndarray, originals: np.ndarray) -> Vectors:
        unit_vectors = (
            originals / np.linalg.norm(originals, axis=1, keepdims=True)
        ) @ self.rotation
        blocks = unit_vectors.reshape(len(ids), -1, self.block_width).transpose(1, 0, 2)
        return Vectors(ids, originals, np.ascontiguousarray(blocks, np.float32))

    def survivors(
        self, queries: Vectors, candidates: Vectors, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the (query, candidate) indices that may reach the query's threshold, and the number of blocks read."""
        scaled_thresholds = thresholds / np.linalg.norm(queries.originals, axis=1)
        radii = 2 - 2 * np.outer(
            scaled_thresholds, 1 / np.linalg.norm(candidates.originals, axis=1)
        )
        q_block = queries.blocks[0]
        c_block = candidates.blocks[0]
        partial_dist = (
            (q_block**2).sum(axis=1)[:, None]
            + (c_block**2).sum(axis=1)
            - 2 * q_block @ c_block.T
        )
        blocks_read = partial_dist.size
        rows, columns = np.nonzero(
            partial_dist <= radii * self.critical_shares[0] + _ROUNDING_TOLERANCE
        )
        partial_dist = partial_dist[rows, columns]
        radii = radii[rows, columns]
        for block, critical_value in enumerate(self.critical_shares[1:], 1):
            diffs = queries.blocks[block].take(rows, axis=0) - candidates.blocks[
                block
            ].take(columns, axis=0)
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            blocks_read += len(partial_dist)
            active = np.flatnonzero(
                partial_dist <= radii * critical_value + _ROUNDING_TOLERANCE
            )
            rows = rows[active]
            columns = columns[active]
            partial_dist = partial_dist[active]
            radii = radii[active]
        return rows, columns, blocks_read

    def hits(
        self, queries: Vectors, candidates: Vectors, thresholds: np.ndarray
    ) -> Hits:
        """Return unpruned pairs whose exact score on the original vectors meets the threshold, except self-matches."""
        rows, columns, _ = self.survivors(queries, candidates, thresholds)
        scores = (queries.originals[rows] * candidates.originals[columns]).sum(axis=1)
        is_hit = (scores >= thresholds[rows]) & (
            queries.ids[rows] != candidates.ids[columns]
        )
        return Hits(rows[is_hit], candidates.ids[columns[is_hit]], scores[is_hit])


def _beta_quantile(a: float, b: float, probability: float) -> float:
    """Approximate a Beta(a, b) quantile by summing the density over a fine grid. The result is rounded up."""
    grid = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return (
        float(cumulative_mass.searchsorted(probability * cumulative_mass[-1]) + 1)
        / _GRID_POINTS
    )
