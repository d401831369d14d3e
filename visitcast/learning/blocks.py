"""Numeric rows cached as matrix blocks for iterative algorithms."""

from collections.abc import Callable, Iterator, Sequence
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitcast.operators.batches import (
    batch_to_matrix,
    tree_aggregate_batches,
    packed,
    partition_count,
    unpacked,
)

Totals = Sequence[np.ndarray]


class CachedBlocks:
    """Context manager that caches the values of `expressions` as one matrix per Arrow batch.

    The cache preserves lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(self, rows: DataFrame, expressions: Sequence[str]) -> None:
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                packed(batch_to_matrix(batch)) for batch in batches if batch.num_rows
            )

        numeric_df = rows.selectExpr(
            *(f"double({expr}) AS x{index}" for index, expr in enumerate(expressions))
        )
        self._blocks = numeric_df.mapInArrow(serialize_batches, "packed binary")
        self._partitions: int | None = None

    def __enter__(self) -> Self:
        self._partitions = partition_count(self._blocks.persist())
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def total(self, map_fn: Callable[[np.ndarray], Totals]) -> Totals | None:
        """Apply `map_fn` to each block and sum the results element-wise in one pass. Return None if empty."""
        return self.fold(map_fn, lambda left, right: list(map(add, left, right)))

    def fold[Summary](
        self,
        map_fn: Callable[[np.ndarray], Summary],
        merge_fn: Callable[[Summary, Summary], Summary],
    ) -> Summary | None:
        """Apply `map_fn` to each block and reduce the results with `merge_fn` in one pass. Return None if empty."""
        return tree_aggregate_batches(
            self._blocks,
            lambda batch: map(map_fn, unpacked(batch)),
            merge_fn,
            self._partitions,
        )
