"""Tree aggregation over Arrow batches, for aggregates that need NumPy matrix operations on the executors."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import visitcast

# Pickle task functions by value so executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(visitcast)

MERGE_FAN_IN = 32


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of double columns to a matrix, mapping nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in the DataFrame."""
    return rows.rdd.getNumPartitions()


def packed(value: object) -> pa.RecordBatch:
    """Pickle a value into a single-row batch with the schema `packed binary`."""
    return pa.record_batch({"packed": pa.array([pickle.dumps(value)], pa.binary())})


def unpacked(batch: pa.RecordBatch) -> Iterator:
    """Unpickle each value in a batch with the schema `packed binary`."""
    return (pickle.loads(value.as_buffer()) for value in batch.column(0))


def tree_aggregate_batches(
    rows: DataFrame,
    summarise: Callable[[pa.RecordBatch], Iterable],
    merge: Callable,
    partitions: int | None = None,
):
    """Summarise each batch and tree-reduce the summaries to one result. Return None for empty input.

    Each task emits one summary. Each merge step, including the last on the driver, receives at most
    about `MERGE_FAN_IN` summaries.
    """

    def reduce_partitions(
        df: DataFrame, summarise_batch: Callable[[pa.RecordBatch], Iterable]
    ) -> DataFrame:
        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                summary
                for batch in batches
                if batch.num_rows
                for summary in summarise_batch(batch)
            )
            first = next(summaries, None)
            if first is not None:
                yield packed(reduce(merge, summaries, first))

        return df.mapInArrow(reduce_batches, "packed binary")

    partitions = partition_count(rows) if partitions is None else partitions
    partials = reduce_partitions(rows, summarise)
    while partitions > MERGE_FAN_IN:
        partitions = math.ceil(partitions / MERGE_FAN_IN)
        partials = reduce_partitions(partials.repartition(partitions), unpacked)
    summaries = [pickle.loads(row.packed) for row in partials.collect()]
    return reduce(merge, summaries) if summaries else None
