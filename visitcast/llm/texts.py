"""Utilities for processing text columns with NumPy in bounded memory and splitting texts into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import visitcast
from visitcast.llm.arrays import Ragged, lengths_to_offsets

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(visitcast)

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 2048


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and repairing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_slices(column: pa.Array) -> Iterator[pa.Array]:
    """Split a non-null string or binary array into slices of about 1 MB. Individual values are never split."""
    weights = np.maximum(
        pc.binary_length(column).to_numpy(), _SLICE_BYTES // _SLICE_ROWS
    )
    _, starts, sizes = np.unique(
        np.cumsum(weights) // _SLICE_BYTES, return_index=True, return_counts=True
    )
    return (
        column.slice(start, size) for start, size in zip(starts, sizes, strict=True)
    )


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to each slice from `iter_slices`, so memory scales with the longest text, not the batch size."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return apply_to_slices(column)


def is_whitespace(char_codes: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the control characters from tab to carriage return."""
    return (char_codes == 0x20) | ((char_codes >= 0x09) & (char_codes <= 0x0D))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, with their byte ranges in the concatenated texts."""

    codes: Ragged
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Ragged,
        word_mask: np.ndarray,
        split_points: np.ndarray | None = None,
    ) -> "Words":
        """Extract runs of bytes selected by `word_mask`, also splitting between texts and before each split point."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.offsets] = False
        if split_points is not None:
            continues_word[split_points] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        encoded = (
            Ragged(texts.values[word_mask], lengths_to_offsets(ends - starts))
            .to_binary()
            .dictionary_encode()
        )
        codes = Ragged(
            encoded.indices.to_numpy().astype(np.int64),
            np.searchsorted(starts, texts.offsets),
        )
        return cls(codes, encoded.dictionary, starts, ends)

    @classmethod
    def between_spaces(cls, texts: Ragged) -> "Words":
        return cls.of(texts, ~is_whitespace(texts.values))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )
        return Ragged(vocab_hashes[self.codes.values], self.codes.offsets)


def to_lowercase_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, lowercasing ASCII letters only."""
    return Ragged.from_binary(pc.ascii_lower(texts))
