"""Word shingling, SuperMinHash signatures (Ertl, 2017), and exact Jaccard comparison of shingle sets."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from visitcast.llm.arrays import (
    Ragged,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from visitcast.llm.texts import Words, to_lowercase_bytes

EMPTY_SLOT = np.iinfo(np.uint64).max
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Two texts match if their shingle sets have a Jaccard similarity of at least `percent`%.

    The number of bands is chosen so that the false negative rate at exactly that threshold is at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"not a usable resemblance: {self}")

    @property
    def bands(self) -> int:
        band_match_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))
            if band_match_prob < 1
            else 1
        )


def hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's shingle set as sorted 64-bit hashes."""
    words = Words.between_spaces(to_lowercase_bytes(texts)).hashes()
    return _build_shingle_sets(
        words, shingle_words, lambda acc, word: mix64(acc) + word
    )


def factorize_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's shingle set as collision-free integer codes, comparable only within this batch."""
    codes = Words.between_spaces(to_lowercase_bytes(texts)).codes
    words = Ragged(codes.values + 1, codes.offsets)
    return _build_shingle_sets(
        words, shingle_words, lambda acc, word: factorize(acc << 32 | word)
    )


def _build_shingle_sets(
    words: Ragged, width: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Ragged:
    """Build shingle sets. Zero padding gives a non-empty text with fewer than `width` words a single shingle."""
    lengths = words.lengths()
    offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(offsets[-1] + width, words.values.dtype)
    padded[concat_ranges(offsets[:-1], lengths)] = words.values
    shingles = padded[: offsets[-1]]
    for shift in range(1, width):
        shingles = combine(shingles, padded[shift : offsets[-1] + shift])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return Ragged(
        shingles[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
    ).distinct()


def draw_permutation_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw one Fisher-Yates step per element: a swap index >= `rank`, and `rank` plus a fraction in fixed point."""
    bits = mix64(elements + (rank + 1) * 0x9E3779B97F4A7C15 % 2**64)
    swap_indices = rank + ((bits >> 32) * (num_slots - rank) >> 32)
    return swap_indices.view(np.int64), (bits & 0xFFFFFFFF) | rank << 32


def super_minhash(sets: Ragged, num_slots: int) -> np.ndarray:
    """Compute a signature per set. Two sets agree in a slot with probability equal to their Jaccard similarity.

    Each element assigns ranks 0, 1, ... to the slots using a Fisher-Yates shuffle, and each slot keeps its minimum
    value. An element uses each rank only once, so it is unlikely to supply the minimum for many slots, which reduces
    variance. A set exits early once all its slots are filled, since higher ranks cannot lower any minimum.
    """
    signatures = np.full((sets.size, num_slots), EMPTY_SLOT)
    elements, set_ids = sets.values, sets.owners()
    unfinished = sets.lengths() > 0

    def update_signatures(
        set_ids: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, values)
        unfinished[unfinished] = signatures[unfinished].max(axis=1) == EMPTY_SLOT
        return unfinished[set_ids]

    # Rank 0 fills every slot of a large set, so permutations are only stored for elements of small sets.
    swap_indices, values = draw_permutation_step(elements, 0, num_slots)
    is_active = update_signatures(set_ids, swap_indices, values)
    elements, set_ids = elements[is_active], set_ids[is_active]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * num_slots
    permutations[row_offsets + swap_indices[is_active]] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, values = draw_permutation_step(elements, rank, num_slots)
        slots = permutations[row_offsets + swap_indices]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        is_active = update_signatures(set_ids, slots, values)
        elements, set_ids, row_offsets = (
            elements[is_active],
            set_ids[is_active],
            row_offsets[is_active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit bucket key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys) + row
    return keys.view(np.int64)


def find_similar_pairs(
    sets: Ragged, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of index pairs that meet the Jaccard threshold. Expects a bounded number of factorized sets."""
    shared = sets.where(np.bincount(sets.values)[sets.values] > 1)
    columns = factorize(shared.values)
    set_ids = shared.owners()
    sizes = sets.lengths()
    block_size = max(1, _MATRIX_CELLS // sets.size)
    num_columns = columns.max(initial=-1) + 1
    for row_start in range(0, sets.size, block_size):
        rows = slice(row_start, row_start + block_size)
        overlap = np.zeros((len(sizes[rows]), sets.size))
        for col_start in range(0, num_columns, block_size):
            in_block = (columns >= col_start) & (columns < col_start + block_size)
            incidence = np.zeros(
                (sets.size, min(block_size, num_columns - col_start)), np.float32
            )
            incidence[set_ids[in_block], columns[in_block] - col_start] = 1
            overlap += incidence[rows] @ incidence.T
        left, right = np.nonzero(
            (overlap > 0)
            & ((100 + percent) * overlap >= percent * (sizes[rows, None] + sizes))
        )
        yield left + row_start, right
