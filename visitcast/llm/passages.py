"""Split texts into passages and extract a fixed-length feature vector for each."""

import numpy as np
import pyarrow as pa

from visitcast.llm.arrays import Ragged, factorize, lengths_to_offsets, mix64
from visitcast.llm.texts import Words

_WORD_BUCKETS = 64
_WORD_LENGTHS = 16


def _build_byte_classes() -> np.ndarray:
    """Build the byte-to-class lookup table.

    Lowercase letters, uppercase letters, digits, control bytes, UTF-8 continuation bytes and UTF-8 lead bytes each
    form one class. Every other byte, including tab, newline and DEL, has its own.
    """
    canonical_bytes = np.arange(256)
    for first, last in (
        b"az",
        b"AZ",
        b"09",
        b"\x00\x08",
        b"\x0b\x1f",
        b"\x80\xbf",
        b"\xc0\xff",
    ):
        canonical_bytes[first : last + 1] = first
    return np.unique(canonical_bytes, return_inverse=True)[1].astype(np.uint8)


_BYTE_CLASS = _build_byte_classes()
_NUM_BYTE_CLASSES = int(_BYTE_CLASS.max()) + 1
FEATURE_COUNT = _NUM_BYTE_CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + 4


def extract_passage_features(texts: pa.Array, passage_words: int) -> Ragged:
    """Return one feature row per passage of each text. Passages cover every byte, and an empty text has one passage.

    Each text is split into roughly equal passages of at most `passage_words` words. Features are histograms of byte
    classes, word lengths and word hashes, repetition rates (within the passage and against earlier text), and length.
    """
    text_bytes = Ragged.from_binary(texts)
    words = Words.between_spaces(text_bytes)
    word_counts = words.codes.lengths()
    text_ids = words.codes.owners()
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    bag_offsets = lengths_to_offsets(passage_counts)

    positions = np.arange(len(text_ids)) - words.codes.offsets[text_ids]
    passage_ids = (
        bag_offsets[text_ids]
        + positions * passage_counts[text_ids] // word_counts[text_ids]
    )
    passage_lengths = np.bincount(passage_ids, minlength=bag_offsets[-1])
    byte_offsets = np.append(words.starts, 0)[lengths_to_offsets(passage_lengths)]
    byte_offsets[bag_offsets] = text_bytes.offsets

    def compute_histograms(
        passages: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * num_bins + bins, minlength=bag_offsets[-1] * num_bins
        ).reshape(-1, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    hashes = words.hashes().values
    repeat_masks = _flag_repeated_words(hashes, passage_ids, text_ids, positions)
    features = [
        compute_histograms(
            Ragged(text_bytes.values, byte_offsets).owners(),
            _BYTE_CLASS[text_bytes.values],
            _NUM_BYTE_CLASSES,
        ),
        compute_histograms(
            passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        compute_histograms(
            passage_ids, (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        *(
            np.bincount(passage_ids, mask, bag_offsets[-1])
            / np.maximum(passage_lengths, 1)
            for mask in repeat_masks
        ),
        np.log1p(passage_lengths) / np.log1p(passage_words),
    ]
    return Ragged(np.column_stack(features).astype(np.float32), bag_offsets)


def _flag_repeated_words(
    words: np.ndarray,
    passage_ids: np.ndarray,
    text_ids: np.ndarray,
    positions: np.ndarray,
) -> list[np.ndarray]:
    """Return masks for words that equal the previous word, recur in the passage, or end a trigram seen in the text."""

    def seen_before(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        running_max = np.maximum.accumulate(factorize(keys + group_ids.view(np.uint64)))
        return np.diff(running_max, prepend=-1) == 0

    lag1, lag2 = (np.roll(words, lag) * (positions >= lag) for lag in (1, 2))
    trigrams = mix64(mix64(lag2) + lag1) + words
    return [
        words == lag1,
        seen_before(words, passage_ids),
        seen_before(trigrams, text_ids),
    ]
