"""Byte-pair encoding (BPE) merges over a contiguous rank array.

Each word is an array of tokens with a parallel array of merge ranks, one per adjacent pair. Each step scans for the
lowest rank, merges that pair, and looks up new ranks for only the two neighbouring pairs.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from visitcast.llm.arrays import Ragged

MAX_SHORT_WORD_LENGTH = 64
_NO_PART = -1


class MergeRules:
    """The merge rules of a vocabulary, as (left id, right id, merged id) in order of priority."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T.copy()
        self._never = len(rules)
        # If a pair has multiple rules, the last one takes precedence.
        pairs, reversed_indices = np.unique(
            (left << 32 | right)[::-1], return_index=True
        )
        self._pairs = np.append(pairs, np.iinfo(np.int64).max)
        self._ranks = np.append(len(rules) - 1 - reversed_indices, self._never)

    def apply(self, words: Ragged) -> Ragged:
        """Merge each word's tokens until no rule applies, lowest rank first and leftmost on ties.

        Short words with the same token count are processed as one matrix. Each step shortens its rows by one token and
        adds the words of that length, so a whole batch takes fewer than `MAX_SHORT_WORD_LENGTH` steps.
        """
        lengths = words.lengths()
        starts = words.offsets[:-1]
        result = np.where(np.repeat(lengths == 1, lengths), words.values, _NO_PART)
        for word_idx in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            word_slice = slice(*words.offsets[word_idx : word_idx + 2])
            result[word_slice] = self._apply_to_long(words.values[word_slice])

        max_len = lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=1)
        offsets = starts[:0]
        tokens = np.zeros((0, max_len), np.int64)
        ranks = np.zeros((0, max_len - 1), np.int64)
        for width in range(max_len, 1, -1):
            new_offsets = starts[lengths == width]
            new_tokens = words.values[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            done = ranks.min(axis=1) == self._never
            result[offsets[done, None] + np.arange(width)] = tokens[done]
            offsets, (tokens, ranks) = offsets[~done], self._merge_once(
                tokens[~done], ranks[~done]
            )
        result[offsets] = tokens[:, 0]
        return Ragged(result, words.offsets).where(result != _NO_PART)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )

    def _merge_once(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_words, width = tokens.shape
        rows = np.arange(num_words)
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[rows, merge_pos]]
        before_merge = np.arange(width - 1) < merge_pos[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged
        for boundaries in (merge_pos - 1, merge_pos):
            in_bounds = (boundaries >= 0) & (boundaries < width - 2)
            row = rows[in_bounds]
            boundary = boundaries[in_bounds]
            ranks[row, boundary] = self._rank(
                tokens[row, boundary], tokens[row, boundary + 1]
            )
        return tokens, ranks

    def _apply_to_long(self, word: np.ndarray) -> list[int]:
        """Merge a long word using a heap to avoid a quadratic scan. Removed tokens are replaced with `_NO_PART`."""
        tokens = word.tolist()
        ranks = [*self._rank(word[:-1], word[1:]).tolist(), self._never]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != self._never
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), _NO_PART
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            ranks[pos] = ranks[right] = self._never
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(tokens):
                    ranks[left] = int(self._rank(tokens[left], tokens[next_pos[left]]))
                    if ranks[left] != self._never:
                        heapq.heappush(heap, (ranks[left], left))
        return tokens
