"""Detect license texts and notices in documents using patience alignment against templates."""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from visitcast.llm.arrays import Ragged
from visitcast.llm.license_templates import TEMPLATES, Template
from visitcast.llm.patience import Pair, align
from visitcast.llm.texts import Words, map_slices, to_lowercase_bytes, sanitize_text

# Maximum match length relative to its template, allowing for inserted names, years and numbering.
_MAX_SPAN_RATIO = 1.3
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("coverage", pa.float64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace a `licenses` column listing (license, coverage, start, end) for each match in `text`.

    Coverage is the fraction of a template's words that align with the text, ignoring case, punctuation and line
    breaks. `text[start:end]` is the matched passage, in 0-based character offsets. Matches are ranked by aligned words
    minus missing and inserted words, best first, then by position, then by license name. A match that overlaps a
    better one is dropped. Matches show what a text quotes, not which license legally applies to it.

    Null and empty texts have no matches. Each text is scanned in full and independently, without a shuffle.
    """
    scanner = LicenseScanner(templates, min_coverage)
    return documents.withColumn(
        "licenses",
        map_slices(
            scanner, sanitize_text(), from_arrow_type(_MATCHES_TYPE).simpleString()
        ),
    )


def _tokenize(texts: Ragged) -> Words:
    """Split texts into alphanumeric words. Outside ASCII, only Latin-1 symbol and punctuation blocks are delimiters."""
    utf8 = texts.values
    in_word = (
        ((utf8 >= 0x61) & (utf8 <= 0x7A))
        | ((utf8 >= 0x30) & (utf8 <= 0x39))
        | (utf8 >= 0x80)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(utf8 == lead_byte)[:, None] + np.arange(length)] = False
    return Words.of(texts, in_word)


class _Match(NamedTuple):
    """A template match. Fields are ordered so that the best match sorts first."""

    penalty: int
    first_word: int
    license: str
    last_word: int
    coverage: float


class _CompiledTemplate(NamedTuple):
    """A template's word codes, required positions, count per code and minimum number of aligned words."""

    license: str
    words: list[int]
    required: set[int]
    uses: np.ndarray
    needed: int

    def matches(self, codes: np.ndarray) -> Iterator[_Match]:
        """Yield matches by aligning the windows with enough template words, highest overlap first.

        Word uniqueness is evaluated per window, so occurrences elsewhere in the text do not affect the alignment.
        """
        width = int(len(self.words) * _MAX_SPAN_RATIO)
        skip_radius = len(self.words) // 8
        starts, overlaps = self._window_overlaps(codes, width)
        visited = np.zeros(len(codes), bool)
        unmatched = codes.copy()

        def align_window(start: int) -> list[Pair]:
            window = unmatched[start : start + width].tolist()
            return [
                (start + window_pos, template_pos)
                for window_pos, template_pos in align(window, self.words)
            ]

        for start in starts[np.lexsort((-starts, -overlaps))].tolist():
            if visited[start]:
                continue
            visited[max(start - skip_radius, 0) : start + skip_radius + 1] = True
            pairs = align_window(start)
            if pairs and (prefix_gap := pairs[0][1]):
                # If a license repeats, a window starting mid-copy also has all the words, so retry from earlier.
                pairs = max(
                    pairs,
                    align_window(
                        max(pairs[0][0] - int(prefix_gap * _MAX_SPAN_RATIO), 0)
                    ),
                    key=len,
                )
            if len(pairs) >= self.needed and self.required <= {
                template_pos for _, template_pos in pairs
            }:
                first, last = pairs[0][0], pairs[-1][0]
                visited[first : last + 1], unmatched[first : last + 1] = True, -1
                missing = len(self.words) - len(pairs)
                inserted = last + 1 - first - len(pairs)
                yield _Match(
                    missing + inserted - len(pairs),
                    first,
                    self.license,
                    last,
                    len(pairs) / len(self.words),
                )

    def _window_overlaps(
        self, codes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and bag-of-words overlap of each window that shares enough words with the template."""
        positions = np.flatnonzero(self.uses[codes])
        positions = positions[np.argsort(codes[positions], kind="stable")]
        words = codes[positions]
        # Cap each word's count in a window at its count in the template.
        lag_idx = np.arange(len(positions)) - self.uses[words]
        lag_positions = np.where(
            (lag_idx >= 0) & (words[lag_idx.clip(0)] == words),
            positions[lag_idx.clip(0)],
            -1,
        )
        increments = np.bincount(
            np.maximum(lag_positions, positions - width) + 1, minlength=len(codes) + 1
        )
        overlaps = np.cumsum(
            increments - np.bincount(positions + 1, minlength=len(codes) + 1)
        )[positions]
        return positions[overlaps >= self.needed], overlaps[overlaps >= self.needed]


class LicenseScanner:
    """Matches batches of texts against precompiled license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if not templates or not 0 < min_coverage <= 1:
            raise ValueError(
                "a scan needs a template, and a coverage above 0 and up to 1"
            )
        self._vocabulary = _tokenize(
            to_lowercase_bytes(pa.array([wording for _, wording in templates]))
        ).vocabulary
        self._patterns = [
            self._pattern(template, min_coverage) for template in templates
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        utf8 = to_lowercase_bytes(texts)
        words = _tokenize(utf8)
        codes = self._codes(words)
        is_candidate = self._plausible(codes)
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            word_slice, byte_slice = slice(*codes.offsets[row : row + 2]), slice(
                *utf8.offsets[row : row + 2]
            )
            patterns = (self._patterns[i] for i in np.flatnonzero(is_candidate[row]))
            matches = [
                match
                for pattern in patterns
                for match in pattern.matches(codes.values[word_slice])
            ]
            char_starts = byte_slice.start + np.flatnonzero(
                utf8.values[byte_slice] & 0xC0 != 0x80
            )
            for match in _drop_overlapping_matches(matches):
                byte_span = (
                    words.starts[word_slice][match.first_word],
                    words.ends[word_slice][match.last_word],
                )
                results[row].append(
                    (
                        match.license,
                        match.coverage,
                        *char_starts.searchsorted(byte_span),
                    )
                )
        return pa.array(results, _MATCHES_TYPE)

    def _codes(self, words: Words) -> Ragged:
        """Encode words as template vocabulary indices. Out-of-vocabulary words share the index one past the end."""
        indices = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        return Ragged(indices[words.codes.values], words.codes.offsets)

    def _pattern(self, template: Template, min_coverage: float) -> _CompiledTemplate:
        segments = self._codes(
            _tokenize(to_lowercase_bytes(pa.array(re.split("[{}]", template.wording))))
        )
        words = segments.values
        if not len(words):
            raise ValueError(f"a template of {template.license} has no words")
        required = set(np.flatnonzero(segments.owners() % 2).tolist())
        counts = np.bincount(words, minlength=len(self._vocabulary) + 1)
        return _CompiledTemplate(
            template.license,
            words.tolist(),
            required,
            counts,
            math.ceil(min_coverage * len(words) - 1e-9),
        )

    def _plausible(self, codes: Ragged) -> np.ndarray:
        """Return a mask of the (text, template) pairs whose word counts allow a match. It has no false negatives."""
        width = len(self._vocabulary) + 1
        counts = np.bincount(
            codes.owners() * width + codes.values, minlength=codes.size * width
        ).reshape(-1, width)
        masks = []
        for pattern in self._patterns:
            used_codes = np.flatnonzero(pattern.uses)
            required_codes = [pattern.words[pos] for pos in pattern.required]
            has_enough_words = (
                np.minimum(counts[:, used_codes], pattern.uses[used_codes]).sum(axis=1)
                >= pattern.needed
            )
            masks.append(has_enough_words & counts[:, required_codes].all(axis=1))
        return np.column_stack(masks)


def _drop_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    covered: set[int] = set()
    for match in sorted(matches):
        positions = range(match.first_word, match.last_word + 1)
        if covered.isdisjoint(positions):
            covered.update(positions)
            yield match
