"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Anchors are the longest common subsequence of words that occur exactly once on each side. Each gap between anchors
    is aligned the same way, since a frequent word may be unique within a gap. If a gap has no anchors, its common
    prefix and suffix are matched and the remainder is retried.
    """
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        text_pos, template_pos = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        candidates = [
            (pos, template_pos[word])
            for word, pos in text_pos.items()
            if word in template_pos
        ]
        anchors = longest_increasing(candidates) or _match_prefix_and_suffix(
            text, template, text_span, template_span
        )
        if anchors:
            aligned += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(left[0] + 1, right[0]), range(left[1] + 1, right[1]))
                for left, right in pairwise(bounds)
            ]
    return sorted(aligned)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second element, using patience sorting."""
    tail_values = []
    tail_indices = []
    predecessors = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(tail_values, value)
        tail_values[pile : pile + 1], tail_indices[pile : pile + 1] = [value], [index]
        predecessors.append(tail_indices[pile - 1] if pile else None)
    subsequence = []
    index = tail_indices[-1] if pairs else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def _match_prefix_and_suffix(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_span: range,
    template_span: range,
) -> list[Pair]:
    def match_prefix(left: range, right: range) -> list[Pair]:
        return list(
            takewhile(
                lambda pair: text[pair[0]] == template[pair[1]],
                zip(left, right, strict=False),
            )
        )

    prefix = match_prefix(text_span, template_span)
    return (
        prefix
        + match_prefix(
            text_span[len(prefix) :][::-1], template_span[len(prefix) :][::-1]
        )[::-1]
    )
