"""Find maximal repeats in a few excerpts with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix form a longest common prefix (LCP) interval, and these intervals nest as a tree that is
traversed bottom-up in one stack-based scan. An interval is a maximal repeat if it is left-diverse, meaning that its
suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the start and end of a full text. It never occurs in UTF-8 and matches nothing, including itself.
BOUNDARY_BYTE = 0xFF


class Excerpt(NamedTuple):
    """A text span with one context byte on each side, its anchor offset and its occurrence count in the corpus."""

    data: bytes
    anchor: int
    copies: int


class Repeat(NamedTuple):
    """A repeated substring. An end is open if the excerpts stop there but the match continues in all source texts."""

    length: int
    # Pairs of (excerpt index, byte offset in its data).
    occurrences: set[tuple[int, int]]
    open_left: bool
    open_right: bool


def find_maximal_repeats(
    excerpts: Sequence[Excerpt], min_bytes: int
) -> Iterator[Repeat]:
    """Yield each distinct repeat of at least ``min_bytes``, extended as far as all its occurrences match.

    Equal substrings of length ``min_bytes`` must start at the same distance before their excerpts' anchors.
    """
    # Add an excerpt twice if it has multiple copies, so that it matches itself.
    suffixes = sorted(
        (excerpts[excerpt_idx].data[start:], excerpt_idx, start)
        for excerpt_idx, start in _find_candidate_starts(excerpts, min_bytes)
        for _ in range(min(excerpts[excerpt_idx].copies, 2))
    )
    lcps = [
        common_prefix(left[0][:-1], right[0][:-1]) for left, right in pairwise(suffixes)
    ]
    prev_bytes = [
        excerpts[excerpt_idx].data[start - 1] for _, excerpt_idx, start in suffixes
    ]
    intervals = [
        (lo - hi, lo, hi, length, left_diverse)
        for length, lo, hi, left_diverse in iter_lcp_intervals(lcps, prev_bytes)
        if length >= min_bytes and (left_diverse or suffixes[lo][2] == 1)
    ]

    # Assign each window to the most frequent repeat containing it. Listing the others could take quadratic space.
    covered_masks = [0] * len(excerpts)
    for _, lo, hi, length, left_diverse in sorted(intervals):
        window_mask, (text, excerpt_idx, start) = (
            2 << length - min_bytes
        ) - 1, suffixes[lo]
        if window_mask << start & ~covered_masks[excerpt_idx]:
            occurrences = {suffix[1:] for suffix in suffixes[lo:hi]}
            for excerpt_idx, start in occurrences:
                covered_masks[excerpt_idx] |= window_mask << start
            yield Repeat(
                length,
                occurrences,
                not left_diverse,
                BOUNDARY_BYTE != text[length] == suffixes[hi - 1][0][length],
            )


def iter_lcp_intervals(
    lcps: Sequence[int], prev_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield the LCP intervals of sorted strings in post-order.

    ``lcps[i]`` is the LCP length of strings ``i`` and ``i + 1``, and ``prev_bytes[i]`` is the byte before string ``i``.
    Each result holds the prefix length, the half-open index range, and whether the interval is left-diverse.
    """
    stack = []
    for index, (lcp, prev_byte) in enumerate(zip([*lcps, -1], prev_bytes)):
        lo = index
        while stack and stack[-1][0] >= lcp:
            length, lo, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else BOUNDARY_BYTE
            if length > lcp:
                yield length, lo, index + 1, prev_byte == BOUNDARY_BYTE
        stack.append((lcp, lo, prev_byte))


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def _find_candidate_starts(
    excerpts: Sequence[Excerpt], min_bytes: int
) -> set[tuple[int, int]]:
    """Return the start positions of the suffixes that need sorting.

    These are where an excerpt begins, or where it diverges from another when read backward from its anchor.
    """
    starts = {(excerpt_idx, 1) for excerpt_idx in range(len(excerpts))}
    reversed_prefixes = sorted(
        (data[anchor - 1 :: -1], i) for i, (data, anchor, _) in enumerate(excerpts)
    )
    lcps = [
        common_prefix(left[0], right[0]) for left, right in pairwise(reversed_prefixes)
    ]
    for lcp, lo, hi, _ in iter_lcp_intervals(lcps, bytes(len(reversed_prefixes))):
        for _, excerpt_idx in reversed_prefixes[lo:hi]:
            data, anchor, _ = excerpts[excerpt_idx]
            if 1 < anchor - lcp < len(data) - min_bytes:
                starts.add((excerpt_idx, anchor - lcp))
    return starts
