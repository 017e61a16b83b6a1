"""A word-level suffix array over one shard of texts, with batched pattern search."""

import numpy as np

from loantide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_parent_indices,
    run_starts,
)
from loantide.llm.words import Words

# Log2 of the prefilter table size, which gives a load factor of about 5% for one shard.
_PREFILTER_BITS = 24


class Sequences:
    """Word hashes of several texts, each terminated by a 0 sentinel that sorts before every word."""

    def __init__(self, words: Words) -> None:
        self.symbols = np.insert(
            words.hashes() | np.uint64(2**63), words.offsets[1:], 0
        )
        self.counts = words.counts
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.owners = offsets_to_parent_indices(self.offsets)
        self.words_left = (
            self.offsets[1:][self.owners] - 1 - np.arange(len(self.symbols))
        )
        self._runs = [self.symbols]

    def runs(self, level: int) -> np.ndarray:
        """Return the hash of the ``2 ** level`` symbols starting at each position, computed lazily and cached.

        The two halves are mixed nonlinearly. A polynomial hash would collide on patterns such as Thue-Morse words.
        """
        while len(self._runs) <= level:
            half_hashes = self._runs[-1]
            half_length = 2 ** (len(self._runs) - 1)
            self._runs.append(
                mix64(
                    half_hashes[:-half_length] * GOLDEN_RATIO_64
                    + half_hashes[half_length:]
                )
            )
        return self._runs[level]

    def may_contain(
        self, other: "Sequences", starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check whether each span of ``other`` may occur here. False positives are possible, false negatives are not."""
        levels = np.log2(lengths).astype(int)
        is_candidate = np.empty(len(starts), bool)
        for level in np.flatnonzero(np.bincount(levels)):
            prefilter = np.zeros(2**_PREFILTER_BITS, bool)
            level_mask = levels == level
            prefilter[self.runs(level) & np.uint64(len(prefilter) - 1)] = True
            is_candidate[level_mask] = prefilter[
                other.runs(level)[starts[level_mask]] & np.uint64(len(prefilter) - 1)
            ]
        return is_candidate

    def common_prefix(
        self,
        starts: np.ndarray,
        other: "Sequences",
        other_starts: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, in words, up to ``max_lengths``."""
        max_lengths, lcp = np.minimum(
            max_lengths, self.words_left[starts]
        ), np.zeros_like(starts)

        def extend_matches(pairs: np.ndarray, level: int) -> np.ndarray:
            pairs = pairs[lcp[pairs] + 2**level <= max_lengths[pairs]]
            if len(pairs):
                positions = starts[pairs] + lcp[pairs]
                other_positions = other_starts[pairs] + lcp[pairs]
                pairs = pairs[
                    self.runs(level)[positions] == other.runs(level)[other_positions]
                ]
                lcp[pairs] += 2**level
            return pairs

        active = np.arange(len(starts))
        active_by_level = []
        while len(active := extend_matches(active, len(active_by_level))):
            active_by_level.append(active)
        while active_by_level:
            extend_matches(active_by_level.pop(), len(active_by_level))
        return lcp


class SuffixArray:
    """The ``suffixes`` of a shard, sorted by at least their first ``depth`` words."""

    def __init__(self, shard: Sequences, depth: int) -> None:
        self.shard = shard
        self.suffixes = _sort_suffixes(shard, depth)
        self._first_words = shard.symbols[self.suffixes]

    def search(
        self,
        patterns: Sequences,
        starts: np.ndarray,
        lengths: np.ndarray,
        behind: bool = False,
    ) -> np.ndarray:
        """Return the lower bound of the suffixes that start with each pattern, or the upper bound if ``behind``."""
        low, high = (
            np.searchsorted(self._first_words, patterns.symbols[starts], side)
            for side in ("left", "right")
        )
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix_starts = self.suffixes[middle]
            pattern_starts = starts[active]
            lcp = self.shard.common_prefix(
                suffix_starts, patterns, pattern_starts, lengths[active]
            )
            is_smaller = (
                self.shard.symbols[suffix_starts + lcp]
                < patterns.symbols[pattern_starts + lcp]
            )
            search_right = np.where(lcp == lengths[active], behind, is_smaller)
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low

    def shared_words(
        self, indices: np.ndarray, patterns: Sequences, starts: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length, in words, of the suffixes at ``indices`` and ``patterns`` at ``starts``."""
        suffix_starts = self.suffixes.take(indices, mode="clip")
        return self.shard.common_prefix(
            suffix_starts, patterns, starts, patterns.words_left[starts]
        )


def _sort_suffixes(shard: Sequences, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993). Each pass sorts only those that are still tied."""
    size = len(shard.symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = shard.symbols
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[sorted_suffixes] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[
            np.repeat(group_sizes > 1, group_sizes)
            & (shard.words_left[sorted_suffixes] >= prefix_length)
        ]
        if prefix_length >= depth or not len(tied):
            return suffixes
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
