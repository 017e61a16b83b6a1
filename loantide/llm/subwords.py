"""Hashed word and character n-gram features for the classifiers."""

from collections.abc import Sequence

import numpy as np

from loantide.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    segment_sum,
)
from loantide.llm.words import Words

# Outside the Unicode range, so that an n-gram at a word boundary differs from the same characters inside a word.
_WORD_BOUNDARY = 0x110000


class Subwords:
    """Hashed features for a chunk of texts: each whole word and its character n-grams of the given lengths.

    Features are computed once per distinct word. ``kinds[j]`` is the vocabulary index of word ``j`` of the chunk, and
    ``features[offsets[k]:offsets[k + 1]]`` holds the feature ids of vocabulary entry ``k``, each below ``2 ** bits``.
    """

    def __init__(self, words: Words, ngram_lengths: Sequence[int], bits: int) -> None:
        self.words, self.bits = words, bits
        word_hashes = words.hashes()
        order = np.argsort(word_hashes)
        group_starts = run_starts(word_hashes[order])
        self.kinds = np.empty_like(order)
        self.kinds[order] = offsets_to_parent_indices(
            np.append(group_starts, len(order))
        )
        distinct_indices = order[group_starts]

        _, byte_indices = expand_ranges(
            words.starts[distinct_indices],
            (words.ends - words.starts)[distinct_indices] + 1,
        )
        text = " " + np.frombuffer(words.data, np.uint8)[byte_indices].tobytes().decode(
            errors="replace"
        )
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        boundaries = np.flatnonzero(characters == ord(" "))
        characters[boundaries] = _WORD_BOUNDARY

        # One row per character: the feature of the word starting there, if any, then the n-grams starting there.
        max_lengths = (
            np.repeat(boundaries[1:], np.diff(boundaries))
            - np.arange(boundaries[-1])
            + 1
        )
        feature_table = np.full((boundaries[-1], 1 + len(ngram_lengths)), -1, np.int32)
        feature_table[boundaries[:-1], 0] = word_hashes[distinct_indices] >> np.uint64(
            64 - bits
        )
        characters = mix64(
            np.pad(characters, (0, max(ngram_lengths, default=0))) + GOLDEN_RATIO_64
        )
        ngram_hashes = np.zeros(boundaries[-1], np.uint64)
        for length in range(1, max(ngram_lengths, default=0) + 1):
            ngram_hashes = (
                ngram_hashes + characters[length - 1 :][: len(ngram_hashes)]
            ) * GOLDEN_RATIO_64
            if length in ngram_lengths:
                buckets = (ngram_hashes >> np.uint64(64 - bits)).astype(np.int32)
                feature_table[:, 1 + ngram_lengths.index(length)] = np.where(
                    max_lengths >= length, buckets, -1
                )
        self.features = feature_table[feature_table >= 0]
        rows_per_word = np.diff(boundaries)
        self.offsets = sizes_to_offsets(
            sum(
                (
                    np.clip(rows_per_word + 2 - length, 0, rows_per_word)
                    for length in ngram_lengths
                ),
                rows_per_word > 0,
            )
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` over all feature occurrences in each text."""
        return segment_sum(
            segment_sum(weights[self.features], self.offsets)[self.kinds],
            self.words.offsets,
        )

    def sizes(self) -> np.ndarray:
        """Count the feature occurrences in each text."""
        return segment_sum(np.diff(self.offsets)[self.kinds], self.words.offsets)

    def bags(
        self, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct features as (ids, counts, offsets), optionally filtered by ``feature_mask``."""
        features, offsets = self.features, self.offsets
        if feature_mask is not None:
            features, offsets = features[feature_mask[features]], sizes_to_offsets(
                segment_sum(feature_mask[features], offsets)
            )
        word_indices, feature_indices = expand_ranges(
            offsets[:-1][self.kinds], np.diff(offsets)[self.kinds]
        )
        packed_keys = np.sort(
            offsets_to_parent_indices(self.words.offsets)[word_indices] << self.bits
            | features[feature_indices]
        )
        group_starts = run_starts(packed_keys)
        text_offsets = np.searchsorted(
            packed_keys[group_starts], np.arange(len(self.words.offsets)) << self.bits
        )
        return (
            (packed_keys[group_starts] & 2**self.bits - 1).astype(np.int32),
            np.diff(group_starts, append=len(packed_keys)),
            text_offsets,
        )
