"""Vectorised word splitting and hashing for batches of UTF-8 texts, run on the executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loantide.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    mix64,
    sizes_to_offsets,
    slice_by_weight,
)

# Small enough that a chunk's arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a translation table that maps every separator to a space."""
    separators = set(separators)
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


# Translation tables for word splitting. Only A-Z are case-folded, and non-ASCII characters are never separators.
VERBATIM = _build_translation_table(b"\t\n\v\f\r", fold_case=False)
CASELESS = _build_translation_table(b"\t\n\v\f\r", fold_case=True)
ALPHANUMERIC = _build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts of each chunk of about ``chunk_bytes`` bytes. Texts are never split."""
    for rows in slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    ):
        yield rows, to_utf8_bytes(texts[rows])


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``i`` begins at byte ``text_starts[i]`` of ``data`` and has the words ``offsets[i]:offsets[i + 1]``.
    Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        # The padding lets the last word be read eight bytes at a time.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        parent_idx, block_idx = expand_ranges(np.ones_like(long_words), n_tail_blocks)
        word_idx = long_words[parent_idx]
        tail = (
            blocks[self.starts[word_idx] + 8 * block_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail ^ mix64(block_idx)), sizes_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window that lies within a single text."""
        return expand_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


def rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce every sliding window by combining overlapping halves, in O(log ``window_size``) passes."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Hashes of n-grams that cross a text boundary are invalid."""
    return rolling_reduce(
        hashes, ngram_size, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )
