"""Word splitting and hashing match a pure-Python reference on arbitrary bytes."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from loantide.llm.arrays import first_occurrence_indices, slice_by_weight, segment_sum
from loantide.llm.subwords import Subwords
from loantide.llm.words import ALPHANUMERIC, CASELESS, VERBATIM, Words, hash_ngrams

TEXTS = st.lists(st.text("aAb.é \t\n\x00\x1f", max_size=40).map(str.encode), max_size=6)


def is_same_partition(hashes, values):
    return len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@given(TEXTS)
def test_word_splitting_and_hashing_match_reference(texts):
    for normalization, pattern, normalize_case in (
        (VERBATIM, rb"[^\x20\x09-\x0D]+", bytes),
        (CASELESS, rb"[^\x20\x09-\x0D]+", bytes.lower),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes.lower),
    ):
        words, expected = Words(texts, normalization), [
            re.findall(pattern, normalize_case(text)) for text in texts
        ]
        assert words.counts.tolist() == list(map(len, expected))
        assert [
            words.data[start:end] for start, end in zip(words.starts, words.ends)
        ] == sum(expected, [])
        assert is_same_partition(words.hashes().tolist(), sum(expected, []))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)
    ]
    assert len(set(Words(variants, VERBATIM).hashes().tolist())) == 100


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60), st.integers(1, 14))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    hashes = hash_ngrams(Words([b" ".join(words)], VERBATIM).hashes(), length).tolist()
    assert len(hashes) == len(ngrams) and is_same_partition(hashes, ngrams)


@given(TEXTS)
def test_subwords_are_whole_words_and_padded_character_ngrams(texts):
    subwords = Subwords(Words(texts, VERBATIM), (2, 4), bits=30)
    _, counts, offsets = subwords.bags()
    for row, text in enumerate(texts):
        padded_words = [f" {word.decode()} " for word in text.split()]
        ngrams = [
            word[start : start + n]
            for word in padded_words
            for n in (2, 4)
            for start in range(len(word) - n + 1)
        ]
        features = ngrams + [("whole", word) for word in padded_words]
        assert sorted(counts[offsets[row] : offsets[row + 1]]) == sorted(
            map(features.count, set(features))
        )
        assert subwords.sizes()[row] == len(features)


def test_array_helpers():
    assert segment_sum(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert list(slice_by_weight([2, 2, 9, 1], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    assert first_occurrence_indices(np.array([7, 3, 7, 3, 1])).tolist() == [
        0,
        1,
        0,
        1,
        4,
    ]
