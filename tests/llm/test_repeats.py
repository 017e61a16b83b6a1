"""Byte-level repeat detection matches a brute-force sliding-window reference. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import groupby
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loantide.llm import repeats
from loantide.llm.interval_tree import iter_lcp_intervals
from loantide.llm.repeats import RepeatSettings, remove_repeats, find_repeat_groups
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    random_words,
    with_clashing_columns,
)
from tests.test_retries import fail_first_attempt


def find_repeated_windows(texts, min_bytes):
    occurrences_by_window = defaultdict(list)
    for row, text in enumerate(texts):
        for start in range(len(text) - min_bytes + 1):
            occurrences_by_window[text[start : start + min_bytes]].append((row, start))
    return [
        occurrences
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ]


def reference_remove_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    removal_masks = [bytearray(len(text)) for text in texts]
    for row, start in (
        occurrence
        for occurrences in find_repeated_windows(texts, min_bytes)
        for occurrence in occurrences
    ):
        removal_masks[row][start : start + min_bytes] = b"x" * min_bytes
    kept_texts = [
        bytes(byte for byte, removed in zip(text, mask) if not removed)
        for text, mask in zip(texts, removal_masks)
    ]
    removed_spans = [
        tuple(run.span() for run in re.finditer(b"x+", mask)) for mask in removal_masks
    ]
    return Counter(
        (doc_id, len(text), len(text) - len(kept_bytes), spans, kept_bytes)
        for (doc_id, _), text, spans, kept_bytes in zip(
            rows, texts, removed_spans, kept_texts
        )
    )


def reference_repeat_groups(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    groups = set()
    for occurrences in find_repeated_windows(texts, min_bytes):
        left_length = len(
            commonprefix([texts[row][:start][::-1] for row, start in occurrences])
        )
        right_length = len(
            commonprefix([texts[row][start:] for row, start in occurrences])
        )
        groups.add(
            (
                left_length + right_length,
                tuple((row, start - left_length) for row, start in occurrences),
            )
        )
    return sorted(
        (length, sorted((rows[row][0], start) for row, start in occurrences))
        for length, occurrences in groups
    )


def run_repeat_removal(docs, settings):
    result = remove_repeats(docs, settings).select(
        "doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"
    )
    return Counter(
        (*counts, tuple(map(tuple, spans)), bytes(kept_bytes))
        for *counts, spans, kept_bytes in result.collect()
    )


def groups(docs, settings):
    repeat_groups = []
    for (_, length, n_occurrences), group_rows in groupby(
        collect_tuples(find_repeat_groups(docs, settings)), lambda row: row[:3]
    ):
        repeat_groups.append((length, [row[3:] for row in group_rows]))
        assert len(repeat_groups[-1][1]) == n_occurrences
    return sorted(repeat_groups)


def make_corpus(rng):
    """Build a corpus of near and exact duplicates that share a passage with many other texts."""
    passage = random_words(rng, 150)
    original = random_words(rng, 200) + passage + random_words(rng, 200)
    texts = [mutate_words(rng, original, rng.randrange(4)) for _ in range(25)]
    texts += [
        random_words(rng, rng.randrange(60))
        + passage
        + random_words(rng, rng.randrange(60))
        for _ in range(25)
    ]
    texts += [random_words(rng, 100) * 2, random_words(rng, 300)]
    return list(enumerate(map(" ".join, texts)))


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.integers(0, 1)), min_size=1, max_size=12
    )
)
def test_stack_scan_visits_each_lcp_interval_once(suffixes):
    strings, preceding = zip(*sorted(suffixes))
    lcp = [len(commonprefix(pair)) for pair in zip(strings, strings[1:])]
    expected = set()
    for string, length in zip(strings, lcp):
        indices = [
            i for i, other in enumerate(strings) if other.startswith(string[:length])
        ]
        expected.add(
            (
                length,
                indices[0],
                indices[-1] + 1,
                len({preceding[i] for i in indices}) > 1,
            )
        )
    assert sorted(iter_lcp_intervals(lcp, preceding)) == sorted(expected)


@pytest.mark.parametrize("bucket_size", [512, 2])
def test_duplicates_and_shared_passages_match_reference(spark, bucket_size):
    rows = make_corpus(Random(1))
    settings = RepeatSettings(bucket_size=bucket_size)
    assert run_repeat_removal(
        documents(spark, rows), settings
    ) == reference_remove_repeats(rows, 400)
    assert groups(documents(spark, rows), settings) == reference_repeat_groups(
        rows, 400
    )


@pytest.mark.parametrize("min_bytes, bucket_size", [(1, 512), (9, 512), (12, 3)])
def test_overlapping_repeats_match_reference(spark, min_bytes, bucket_size):
    rng = Random(min_bytes)
    settings = RepeatSettings(min_bytes, bucket_size)
    texts = [
        "".join(rng.choices("abé", [10, 10, 1], k=rng.randrange(70))) for _ in range(40)
    ]
    rows = [
        *enumerate([*texts, "a" * 50, "ab" * 30, "z"]),
        (0, texts[0]),
        (1, texts[2]),
    ]
    assert run_repeat_removal(
        documents(spark, rows), settings
    ) == reference_remove_repeats(rows, min_bytes)
    assert groups(documents(spark, rows), settings) == reference_repeat_groups(
        rows, min_bytes
    )


def test_repeats_require_min_bytes_and_do_not_span_documents(spark):
    rows = [
        (1, "0123456789"),
        (2, "abcdefghi"),
        (3, "-0123456789-abcdefghi-"),
        (4, "ABCDE"),
        (5, "FGHIJ"),
    ]
    rows += [(6, "ABCDEFGHIJ"), (7, "klmnopqrsé"), (8, "klmnopqrsè")]
    _, texts = zip(
        *collect_tuples(
            remove_repeats(documents(spark, rows, 1), RepeatSettings(10)),
            "doc_id",
            "text",
        )
    )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert texts == (
        "",
        "abcdefghi",
        "--abcdefghi-",
        "ABCDE",
        "FGHIJ",
        "ABCDEFGHIJ",
        replacement_char,
        replacement_char,
    )


def test_edge_case_rows(spark):
    rng = Random(2)
    long_doc_words = random_words(rng, 60_000)
    shared_text = " ".join(random_words(rng, 100))
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(long_doc_words + long_doc_words[5000:25_000])]
        ),
        (None, shared_text),
        (None, f"{shared_text} more"),
    ]
    rows += [(50, " ".join(random_words(rng, 100)))] * 2 + [
        (50, " ".join(random_words(rng, 100)))
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "source", "row", "spans", "N_Bytes"
    )
    assert run_repeat_removal(docs, RepeatSettings()) == reference_remove_repeats(
        rows, 400
    )
    result = remove_repeats(docs.filter("doc_id = 0"))
    assert result.columns[:6] == [
        "doc_id",
        "text",
        "source",
        "row",
        "spans",
        "odd.name",
    ]
    assert tuple(result.first()) == (0, None, *["theirs"] * 4, 0, 0, [], b"")


def test_empty_input(spark):
    assert (
        remove_repeats(documents(spark, [])).collect()
        == find_repeat_groups(documents(spark, [])).collect()
        == []
    )


def test_scanned_buckets_do_not_exceed_bucket_size(spark, monkeypatch):
    original_covered_spans = repeats._covered_spans

    def size_limited_covered_spans(digests, matches):
        if len(digests) > 150:
            raise MemoryError
        return original_covered_spans(digests, matches)

    monkeypatch.setattr(repeats, "_covered_spans", size_limited_covered_spans)
    rng = Random(3)
    passage = random_words(rng, 120)
    rows = [
        (doc_id, " ".join(random_words(rng, 40) + passage + random_words(rng, 40)))
        for doc_id in range(600)
    ]
    assert run_repeat_removal(
        documents(spark, rows), RepeatSettings(bucket_size=150)
    ) == reference_remove_repeats(rows, 400)


def test_repeat_extension_shuffles_only_texts_with_repeats(spark, monkeypatch):
    rng = Random(5)
    rows_with_repeats = make_corpus(rng)[20:30]
    rows = rows_with_repeats + [
        (doc_id, " ".join(random_words(rng, 100))) for doc_id in range(100, 150)
    ]
    docs = documents(spark, rows)
    original_drop_duplicates = type(docs).dropDuplicates
    shuffled_row_counts = []

    def drop_duplicates_spy(df, columns):
        shuffled_row_counts.append(df.count())
        return original_drop_duplicates(df, columns)

    monkeypatch.setattr(type(docs), "dropDuplicates", drop_duplicates_spy)
    assert groups(docs, RepeatSettings()) == reference_repeat_groups(rows, 400)
    assert 0 < max(shuffled_row_counts) <= len(rows_with_repeats)


def test_task_retries_do_not_change_results(spark):
    rows = make_corpus(Random(4))[20:30]
    assert run_repeat_removal(
        fail_first_attempt(documents(spark, rows, 2)), RepeatSettings()
    ) == reference_remove_repeats(rows, 400)
