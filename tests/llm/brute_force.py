"""Brute-force reference implementations of the operators, for small inputs."""

import itertools
import re


def find_connected_components(edges):
    parents = {node: node for edge in edges for node in edge}

    def find(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in parents}


def runs(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def near_duplicates(rows, shingle_words, threshold_percent=80):
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row."""
    tokenized = [
        (doc_id, (text or "").encode().lower().split()) for doc_id, text in rows
    ]
    shingled = [
        (doc_id, set(runs(words, min(shingle_words, len(words)) or 1)))
        for doc_id, words in tokenized
    ]
    candidates = [
        (doc_id, grams) for doc_id, grams in shingled if grams and doc_id is not None
    ]
    roots = find_connected_components(
        [
            (left_id, right_id)
            for (left_id, left_grams), (
                right_id,
                right_grams,
            ) in itertools.combinations(candidates, 2)
            if 100 * len(left_grams & right_grams)
            >= threshold_percent * len(left_grams | right_grams)
        ]
    )
    return [
        (
            doc_id,
            len(grams),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, grams in shingled
    ]


def remove_duplicate_spans(rows, min_words):
    """Return ``(doc_id, n_words, remaining words)`` for each row."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for gram in runs(words, min_words):
            first_doc.setdefault(gram, doc_id)
    results = []
    for doc_id, words in tokenized:
        windows = runs(words, min_words) if doc_id is not None else []
        removed = {
            start + i
            for start, gram in enumerate(windows)
            if first_doc[gram] < doc_id
            for i in range(min_words)
        }
        results.append(
            (
                doc_id,
                len(words),
                tuple(word for pos, word in enumerate(words) if pos not in removed),
            )
        )
    return results


def alphanumeric_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def benchmark_overlap(text, items, window_words):
    """Return the matched word positions in ``text`` and the longest match length for each item sharing an n-gram."""
    words = alphanumeric_words(text)
    hits = set()
    longest_match = {}
    for item_id, item in items:
        item = alphanumeric_words(item)
        width = min(window_words, len(item)) or 1
        windows = set(runs(item, width))
        starts = [
            start for start, gram in enumerate(runs(words, width)) if gram in windows
        ]
        hits.update(start + i for start in starts for i in range(width))
        while starts and set(runs(item, width)) & set(runs(words, width)):
            longest_match[item_id] = width
            width += 1
    return sorted(hits), longest_match
