"""Check suffix-array overlap detection against a brute-force sliding-window search."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loantide.llm import decontamination
from loantide.llm.decontamination import (
    drop_contaminated,
    find_leaked_items,
    mark_benchmark_overlap,
)
from loantide.llm.suffix_array import Sequences, SuffixArray
from loantide.llm.words import VERBATIM, Words
from tests.helpers import make_df, physical_plan, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)


def benchmark(spark, items):
    return make_df(spark, "item_id string, text string", items)


@given(st.lists(st.text("ab ", max_size=60).map(str.encode), min_size=1, max_size=5))
def test_suffixes_are_sorted(texts):
    shard = Sequences(Words(texts, VERBATIM))
    suffix_starts = SuffixArray(shard, depth=64).suffixes
    suffixes = [
        shard.symbols[start : start + shard.words_left[start]].tolist()
        for start in suffix_starts
    ]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_starts) == list(range(len(shard.symbols)))


@pytest.mark.parametrize("block_bytes", [10**6, 3000])
def test_hits_and_longest_matches_equal_brute_force(spark, block_bytes):
    rng = Random(4)
    items = [
        random_words(rng, rng.randrange(8, 60), vocabulary=rng.choice([2, 500]))
        for _ in range(30)
    ]
    texts = [random_words(rng, rng.randrange(90), vocabulary=2) for _ in range(40)]
    for item in items * 2:
        texts.append(
            random_words(rng, rng.randrange(20))
            + item[rng.randrange(4) : rng.randrange(9, 70)]
        )
    texts = (
        [rng.choice([" ", ", ", "\n"]).join(words).upper() for words in texts]
        + EDGE_CASE_TEXTS
        + ["NÉ 日本語"]
    )
    items = [(str(i), " ".join(words)) for i, words in enumerate(items)]
    items += [
        ("short", "Né, 日本語!"),
        ("word", "one"),
        ("same", "a " * 40),
        ("blank", "?!"),
        ("null", None),
        items[0],
    ]
    rows = [*enumerate(texts), (None, texts[50]), (3, texts[51])]

    marked_rows = mark_benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    ).collect()
    assert len(marked_rows) == len(rows)
    for row in marked_rows:
        words = brute_force.alphanumeric_words(row.text)
        hits, longest_matches = brute_force.benchmark_overlap(row.text, items, 10)
        assert (row.n_words, row.hit_words) == (len(words), hits)
        assert [(match.item_id, match.length) for match in row.matches] == sorted(
            longest_matches.items()
        )
        for item_id, item_start, start, length in row.matches:
            assert (
                words[start:][:length]
                == brute_force.alphanumeric_words(dict(items)[item_id])[item_start:][
                    :length
                ]
            )


def test_handles_long_documents_and_benchmark_items(spark):
    rng = Random(5)
    item = random_words(rng, 40_000)
    rows = [
        (1, " ".join(random_words(rng, 900_000) + item)),
        (2, " ".join(item[100:150])),
        (3, "a " * 200_000),
    ]
    benchmark_df = benchmark(
        spark, [("long", " ".join(item)), ("same", "a " * 2000), ("unseen", "b c d")]
    )
    leaked_rows = collect_tuples(
        find_leaked_items(documents(spark, rows), benchmark_df)
    )
    assert leaked_rows[0] == ("long", 2, 40_000, 0, 1, 900_000)
    assert [row[:5] for row in leaked_rows[1:]] == [("same", 1, 2000, 0, 3)]


def test_matching_respects_document_boundaries_and_avoids_shuffle(spark):
    rows = [(1, "x a b"), (2, "c d y"), (3, "A, b; c d."), (4, None), (4, None)]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(1),
        "matches",
        "row",
        "others",
    )
    filtered_df = drop_contaminated(docs, benchmark(spark, [(None, "a b c d")]))
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "matches") == [
        (doc_id, "theirs") for doc_id in (1, 2, 4, 4)
    ]
    assert "Exchange" not in physical_plan(filtered_df)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_thue_morse_sequence_does_not_collide_with_its_complement(spark):
    common_prefix = random_words(Random(6), 1023)
    text, item = (
        " ".join(common_prefix + [alphabet[i.bit_count() % 2] for i in range(1024)])
        for alphabet in ("ab", "ba")
    )
    leaked_df = find_leaked_items(
        documents(spark, [(1, text)]), benchmark(spark, [("x", item)])
    )
    assert collect_tuples(leaked_df) == [("x", 1, 1023, 0, 1, 0)]


def test_multiple_benchmark_blocks_use_one_pass_and_one_suffix_array(
    spark, monkeypatch
):
    rng = Random(7)
    build_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        decontamination,
        "SuffixArray",
        lambda *args: build_count.add(1) or SuffixArray(*args),
    )
    items = [(f"{i:02}", " ".join(random_words(rng, 20))) for i in range(60)]
    docs = make_df(
        spark, "text string", [(f"{items[5][1]} {items[55][1]}",), (items[30][1],)]
    ).coalesce(1)
    marked_df = mark_benchmark_overlap(docs, benchmark(spark, items), block_bytes=1000)
    assert marked_df.select("matches.item_id").collect() == [(["05", "55"],), (["30"],)]
    assert build_count.value == 1 and marked_df.inputFiles() == []


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a"), (2, None)]), benchmark(spark, [])
        ).count()
        == 2
    )
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [("1", "a")])).count()
        == 0
    )
