"""Seed-and-extend deduplication removes exactly the windows that occur in an earlier document."""

from collections import Counter
from random import Random

import pytest

from loantide.llm.substrings import remove_repeated_passages
from tests.helpers import physical_plan, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    random_words,
    with_clashing_columns,
)


def make_edge_case_corpus():
    """Build duplicates, shared passages and edge cases. Two-word vocabularies make anchors recur in many contexts."""
    rng = Random(3)
    texts = [random_words(rng, rng.randrange(5, 120), vocabulary=2) for _ in range(60)]
    passage = random_words(rng, 70)
    long_doc_words = random_words(rng, 120_000)
    for _ in range(150):
        excerpt = passage[rng.randrange(30) : rng.randrange(35, 71)]
        texts.append(
            random_words(rng, rng.randrange(90))
            + excerpt
            + random_words(rng, rng.randrange(4))
        )
    texts += [passage] * 30 + [
        passage * 3,
        long_doc_words,
        mutate_words(rng, long_doc_words, 3000),
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return (
        rows
        + rows[:20]
        + [
            (None, " ".join(passage)),
            *((doc_id % 5 - 5, text) for doc_id, text in rows[20:50]),
        ]
    )


@pytest.mark.parametrize(
    "min_words, anchor_words", [(13, None), (13, 2), (50, None), (4, 4)]
)
def test_kept_words_match_brute_force(spark, min_words, anchor_words):
    rows = make_edge_case_corpus()
    result = remove_repeated_passages(
        documents(spark, rows), min_words, anchor_words
    ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple((row.text or "").encode().split()))
        for row in result
    ]
    assert Counter(actual) == Counter(
        brute_force.remove_duplicate_spans(rows, min_words)
    )
    assert all(
        row.n_words - row.n_removed == len(kept_words)
        for row, (_, _, kept_words) in zip(result, actual)
    )


def test_repeats_are_maximal_and_other_bytes_are_preserved(spark):
    shared_text = " ".join(f"s{i}" for i in range(300))
    rows = [
        (1, f"a b {shared_text} c"),
        (2, f"  Head,\n\n{shared_text}\ntail\tend\n"),
        (3, f"{shared_text[:11]} x"),
        (4, None),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "n_words", "spans", "others", "pages"
    )
    result = remove_repeated_passages(docs, min_words=5)
    assert (
        result.columns
        == "doc_id text spans others pages odd.name n_words n_removed repeats".split()
    )
    assert collect_tuples(result, "doc_id", "text", "repeats", "spans") == [
        (*rows[0], [], "theirs"),
        (2, "  Head,\n\ntail\tend\n", [(1, 300, 1, 2)], "theirs"),
        (*rows[2], [], "theirs"),
        (4, None, [], "theirs"),
    ]


def test_texts_are_shuffled_once(spark, session_setting, tmp_path):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents(spark, [(1, "a b c d"), (2, "a b c d")]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result = remove_repeated_passages(docs, min_words=3)
    result.collect()
    final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
    # One scan feeds the shuffle. The other reads rows with null IDs, using predicate pushdown to skip files with none.
    assert (
        final_plan.count("FileScan parquet [doc_id,text]") == 2
        and final_plan.count("PushedFilters: [IsNull(doc_id)]") == 1
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_words=5, anchor_words=6)


def test_null_ids_do_not_cause_partition_skew(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = spark.range(400, numPartitions=4).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "'a b c' AS text"
    )
    result = remove_repeated_passages(docs, min_words=2).selectExpr(
        "doc_id", "n_removed", "spark_partition_id() AS task"
    )
    null_id_rows = [row for row in result.collect() if row.doc_id is None]
    assert [row.n_removed for row in null_id_rows] == [0] * 200 and len(
        {row.task for row in null_id_rows}
    ) == 4
