"""Retrying tasks that fail midway does not change results or duplicate token cache entries."""

from random import Random

import pytest

from loantide.llm.decontamination import drop_contaminated
from loantide.llm.embeddings import group_similar_embeddings
from loantide.llm.minhash import group_near_duplicates
from loantide.llm.packing import split_into_pieces, pack_pieces
from loantide.llm.quotations import thread_messages
from loantide.llm.substrings import remove_repeated_passages
from loantide.llm.token_counts import count_tokens
from loantide.llm.tokenizer import Tokenizer, tokenizer_file
from tests.helpers import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import documents, mutate_words, random_words
from tests.llm.test_packing import sequence_sizes
from tests.test_retries import fail_first_attempt


@pytest.fixture(scope="module")
def rows():
    rng = Random(17)
    originals = [random_words(rng, 120) for _ in range(10)]
    return [
        (doc_id, " ".join(mutate_words(rng, rng.choice(originals), doc_id % 2)))
        for doc_id in range(40)
    ]


def test_deduplication_is_retry_safe(spark, rows):
    docs = fail_first_attempt(documents(spark, rows, partitions=2))
    assert collect_tuples(group_near_duplicates(docs)) == brute_force.near_duplicates(
        rows, 5
    )
    expected = [
        (doc_id, n_words - len(kept_words))
        for doc_id, n_words, kept_words in brute_force.remove_duplicate_spans(rows, 50)
    ]
    assert (
        collect_tuples(remove_repeated_passages(docs), "doc_id", "n_removed")
        == expected
    )


def test_embedding_grouping_decontamination_and_message_threading_are_retry_safe(spark):
    def make_flaky_df(schema, *rows):
        return fail_first_attempt(make_df(spark, schema, rows).coalesce(1))

    vectors = make_flaky_df(
        "vec_id long, embedding array<double>",
        (1, [1.0, 0.0]),
        (2, [1.0, 0.01]),
        (3, [0.0, 1.0]),
    )
    assert collect_tuples(group_similar_embeddings(vectors)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    docs = make_flaky_df("doc_id long, text string", (1, "a b"), (2, "b"))
    items = make_flaky_df("item_id long, text string", (1, "a"))
    assert collect_tuples(drop_contaminated(docs, items)) == [(2, "b")]
    # Synthetic chat turns.
    messages = make_flaky_df(
        "conv_id long, turn long, role string, text string",
        (1, 0, "a", "Hi."),
        (1, 1, "b", "> Hi.\nHo."),
    )
    assert collect_tuples(thread_messages(messages), "turn", "text", "quotes") == [
        (0, "Hi.", []),
        (1, "Ho.", [(1, 0)]),
    ]


def test_token_counting_and_packing_are_retry_safe(spark, rows, tmp_path):
    docs = fail_first_attempt(documents(spark, rows, partitions=2))
    tokenizer = Tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    counts = collect_tuples(count_tokens(docs, tokenizer, str(tmp_path)), "n_tokens")
    assert spark.read.parquet(str(tmp_path)).count() == len({text for _, text in rows})
    packed = pack_pieces(split_into_pieces(docs, tokenizer, 1024, end_id=2), 1024)
    assert sum(sequence_sizes(packed)) == sum(count + 1 for (count,) in counts)
