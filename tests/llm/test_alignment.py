"""Check alignments against full-text encodings from the native tokenizer libraries. All texts are synthetic."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from loantide.llm.alignment import AlignmentSettings, TokenAlignment
from loantide.llm.fragments import (
    FRAGMENT_TYPE,
    compose,
    empty_fragment,
    parse_token_groups,
)
from loantide.llm.tokenizer import Tokenizer, tokenizer_file
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.llm.test_tokens import make_edge_case_texts
from tests.test_retries import fail_first_attempt

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pair(spark):
    return [
        Tokenizer(spark, tokenizer_file(name), special_strings=False) for name in FILES
    ]


def map_bytes_to_tokens(texts):
    """For each text and tokenizer, map every byte to the ID and end offset of the token containing it."""
    tokenizer_a = tokenizers.Tokenizer.from_file(str(tokenizer_file(FILES[0])))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(FILES[1]))
    )
    for text in texts:
        if not text or "▁" in text:
            yield [], []
            continue
        a_ids, b_ids = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        a_sizes = [len(tokenizer_a.id_to_token(token_id)) for token_id in a_ids]
        b_sizes = [
            tokenizer_b.is_byte(token_id)
            or len(tokenizer_b.id_to_piece(token_id).replace("▁", " ").encode())
            for token_id in b_ids
        ]
        yield [
            [
                (token_id, end)
                for token_id, size, end in zip(ids, sizes, accumulate(sizes))
                for _ in range(size)
            ]
            for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes))
        ]


def reference_alignment(rows):
    """Return a Counter of the expected ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` rows."""
    links = [
        list(dict.fromkeys(zip(*sides, strict=True)))
        for sides in map_bytes_to_tokens(text for _, text in rows)
    ]
    pair_counts = Counter((a[0], b[0]) for doc_links in links for a, b in doc_links)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    results = Counter()
    for (doc_id, _), doc_links in zip(rows, links):
        boundaries = [i + 1 for i, (a, b) in enumerate(doc_links) if a[1] == b[1]]
        groups = [
            [dict.fromkeys(side) for side in zip(*doc_links[start:stop])]
            for start, stop in zip([0, *boundaries], boundaries)
        ]
        serialized = ";".join(
            "|".join(",".join(str(token_id) for token_id, _ in side) for side in group)
            for group in groups
        )
        sizes = (
            len({a for a, _ in doc_links}),
            len({b for _, b in doc_links}),
            len(groups),
            len(doc_links),
        )
        n_best = sum(pair_counts[a[0], b[0]] == max_counts[b[0]] for a, b in doc_links)
        results[
            doc_id,
            *sizes,
            n_best,
            sum(pair_counts[a[0], b[0]] for a, b in doc_links),
            serialized,
        ] += 1
    return results


def run_alignment(docs, tokenizer_pair, settings=AlignmentSettings()):
    alignment = TokenAlignment(docs, *tokenizer_pair, settings)
    result_df = (
        alignment.groups()
        .join(alignment.link_scores(), "row_key", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    return Counter(
        collect_tuples(
            result_df,
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups",
        )
    )


@pytest.mark.parametrize(
    "settings",
    [AlignmentSettings(), AlignmentSettings(13, 3, 50), AlignmentSettings(5, 4, 0)],
)
def test_alignment_matches_reference_across_chunk_and_tree_settings(
    spark, pair, settings
):
    rng = Random(1)
    texts = [
        *make_edge_case_texts(1500),
        *(" ".join(random_words(rng, rng.randrange(40))) for _ in range(30)),
    ]
    texts += [
        "Unbelievably, tokenizers disagree.\n\n  1  2 日本語🙂 " * 4,
        "a b c d e f g h ▁ i j k l",
        "▁",
    ]
    rows = list(enumerate(texts))
    assert run_alignment(documents(spark, rows), pair, settings) == reference_alignment(
        rows
    )


def test_handles_edge_case_rows(spark, pair):
    long_text = " ".join(random_words(Random(2), 60_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text} ▁", "日本語" * 20_000]),
        (None, "no id"),
        (3, "one"),
        (3, "two"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "row_key", "size", "chunk", "groups"
    )
    assert run_alignment(docs, pair) == reference_alignment(rows)
    assert run_alignment(documents(spark, []), pair) == {}


def test_parsed_token_groups_and_pair_counts(spark, pair):
    alignment = TokenAlignment(documents(spark, [(1, "the 12 the"), (2, "")]), *pair)
    (the_a, twelve), (the_b, *digits) = (
        tokenizer.encode_stretches([b" the 12"])[0].tolist() for tokenizer in pair
    )
    the_group = [the_a], [the_b]
    assert collect_tuples(
        alignment.groups().select(
            "doc_id", parse_token_groups(F.col("groups")).alias("ids")
        )
    ) == [
        (1, [the_group, ([twelve], digits), the_group]),
        (2, []),
    ]
    expected = [
        (the_a, the_b, 2, True),
        *((twelve, digit, 1, True) for digit in digits),
    ]
    assert collect_tuples(alignment.pair_counts) == sorted(expected)


def test_fragments_form_a_monoid(spark):
    def make_fragments(n):
        closed = (f"{n}0|", f"{n}1;", f"{n}2|{n}3;", f"{n}4,", f"{n}5,", 3, 3, 2, 4)
        return closed, ("", "", "", f"{n}6,", f"{n}7,", 1, 1, 0, 2)

    triples = [
        (x, y, z)
        for x in make_fragments(1)
        for y in make_fragments(2)
        for z in make_fragments(3)
    ]
    df = spark.createDataFrame(
        triples, ", ".join(f"{name} {FRAGMENT_TYPE}" for name in "xyz")
    )
    x, y, z = map(F.col, "xyz")
    df = df.withColumns(
        {"xy": compose(x, y), "yz": compose(y, z), "none": empty_fragment()}
    )
    identity_holds = (compose(F.col("none"), x) == x) & (compose(x, F.col("none")) == x)
    assert (
        df.filter(
            identity_holds & (compose(F.col("xy"), z) == compose(x, F.col("yz")))
        ).count()
        == 8
    )


def test_rejects_tokenizer_that_drops_bytes(spark, pair):
    with pytest.raises(ValueError, match="keep every byte"):
        TokenAlignment(
            documents(spark, []),
            pair[0],
            Tokenizer(spark, tokenizer_file("word_bpe_49k.json")),
        )


def test_task_retries_do_not_change_results(spark, pair):
    rows = [
        (doc_id, " ".join(random_words(Random(doc_id), 3 * doc_id)))
        for doc_id in range(20)
    ]
    assert run_alignment(
        fail_first_attempt(documents(spark, rows, 2)), pair, AlignmentSettings(100)
    ) == reference_alignment(rows)
