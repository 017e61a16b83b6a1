"""Token IDs and counts match the underlying tokenizer library, and cached texts are not re-encoded."""

from random import Random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from loantide.llm.token_counts import count_tokens
from loantide.llm.tokenizer import Tokenizer, tokenizer_file
from tests.helpers import list_parquet_files, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]

FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85  ᠎  　﻿​́.,!'7sSéΣİ日🙂\x00",
    *(
        " ",
        " ",
        "\n",
        "the",
        "Word",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</s>",
        "\u2581",
    ),
]


def make_edge_case_texts(count):
    """Generate texts from whitespace, marks and special tokens to exercise every kind of word boundary."""
    rng = Random(11)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def reference_token_ids(name, texts):
    path, texts = str(tokenizer_file(name)), [text or "" for text in texts]
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_whole_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr("loantide.llm.tokenizer._REMEMBERED_WORDS", 5000)
    tokenizer = Tokenizer(spark, tokenizer_file(name))
    for texts in (
        make_edge_case_texts(20_000),
        [""],
        [" "],
        make_edge_case_texts(30_000),
    ):
        ids, offsets = tokenizer.encode([text.encode() for text in texts])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_library(spark, name, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_edge_case_texts(3000),
        " ".join(random_words(Random(12), 100_000)),
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    docs = with_clashing_columns(
        documents(spark, rows), "n_tokens", "content_digest", "salt"
    )
    counts = count_tokens(docs, Tokenizer(spark, tokenizer_file(name)), str(tmp_path))
    expected_ids = reference_token_ids(name, [text for _, text in rows])
    assert collect_tuples(counts) == [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    word_tokenizer, piece_tokenizer = (
        Tokenizer(spark, tokenizer_file(name)) for name in TOKENIZER_FILES[1:]
    )

    def get_counts_and_cache_size(tokenizer, *texts):
        counts = collect_tuples(
            count_tokens(documents(spark, enumerate(texts)), tokenizer, str(tmp_path))
        )
        return [n_tokens for *_, n_tokens in counts], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert get_counts_and_cache_size(
        word_tokenizer, "a cat", " a\n\tcat ", "a cat", "dog"
    ) == ([2, 2, 2, 1], 2)
    cache_files = list_parquet_files(tmp_path)
    assert get_counts_and_cache_size(word_tokenizer, "dog", "a cat") == ([1, 2], 2)
    assert list_parquet_files(tmp_path) == cache_files
    assert get_counts_and_cache_size(word_tokenizer, "dog", "a new text") == ([1, 3], 3)
    assert get_counts_and_cache_size(piece_tokenizer, "dog")[1] == 4
    assert list_parquet_files(tmp_path) > cache_files


def test_uses_cached_counts_despite_duplicate_entries(spark, tmp_path):
    tokenizer = Tokenizer(spark, tokenizer_file(TOKENIZER_FILES[0]))
    docs = documents(spark, [(1, "a cat")])
    count_tokens(docs, tokenizer, str(tmp_path / "true"))
    fake_cache_df = spark.read.parquet(str(tmp_path / "true")).replace(
        2, 99, "n_tokens"
    )
    fake_cache_df.union(fake_cache_df).write.partitionBy("tokenizer_digest").parquet(
        str(tmp_path / "forged")
    )
    assert collect_tuples(count_tokens(docs, tokenizer, str(tmp_path / "forged"))) == [
        (1, 5, 99)
    ]


def test_empty_input(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []),
            Tokenizer(spark, tokenizer_file(TOKENIZER_FILES[0])),
            str(tmp_path),
        ).collect()
        == []
    )
