"""Reports on the sample tables match the reference SQL and the underlying tokenizer library."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

from loantide.llm import reports
from loantide.llm.sql import read_report_sql
from loantide.llm.tables import read_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import test_alignment
from tests.llm.corpora import sample_folder
from tests.llm.test_packing import best_fit_decreasing, sequence_sizes
from tests.llm.test_tokens import reference_token_ids

REPORTS_WITH_REFERENCE_SQL = [
    "repeated_passages",
    "benchmark_contamination",
    "near_duplicate_documents",
    "repeated_bytes",
    "embedding_clusters",
]


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        collect_tuples(read_table(spark, folder, "documents"), "doc_id", "text")
    )


@pytest.mark.parametrize("name", REPORTS_WITH_REFERENCE_SQL)
def test_report_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    assert_same_rows(
        getattr(reports, name)(spark, folder), connection.sql(read_report_sql(name))
    )


def test_token_counts(spark, folder, texts):
    counts = map(len, reference_token_ids("word_bpe_49k.json", texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert collect_tuples(reports.document_token_counts(spark, folder)) == expected


def test_packed_sequences(spark, folder, texts):
    expected = []
    for doc_id, ids in zip(
        texts, reference_token_ids("byte_bpe_50k.json", texts.values())
    ):
        split_points = range(len(ids) % 1024 + 1, len(ids) + 1, 1024)
        pieces = enumerate(
            zip([0, *split_points], np.split(np.array([*ids, 2], "<u4"), split_points))
        )
        expected += [
            (doc_id, index, start, len(piece), zlib.crc32(piece))
            for index, (start, piece) in pieces
        ]
    packed = reports.packed_sequences(spark, folder)
    assert (
        collect_tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert len(sequence_sizes(packed)) <= best_fit_decreasing(
        [row[3] for row in expected], 1024
    )


def test_tokenizer_alignment(spark, folder, texts):
    aligned = sorted(test_alignment.reference_alignment(list(texts.items())))
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in aligned
    ]
    assert collect_tuples(reports.tokenizer_alignment(spark, folder)) == expected


def test_document_shards(spark, folder, texts):
    shards = reports.document_shards(spark, folder)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert collect_tuples(shards, "doc_id", "size", "text_crc32") == expected
    assert set(collect_tuples(shards, "shard", "grown_shard")) == {
        (shard, target) for shard in range(8) for target in (shard, 8)
    }


def test_conversations_without_quotes_preserve_order_and_text(spark, folder):
    conversations = reports.reply_ordered_conversations(spark, folder).selectExpr(
        "conv_id", "inline(messages)"
    )
    expected = collect_tuples(
        read_table(spark, folder, "conversations"), "conv_id", "turn", "role", "text"
    )
    assert (
        collect_tuples(conversations, "conv_id", "position", "role", "text") == expected
    )
