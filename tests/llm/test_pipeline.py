"""Check that each pipeline stage removes exactly the test records seeded for it."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from loantide.llm.lineage import materialize
from loantide.llm.tables import read_table
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    random_words,
    with_clashing_columns,
)
from tests.llm.test_tokens import reference_token_ids

TOXIC = range(200, 240)
COPIES = range(300, 306)
BORROWER = 400
PATCHWORK = 401
LEAKED = 500


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return their directory. "grumph" is a placeholder for abusive language."""
    rng = Random(16)
    input_dir = tmp_path_factory.mktemp("corpus")
    words_by_doc, benchmark_words = {
        doc_id: random_words(rng, 200) for doc_id in range(150)
    }, random_words(rng, 20)
    words_by_doc |= {
        doc_id: [*random_words(rng, 80), "grumph", "grumphing"] for doc_id in TOXIC
    }
    words_by_doc |= {
        doc_id: mutate_words(rng, words_by_doc[1], doc_id % 2) for doc_id in COPIES
    }
    words_by_doc |= {
        BORROWER: ["own", *words_by_doc[2][40:100], "words"],
        PATCHWORK: words_by_doc[3][:70] + words_by_doc[4][:70],
    }
    words_by_doc |= {
        LEAKED: random_words(rng, 50) + benchmark_words[:12],
        501: random_words(rng, 50) + benchmark_words[:9],
        502: random_words(rng, 60_000),
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    rows += [
        *enumerate((text for text in EDGE_CASE_TEXTS if text != "One"), 600),
        rows[0],
        (None, "no id"),
    ]

    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 240, 2)]
    for name, df in {
        "documents": with_clashing_columns(
            docs, "toxic", "kept", "n_words", "n_removed", "matches", "length", "row"
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, " ".join(benchmark_words))]
        ),
    }.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_each_stage_produces_expected_output(spark, planted):
    docs = read_table(spark, planted, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages,
        [TOXIC, [0, *COPIES], [BORROWER, PATCHWORK], [LEAKED]],
        strict=True,
    ):
        filtered_df = materialize(stage(spark, docs, planted))
        before, after = Counter(docs.collect()), Counter(filtered_df.collect())
        assert filtered_df.schema == docs.schema
        assert sorted(row.doc_id for row in (before - after).elements()) == list(
            dropped_ids
        )
        changed = [
            (row.doc_id, row.text, row.n_chars, row.n_words) for row in after - before
        ]
        assert changed == (
            [(BORROWER, "own words", 9, "theirs")] if name == "substring_dedup" else []
        )
        docs = filtered_df

    texts = dict(collect_tuples(docs, "doc_id", "text"))
    pieces = collect_tuples(pack(spark, docs, planted))
    token_ids = np.frombuffer(b"".join(piece[-1] for piece in pieces), "<u4").tolist()
    assert token_ids == [
        token
        for doc_tokens in reference_token_ids("byte_bpe_50k.json", texts.values())
        for token in (*doc_tokens, 2)
    ]
    assert collect_tuples(corpus_pipeline.run(spark, planted)) == pieces


def test_interrupted_run_resumes_and_prunes_old_checkpoints(
    spark, planted, tmp_path, monkeypatch
):
    stage_calls, pending_failures = [], ["d"]

    def make_stage(name):
        def run_stage(spark, docs, sf_dir):
            stage_calls.append(
                (name, sorted(path.name for path in tmp_path.glob("[a-e]")))
            )
            if name in pending_failures:
                raise InterruptedError(pending_failures.pop())
            return docs.filter("doc_id = 601").selectExpr(
                "doc_id", f"text || '{name}' AS text"
            )

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abcde")))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, planted, str(tmp_path))
    for _ in range(2):
        assert collect_tuples(corpus_pipeline.run(spark, planted, str(tmp_path))) == [
            (601, "abcde")
        ]
    assert stage_calls == [
        ("a", []),
        ("b", ["a"]),
        ("c", ["b"]),
        ("d", ["c"]),
        ("d", ["c"]),
        ("e", ["c", "d"]),
    ]

    for file in Path(planted, "labels.parquet").glob("part-*"):
        file.touch()
    corpus_pipeline.run(spark, planted, str(tmp_path))
    assert [name for name, _ in stage_calls[6:]] == list("abcde")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_empty_input(spark, planted, name, stage):
    assert (
        stage(
            spark,
            materialize(read_table(spark, planted, "documents").limit(0)),
            planted,
        ).collect()
        == []
    )
