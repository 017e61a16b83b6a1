"""Tests for the quality and toxicity classifiers, including evaluation on held-out documents."""

import math
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loantide.llm import quality, reports
from loantide.llm.examples import sample_labelled_docs
from loantide.llm.lineage import materialize
from loantide.llm.linear import SparseRows, fit_logistic, sigmoid
from loantide.llm.quality import QualitySettings, score_quality, train_quality_model
from loantide.llm.subwords import Subwords
from loantide.llm.tables import read_table
from loantide.llm.toxicity import (
    CueSample,
    ToxicitySettings,
    drop_toxic,
    fit_chain,
    score_toxicity,
    train_toxicity_chain,
)
from loantide.llm.words import VERBATIM, Words
from tests.helpers import make_df, collect_tuples
from tests.llm.brute_force import alphanumeric_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    sample_folder,
    with_clashing_columns,
)
from tests.test_retries import fail_first_attempt


def per_class_recall(scored_df, label_col, prediction_col):
    """Return the recall of each class, negative class first."""
    recall_expr = F.avg(
        (F.col(label_col) == F.col(prediction_col).cast("int")).cast("int")
    )
    return [
        recall
        for _, recall in sorted(scored_df.groupBy(label_col).agg(recall_expr).collect())
    ]


def to_sparse_rows(matrix):
    return SparseRows(
        *np.nonzero(matrix), matrix[np.nonzero(matrix)].astype(float), matrix.shape
    )


@cache
def word_features(word, settings):
    return Subwords(
        Words([word], VERBATIM), settings.gram_lengths, settings.hash_bits
    ).features.tolist()


@pytest.fixture(scope="module")
def marked_corpus(spark):
    """Return documents and labels using placeholder words for two abuse categories; tests may hold out the second half."""
    rng, rows, labels = Random(7), [], []
    for doc_id in range(600):
        flags = [int(rng.random() < 0.15) for _ in range(2)]
        stems = ["grumph"] * 2 * flags[0] + ["zarkle"] * 2 * flags[1]
        cues = [f"{stem}{rng.randrange(50)}" for stem in stems]
        rows.append(
            (doc_id, " ".join(random_words(rng, rng.randrange(10, 200)) + cues))
        )
        labels.append((doc_id, *flags, max(flags)))
    return documents(spark, rows), make_df(
        spark, "doc_id long, insult int, threat int, abusive int", labels
    )


def test_quality_on_held_out_documents(spark):
    data_dir = sample_folder("sf0.1")
    scored_df = (
        reports.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert min(per_class_recall(scored_df, "quality", "predicted")) > 0.97


def test_toxicity_on_held_out_documents(spark):
    docs, labels = (
        read_table(spark, sample_folder("sf0.1"), table)
        for table in ("documents", "labels")
    )
    chain = train_toxicity_chain(docs, labels.filter("doc_id % 3 != 1"))
    held_out_labels = labels.filter("doc_id % 3 = 1").selectExpr(
        "doc_id", "toxic AS truth"
    )
    clean_recall, toxic_recall = per_class_recall(
        score_toxicity(docs, chain).join(held_out_labels, "doc_id"), "truth", "toxic"
    )
    assert clean_recall > 0.99 and toxic_recall > 0.88


def test_classifier_chain_predicts_each_labelled_category(spark, marked_corpus):
    docs, labels = marked_corpus
    chain = train_toxicity_chain(
        docs, labels.filter("doc_id < 300"), ["insult", "threat"]
    )
    scored_df = score_toxicity(docs.filter("doc_id >= 300"), chain).join(
        labels, "doc_id"
    )
    for category in ("insult", "threat"):
        assert (
            min(
                per_class_recall(
                    scored_df.withColumn(
                        "verdict", F.col("categories")[category] > 0.5
                    ),
                    category,
                    "verdict",
                )
            )
            > 0.98
        )
    assert min(per_class_recall(scored_df, "abusive", "toxic")) > 0.98
    assert (chain.links[-1].weights[-2:] > 1).all()


def test_quality_scores_match_reference_with_task_retries(spark, marked_corpus):
    docs, labels = marked_corpus
    model = train_quality_model(
        docs, labels, "abusive", QualitySettings(least_steps=200, rounds=1)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "w1 grumph2 w1 w3 w4 w5 w1",
        " ".join(random_words(Random(11), 150_000, 300)),
    ]
    expected = []
    for words in ((text or "").encode().split() for text in texts):
        n_repeats = sum(
            word in words[max(i - quality._ECHO_REACH, 0) : i]
            for i, word in enumerate(words)
        )
        feature_counts = Counter(
            feature for word in words for feature in word_features(word, model.settings)
        )
        feature_counts.update(
            {-4: quality._MARKER_WEIGHT, -3: quality._MARKER_WEIGHT * n_repeats}
        )
        mean_embedding = (
            sum(
                count * model.parameters[row].astype(float)
                for row, count in feature_counts.items()
            )
            / feature_counts.total()
        )
        expected.append(
            1
            / (
                1
                + math.exp(
                    (model.parameters[-2] - model.parameters[-1]) @ mean_embedding
                )
            )
        )
    scored_df = score_quality(
        fail_first_attempt(documents(spark, enumerate(texts), 2)), model
    )
    assert [
        score for _, score in collect_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected, abs=1e-5)


def test_toxicity_features_and_probabilities_match_reference_with_task_retries(
    marked_corpus,
):
    (docs, labels), settings = marked_corpus, ToxicitySettings()
    rows = collect_tuples(docs.join(labels, "doc_id"), "doc_id", "text", "abusive")
    words = [alphanumeric_words(text) for _, text, _ in rows]
    toxic_rate = np.mean([row[2] for row in rows])
    features = [
        {feature for word in doc_words for feature in word_features(word, settings)}
        for doc_words in words
    ]
    doc_freq = Counter(feature for doc_features in features for feature in doc_features)
    toxic_doc_freq = Counter(
        feature
        for doc_features, row in zip(features, rows)
        if row[2]
        for feature in doc_features
    )
    thresholds = {
        feature: max(
            1, n * toxic_rate + 3 * math.sqrt(n * toxic_rate * (1 - toxic_rate))
        )
        for feature, n in doc_freq.items()
    }
    chain = train_toxicity_chain(fail_first_attempt(docs), labels, ["abusive"])
    assert chain.cues.tolist() == sorted(
        feature for feature, n in toxic_doc_freq.items() if n > thresholds[feature]
    )

    expected = []
    for doc_features, doc_words in zip(features, words):
        cue_indices = [
            i for i, cue in enumerate(chain.cues.tolist()) if cue in doc_features
        ]
        probs = [1.0]
        for link in chain.links:
            norm = math.sqrt(
                1 + sum(link.scales[cue_indices] ** 2) + len(doc_words) / 2000
            )
            logit = (
                link.scales[cue_indices] @ link.weights[cue_indices] / norm
                + link.weights[len(chain.cues) :] @ probs
            )
            probs.append(1 / (1 + math.exp(-logit)))
        expected.append(probs[-1])
    scored_rows = collect_tuples(
        score_toxicity(fail_first_attempt(docs), chain), "doc_id", "toxicity"
    )
    assert [prob for _, prob in scored_rows] == pytest.approx(expected)


def test_separates_latent_categories_without_category_labels(spark, marked_corpus):
    docs, labels = marked_corpus
    chain = train_toxicity_chain(docs, labels, ["abusive"], ToxicitySettings(kinds=2))
    scored_df = score_toxicity(docs, chain).join(
        labels.filter("insult != threat"), "doc_id"
    )
    pairs = collect_tuples(
        scored_df.selectExpr(
            "insult", "categories.kind_1 > categories.kind_2 AS first"
        ).distinct()
    )
    assert pairs in ([(0, False), (1, True)], [(0, True), (1, False)])


def test_classifier_chain_uses_out_of_fold_probabilities(spark):
    rng = np.random.default_rng(8)
    features = to_sparse_rows(rng.random((200, 2000)) < 0.01)
    random_labels = rng.random(200) < 0.5
    rows = [
        (row, features.columns[features.rows == row].tolist(), 0) for row in range(200)
    ]
    sample = CueSample(
        materialize(make_df(spark, "doc_id long, cues array<int>, n_words long", rows)),
        2000,
    )
    links, out_of_fold_probs = fit_chain(
        sample,
        np.column_stack([random_labels, random_labels]),
        np.arange(200) % 5,
        0.01,
    )
    assert (
        (links[0].chances(features, np.zeros(200), np.ones((200, 1))) > 0.5)
        == random_labels
    ).mean() > 0.95
    assert ((out_of_fold_probs[:, 0] > 0.5) == random_labels).mean() < 0.65


def test_fit_logistic_recovers_true_weights():
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(20_000, 4))
    true_weights = np.array([1.0, -2.0, 0.0, 0.5])
    labels = rng.random(20_000) < sigmoid(matrix @ true_weights)
    fitted_weights = fit_logistic(
        to_sparse_rows(matrix[:, :3]), matrix[:, 3:], labels, np.ones(20_000), 0.01
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_edge_case_scores_depend_only_on_full_text(spark, marked_corpus):
    docs, labels = marked_corpus
    long_text = " ".join(random_words(Random(10), 3000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, ""),
        (1, ""),
        (50, long_text),
        (51, f"{long_text} grumph1 zarkle2"),
    ]
    edge_case_df = with_clashing_columns(
        documents(spark, rows), "score", "toxic", "labels"
    )

    model = train_quality_model(
        docs, labels, "abusive", QualitySettings(least_steps=200, shard_bytes=2**17)
    )
    scored_rows = score_quality(edge_case_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert len({row.score for row in scored_rows if row.doc_id in (50, 51)}) == 2

    filtered_df = drop_toxic(
        edge_case_df, train_toxicity_chain(docs, labels, ["abusive"])
    )
    assert filtered_df.columns == edge_case_df.columns
    assert collect_tuples(filtered_df, "doc_id", "toxic") == collect_tuples(
        edge_case_df.filter("doc_id IS DISTINCT FROM 51"), "doc_id", "toxic"
    )


def test_empty_training_set_gives_neutral_scores_and_drops_no_rows(
    spark, marked_corpus
):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    labels = marked_corpus[1].limit(0)
    model = train_quality_model(docs, labels, "abusive")
    chain = train_toxicity_chain(docs, labels, ["abusive"])
    assert collect_tuples(score_quality(docs, model), "score", "predicted") == [
        (0.5, 1)
    ] * len(EDGE_CASE_TEXTS)
    assert drop_toxic(docs, chain).count() == len(EDGE_CASE_TEXTS)
    assert (
        score_quality(docs.limit(0), model).collect()
        == score_toxicity(docs.limit(0), chain).collect()
        == []
    )


def test_sampling_respects_limit_and_handles_conflicting_or_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = make_df(
        spark,
        "doc_id long, good int",
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
    )
    assert collect_tuples(sample_labelled_docs(docs, labels, ["good"], 10)) == [
        (1, "a", [1]),
        (2, None, [0]),
    ]
    assert sample_labelled_docs(docs, labels, ["good"], 1).count() == 1
