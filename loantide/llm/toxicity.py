"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model (a link) over a document's cues and the probabilities from earlier links.
The last link predicts overall toxicity. Later links are trained on out-of-fold probabilities, so they rely on earlier
links only to the extent that those generalise to unseen documents.

Cues are the selected features: hashed words and character n-grams positively associated with a category, based on
counts that Spark aggregates over the sample. A link's fits run in parallel tasks, each reading the saved cue indices.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten,
    mix64,
    offsets_to_parent_indices,
)
from loantide.llm.columns import apply_text_udf, quoted, with_struct_fields
from loantide.llm.examples import sample_labelled_docs
from loantide.llm.lineage import Scratch
from loantide.llm.linear import SparseRows, cluster_rows, fit_logistic, logits, sigmoid
from loantide.llm.subwords import Subwords
from loantide.llm.words import ALPHANUMERIC, Words, iter_text_chunks
from loantide.sources.filesystem import arrow_uri

# A feature is selected as a cue only if the z-score of its count in some category exceeds this threshold.
_MIN_ASSOCIATION_SCORE = 3.0

# Long texts contain cues by chance, so length normalisation counts this many words as one extra cue.
_WORDS_PER_CUE = 2000

_SCORING_BYTES = 2**21


@dataclass(frozen=True)
class ToxicitySettings:
    # Maximum number of labelled documents used for training. All documents are scored.
    max_examples: int = 20_000
    gram_lengths: tuple[int, ...] = (4, 5, 6)
    hash_bits: int = 22
    # Number of clusters to split the toxic examples into when the labels have no categories.
    kinds: int = 3
    folds: int = 5
    penalty: float = 0.3
    # Training uses balanced class weights, so 0.5 weights the false negative and false positive rates equally.
    threshold: float = 0.5


@dataclass(frozen=True)
class ChainLink:
    """A logistic model with ``weights`` for the cues (multiplied by ``scales``), the intercept and earlier links."""

    scales: np.ndarray
    weights: np.ndarray

    def chances(
        self, cues: SparseRows, n_words: np.ndarray, earlier: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            logits(_normalise_cues(cues, n_words, self.scales), earlier, self.weights)
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one link per category and a final link for overall toxicity."""

    settings: ToxicitySettings
    cues: np.ndarray
    categories: tuple[str, ...]
    links: tuple[ChainLink, ...]


@dataclass(frozen=True)
class CueSample:
    """A materialised sample of at most ``max_examples`` rows: ``doc_id``, ``cues`` (as indices) and ``n_words``."""

    rows: DataFrame
    n_cues: int

    def run(self, jobs: Sequence[Callable[[SparseRows, np.ndarray], Any]]) -> list:
        """Run each job in a separate task on the cues and word counts of all rows, sorted by ``doc_id``."""
        n_cues = self.n_cues
        files = list(map(arrow_uri, self.rows.inputFiles()))

        def run_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = (
                pq.ParquetFile(path, filesystem=fs).read()
                for fs, path in map(FileSystem.from_uri, files)
            )
            rows = pa.concat_tables(tables).sort_by("doc_id")
            row_ids, cue_ids = flatten(rows["cues"].combine_chunks())
            cues = SparseRows(
                row_ids,
                cue_ids.to_numpy().astype(np.intp),
                np.ones(len(cue_ids)),
                (len(rows), n_cues),
            )
            for job_id in (
                job_id for batch in batches for job_id in batch["id"].to_pylist()
            ):
                result = jobs[job_id](cues, rows["n_words"].to_numpy())
                yield pa.record_batch(
                    {"job": [job_id], "result": [pickle.dumps(result)]}
                )

        job_ids = self.rows.sparkSession.range(len(jobs), numPartitions=len(jobs))
        results = job_ids.mapInArrow(run_partition, "job long, result binary").collect()
        return [pickle.loads(result) for _, result in sorted(results)]


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityChain:
    """Train a chain on the binary ``categories`` columns of ``labels``, in order, matched to ``docs`` on ``doc_id``.

    With a single label column, the toxic examples are clustered by their cues into the categories ``kind_1``,
    ``kind_2`` and so on, largest first. If there are no toxic examples, the chain flags nothing.
    """
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.save(
            sample_labelled_docs(docs, labels, categories, settings.max_examples)
        )
        cue_hashes = _select_cues(examples, len(categories), settings, scratch)

        def extract_features(texts: list[bytes]) -> pa.Array:
            cues, n_words = _extract_cues(texts, cue_hashes, settings)
            offsets = np.searchsorted(cues.rows, np.arange(len(texts) + 1))
            return to_struct_array(
                cues=to_list_array(cues.columns.astype(np.int32), offsets),
                n_words=n_words,
            )

        features = with_struct_fields(
            examples,
            apply_text_udf(
                extract_features, "cues array<int>, n_words long", _SCORING_BYTES
            ),
        )
        sample = CueSample(
            scratch.save(features.select("doc_id", "cues", "n_words")), len(cue_hashes)
        )
        label_table = examples.select("doc_id", "labels").toArrow().sort_by("doc_id")
        targets = (
            label_table["labels"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(categories))
            == 1
        )
        toxic = targets.any(axis=1)
        if len(categories) == 1:
            (targets,) = sample.run(
                [partial(_cluster_toxic_examples, toxic, settings.kinds)]
            )
            categories = [f"kind_{i + 1}" for i in range(settings.kinds)]
        folds = mix64(label_table["doc_id"].to_numpy()) % np.uint64(settings.folds)
        links, _ = fit_chain(
            sample, np.column_stack([targets, toxic]), folds, settings.penalty
        )
    return ToxicityChain(settings, cue_hashes, tuple(categories), links)


def fit_chain(
    sample: CueSample, targets: np.ndarray, folds: np.ndarray, penalty: float
) -> tuple[tuple[ChainLink, ...], np.ndarray]:
    """Fit one link per column of ``targets``. Also return the out-of-fold probabilities used to train later links."""
    links, earlier = [], np.ones((len(targets), 1))
    for labels in targets.T:
        # No link depends on the last one, so it needs no out-of-fold predictions.
        holdout_folds = np.unique(folds) if len(links) + 1 < targets.shape[1] else []
        train_masks = [np.ones_like(labels), *(folds != fold for fold in holdout_folds)]
        (scales, weights, _), *fold_fits = sample.run(
            [partial(_fit_link, earlier, labels, mask, penalty) for mask in train_masks]
        )
        links.append(ChainLink(scales, weights))
        earlier = np.column_stack([earlier, np.zeros(len(labels))])
        for fold, (*_, holdout_probs) in zip(holdout_folds, fold_fits):
            earlier[folds == fold, -1] = holdout_probs
    return tuple(links), earlier[:, 1:-1]


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add ``categories`` (probability per category), ``toxicity`` (overall probability) and ``toxic`` (above threshold).

    Existing columns with those names are replaced. Scoring uses only the text, without truncation. A text with no
    cues, such as a null or empty one, is never toxic. Rows are scored independently, so duplicates are kept and get
    the same score, and empty input gives empty output. Each text must fit in a single task's memory.
    """
    return with_struct_fields(docs, _predict_toxicity(chain))


def drop_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(~_predict_toxicity(chain)["toxic"])


def _predict_toxicity(chain: ToxicityChain) -> Column:
    def predict_batch(texts: list[bytes]) -> pa.Array:
        cues, n_words = _extract_cues(texts, chain.cues, chain.settings)
        probs = np.ones((len(texts), 1))
        for link in chain.links:
            probs = np.column_stack([probs, link.chances(cues, n_words, probs)])
        *category_probs, toxicity = np.ascontiguousarray(probs.T[1:])
        toxic = (toxicity > chain.settings.threshold) & (
            np.bincount(cues.rows, minlength=len(texts)) > 0
        )
        return to_struct_array(
            categories=to_struct_array(**dict(zip(chain.categories, category_probs))),
            toxicity=toxicity,
            toxic=toxic,
        )

    category_fields = ", ".join(f"{quoted(name)}: double" for name in chain.categories)
    return apply_text_udf(
        predict_batch,
        f"categories struct<{category_fields}>, toxicity double, toxic boolean",
        _SCORING_BYTES,
    )


def _select_cues(
    examples: DataFrame, n_categories: int, settings: ToxicitySettings, scratch: Scratch
) -> np.ndarray:
    """Return the sorted hashes of the features positively associated with a category, at most ``2**hash_bits``."""
    count_cols = [f"in_{i}" for i in range(n_categories)]
    counts = examples.mapInArrow(
        lambda batches: _count_features(batches, count_cols, settings),
        ", ".join(f"{name} int" for name in ("feature", "in_all", *count_cols)),
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("in_all", *count_cols))
    )
    counts = scratch.save(
        counts.filter(" OR ".join(f"{name} > 1" for name in count_cols))
    )
    priors = examples.agg(
        *(F.avg(F.col("labels")[i]) for i in range(n_categories))
    ).first()
    is_associated = F.lit(False)
    for name, prior in zip(count_cols, priors):
        if prior and prior < 1:
            z_score = (F.col(name) - F.col("in_all") * prior) / F.sqrt(
                F.col("in_all") * prior * (1 - prior)
            )
            is_associated |= z_score > _MIN_ASSOCIATION_SCORE
    return np.sort(
        counts.filter(is_associated).select("feature").toArrow()["feature"].to_numpy()
    )


def _count_features(
    batches: Iterable[pa.RecordBatch], count_cols: list[str], settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency within a partition, overall and per category."""
    counts = np.zeros((1 + len(count_cols), 2**settings.hash_bits), np.int32)
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            subwords = Subwords(
                Words(texts, ALPHANUMERIC), settings.gram_lengths, settings.hash_bits
            )
            features, _, offsets = subwords.bags()
            for doc_features, labels in zip(
                np.split(features, offsets[1:-1]), batch["labels"][rows].to_pylist()
            ):
                for i in np.flatnonzero([1, *labels]):
                    counts[i][doc_features] += 1
    seen = np.flatnonzero(counts[0]).astype(np.int32)
    yield from pa.table(
        [seen, *(row[seen] for row in counts)], ["feature", "in_all", *count_cols]
    ).to_batches(2**16)


def _extract_cues(
    texts: list[bytes], cue_hashes: np.ndarray, settings: ToxicitySettings
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse binary matrix of the cues in each text, along with the word counts."""
    words = Words(texts, ALPHANUMERIC)
    cue_mask = np.zeros(2**settings.hash_bits, bool)
    cue_mask[cue_hashes] = True
    hashes, _, offsets = Subwords(
        words, settings.gram_lengths, settings.hash_bits
    ).bags(cue_mask)
    shape = len(texts), len(cue_hashes)
    return (
        SparseRows(
            offsets_to_parent_indices(offsets),
            np.searchsorted(cue_hashes, hashes),
            np.ones(len(hashes)),
            shape,
        ),
        words.counts,
    )


def _compute_cue_scales(
    cues: SparseRows, labels: np.ndarray, training: np.ndarray
) -> np.ndarray:
    """Compute each cue's squared log-count ratio (Wang and Manning, 2012), scaled so that 1 is a strong signal."""
    positives = labels & training
    negatives = ~labels & training
    prior = (positives.sum() + 1) / (training.sum() + 2)
    ratios = (cues.weighted_sum(positives) / prior + 1) / (
        cues.weighted_sum(negatives) / (1 - prior) + 1
    )
    return (np.maximum(np.log(ratios), 0) / 5) ** 2


def _normalise_cues(
    cues: SparseRows, n_words: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Normalise scaled cues to an L2 norm below 1, so two in a short text weigh nearly as much as fifty in a long one."""
    norms = np.sqrt(1 + cues.times(scales**2) + n_words / _WORDS_PER_CUE)
    return cues.with_values(scales[cues.columns] / norms[cues.rows])


def _cluster_toxic_examples(
    toxic: np.ndarray, kinds: int, cues: SparseRows, n_words: np.ndarray
) -> np.ndarray:
    membership = cluster_rows(
        _normalise_cues(
            cues, n_words, _compute_cue_scales(cues, toxic, np.ones_like(toxic))
        ),
        toxic,
        kinds,
    )
    return membership[:, np.argsort(-membership.sum(axis=0), kind="stable")]


def _fit_link(
    earlier: np.ndarray,
    labels: np.ndarray,
    training: np.ndarray,
    penalty: float,
    cues: SparseRows,
    n_words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a link on the ``training`` rows and return its scales, weights and probabilities for the held-out rows."""
    scales = _compute_cue_scales(cues, labels, training)
    class_sizes = np.bincount(labels[training], minlength=2).clip(1)
    sample_weights = training * training.sum() / (2 * class_sizes[labels.astype(int)])
    weights = fit_logistic(
        _normalise_cues(cues, n_words, scales), earlier, labels, sample_weights, penalty
    )
    return (
        scales,
        weights,
        ChainLink(scales, weights).chances(cues, n_words, earlier)[~training],
    )
