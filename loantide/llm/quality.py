"""A quality classifier based on averaged subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Each document is represented by the mean embedding of its hashed words and character n-grams, which a softmax layer
maps to probabilities of low and high quality. Stochastic gradient descent runs in parallel on shards of the training
examples, and the shards' models are averaged after every round.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.arrays import offsets_to_parent_indices, segment_sum
from loantide.llm.columns import apply_text_udf, with_struct_fields
from loantide.llm.examples import sample_labelled_docs
from loantide.llm.lineage import Scratch
from loantide.llm.subwords import Subwords
from loantide.llm.words import VERBATIM, Words, to_utf8_bytes, iter_text_chunks

_NUM_CLASSES = 2

# Mean pooling loses length and order, so two marker tokens also get embeddings: an end-of-text marker, and one for
# each word that repeats one of the few preceding words. Each is weighted like a typical word with its n-grams.
_NUM_MARKERS = 2
_MARKER_WEIGHT = 20
_ECHO_REACH = 3

# Output layer learning rate. Unlike the embedding gradient, its gradient isn't divided among thousands of features.
_OUTPUT_RATE = 0.05

# Models are averaged on the executors in this many slices, so the driver collects only the averaged model.
_MODEL_SLICES = 16

_SCORING_BYTES = 2**21


@dataclass(frozen=True)
class QualitySettings:
    # Maximum number of labelled documents used for training. All documents are scored.
    max_examples: int = 10_000
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    hash_bits: int = 18
    dimensions: int = 8
    learning_rate: float = 30.0
    rounds: int = 3
    # Minimum SGD steps per shard and round. A shard makes as many full passes over its examples as this requires.
    least_steps: int = 1500
    shard_bytes: int = 2**22
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. Rows of ``parameters`` are hashed-feature embeddings, marker embeddings and class weights."""

    settings: QualitySettings
    parameters: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a text classifier on the binary (0/1) column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    With no training examples, the model scores every text 0.5.
    """
    parameters = np.zeros(
        (2**settings.hash_bits + _NUM_MARKERS + _NUM_CLASSES, settings.dimensions),
        np.float32,
    )
    parameters[-_NUM_CLASSES:] = np.random.default_rng(settings.seed).normal(
        size=(_NUM_CLASSES, settings.dimensions)
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.save(
            sample_labelled_docs(docs, labels, [label], settings.max_examples)
        )
        total_bytes = examples.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
        ).first()[0]
        if total_bytes is not None:
            shards = examples.withColumn(
                "shard",
                F.pmod(F.hash("doc_id"), math.ceil(total_bytes / settings.shard_bytes)),
            )
            for round_idx in range(settings.rounds):
                parameters = _train_round(shards, parameters, round_idx, settings)
    return QualityModel(settings, parameters)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Existing columns with those names are replaced. Only the text is used, without truncation, and null is treated as
    empty. Rows are scored independently, so duplicates are kept and get the same score. Empty input yields empty
    output. Each text must fit in a single task's memory.
    """
    settings = model.settings
    # Mean pooling and the output layer are both linear, so each embedding's class logits can be precomputed.
    logits = docs.sparkSession.sparkContext.broadcast(
        model.parameters[:-_NUM_CLASSES] @ model.parameters[-_NUM_CLASSES:].T
    )

    def score_batch(texts: list[bytes]) -> pa.Array:
        subwords = Subwords(
            Words(texts, VERBATIM), settings.gram_lengths, settings.hash_bits
        )
        marker_weights = _marker_weights(subwords)
        logit_sums = np.column_stack(
            [
                subwords.totals(np.ascontiguousarray(class_logits))
                for class_logits in logits.value.T
            ]
        )
        logit_sums += marker_weights @ logits.value[-_NUM_MARKERS:]
        probs = _softmax(
            logit_sums / (subwords.sizes() + marker_weights.sum(axis=1))[:, None]
        )[:, 1]
        return pa.StructArray.from_arrays(
            [probs, (probs >= 0.5).astype(np.int32)], ["score", "predicted"]
        )

    return with_struct_fields(
        docs, apply_text_udf(score_batch, "score double, predicted int", _SCORING_BYTES)
    )


def _train_round(
    shards: DataFrame, parameters: np.ndarray, round_idx: int, settings: QualitySettings
) -> np.ndarray:
    broadcast_params = shards.sparkSession.sparkContext.broadcast(parameters)
    schema = "slice long, values binary"
    averaged = (
        shards.repartition(
            shards.sparkSession.sparkContext.defaultParallelism * 2, "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda examples: _run_shard_sgd(
                examples, broadcast_params.value.copy(), round_idx, settings
            ),
            schema,
        )
        .groupBy("slice")
        .applyInArrow(_average_parameters, schema)
        .collect()
    )
    broadcast_params.destroy()
    return np.frombuffer(
        b"".join(values for _, values in sorted(averaged)), np.float32
    ).reshape(parameters.shape)


def _run_shard_sgd(
    examples: pa.Table,
    parameters: np.ndarray,
    round_idx: int,
    settings: QualitySettings,
) -> pa.Table:
    """Run one round of SGD on a shard. The learning rate decays linearly to zero across all rounds."""
    examples = examples.sort_by("doc_id")
    bags = [
        bag
        for _, texts in iter_text_chunks(examples["text"])
        for bag in _build_feature_bags(texts, settings)
    ]
    labels = examples["labels"].combine_chunks().flatten().to_numpy()
    rng = np.random.default_rng(
        [settings.seed, round_idx, examples["shard"][0].as_py()]
    )
    order = np.concatenate(
        [
            rng.permutation(len(bags))
            for _ in range(math.ceil(settings.least_steps / len(bags)))
        ]
    )
    output_weights = parameters[-_NUM_CLASSES:]
    for step, example_idx in enumerate(order):
        lr_scale = 1 - (round_idx + step / len(order)) / settings.rounds
        features, weights = bags[example_idx]
        embeddings = parameters.take(features, axis=0)
        doc_embedding = weights @ embeddings
        error = _softmax(output_weights @ doc_embedding)
        error[labels[example_idx]] -= 1
        parameters[features] = embeddings - np.outer(
            weights, lr_scale * settings.learning_rate * (error @ output_weights)
        )
        output_weights -= lr_scale * _OUTPUT_RATE * np.outer(error, doc_embedding)
    parts = [part.tobytes() for part in np.array_split(parameters, _MODEL_SLICES)]
    return pa.table({"slice": np.arange(len(parts)), "values": parts})


def _average_parameters(parts: pa.Table) -> pa.Table:
    # Sort before summing so that floating-point rounding doesn't depend on shard completion order.
    total = sum(
        np.frombuffer(part, np.float32)
        for part in sorted(to_utf8_bytes(parts["values"]))
    )
    return pa.table(
        {"slice": parts["slice"][:1], "values": [(total / parts.num_rows).tobytes()]}
    )


def _build_feature_bags(
    texts: list[bytes], settings: QualitySettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature ids and their normalised weights."""
    subwords = Subwords(
        Words(texts, VERBATIM), settings.gram_lengths, settings.hash_bits
    )
    features, counts, offsets = subwords.bags()
    marker_ids = np.arange(_NUM_MARKERS, dtype=np.int32) + 2**settings.hash_bits
    bags = []
    for (start, stop), marker_weights in zip(
        itertools.pairwise(offsets), _marker_weights(subwords)
    ):
        weights = np.append(counts[start:stop], marker_weights).astype(np.float32)
        bags.append(
            (np.append(features[start:stop], marker_ids), weights / weights.sum())
        )
    return bags


def _marker_weights(subwords: Subwords) -> np.ndarray:
    word_keys = offsets_to_parent_indices(subwords.words.offsets) << 32 | subwords.kinds
    is_repeat = np.zeros(len(word_keys), bool)
    for distance in range(1, _ECHO_REACH + 1):
        is_repeat[distance:] |= word_keys[distance:] == word_keys[:-distance]
    repeat_counts = segment_sum(is_repeat, subwords.words.offsets)
    return _MARKER_WEIGHT * np.column_stack(
        [np.ones_like(repeat_counts), repeat_counts]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
