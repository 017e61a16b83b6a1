"""Near-duplicate detection with MinHash LSH. Candidates from banded signatures are verified on full shingle sets.

A bucket of similar documents may be as large as the corpus, so its pairs are never materialized:

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Compare each remaining document with one hub, the most central member of its buckets. This connects most of a
   near-duplicate cluster with one comparison per document.
3. Compare all pairs, in tiles, in buckets that still span multiple components. Only pairs within the hub's
   component are skipped, so no edge that would change a component is lost.
4. Documents that only share a long passage create oversized buckets without being near-duplicates. In those buckets,
   an exact prefix filter (Xiao et al., 2008) finds documents with many rare shingles, which are compared with each
   other only if they share one.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    segment_sum,
)
from loantide.llm.columns import select_id_and_text
from loantide.llm.components import connected_components, with_root
from loantide.llm.groups import TILE_KEYS, deal_into_tiles, with_group_aggregates
from loantide.llm.lineage import Scratch, materialize
from loantide.llm.words import (
    CASELESS,
    Words,
    to_utf8_bytes,
    hash_ngrams,
    iter_text_chunks,
)
from loantide.session import run_concurrently

# Probability that the signature check rejects a pair exactly at the similarity threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-6

# A document with this many shingles counts as two short documents when sizing tiles.
_SHINGLES_PER_PLACE = 2000

# A shingle is rare if it occurs in at most this many documents across the oversized buckets.
_MAX_RARE_DOC_FREQ = 16

_BUCKET_TILE_KEYS = ["bucket", *TILE_KEYS]


@dataclass(frozen=True)
class MinHashSettings:
    """LSH parameters. A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``.

    With the defaults, that false negative rate is 5 in a million at 80% similarity and 6 in a billion at 85%.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    # A task compares two blocks of about this many documents at a time. It has no effect on the result.
    block_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold_percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be from 1 to 100, and shingles and bands must not be empty"
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values required for an exact set comparison."""
        n = self.bands * self.band_rows
        p = self.threshold_percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            cdf <= _SIGNATURE_FALSE_NEGATIVE_RATE
            for cdf in itertools.accumulate(binomial_pmf)
        )


def group_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles, or its whole
    word sequence if that is shorter than a shingle. Two documents share an edge if the Jaccard similarity of their sets
    meets the threshold. ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null or blank text has no shingles or edges. A row with a null id has no edges or component and is kept. Rows
    with the same id share their edges. Other columns are ignored, and empty input produces empty output. Each text
    must fit in a single task.
    """
    docs = select_id_and_text(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.save(
            docs.mapInArrow(
                lambda batches: _compute_signatures(batches, settings),
                "doc_id long, n_shingles long, set_digest binary, signature binary, buckets array<long>",
            )
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_sets = scratch.save(
            valid_sketches.groupBy("set_digest").agg(
                F.min("doc_id").alias("doc_id"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "signature", "buckets")
                ),
            )
        )
        duplicates = with_group_aggregates(
            valid_sketches.select("doc_id", "set_digest"),
            ["set_digest"],
            "doc_id",
            {"original": F.min("doc_id"), "copies": F.count("*")},
            lambda sets: sets.filter("copies > 1"),
        )
        edges = _link_similar_sets(docs, unique_sets, settings, scratch).union(
            duplicates.select("doc_id", "original")
        )
        groups = with_root(
            sketches, connected_components(edges, scratch), "doc_id", "component_id"
        )
        return materialize(
            groups.selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one whose JSON sorts first.
    """
    groups = group_near_duplicates(docs, settings)
    dropped = groups.filter("NOT kept")
    deduped = docs.filter("doc_id IS NOT NULL").join(
        dropped, docs["doc_id"] == dropped["doc_id"], "left_anti"
    )
    deduped = deduped.union(docs.filter("doc_id IS NULL"))
    # Checking for duplicate ids is much cheaper than grouping by text.
    if groups.filter("kept").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduped
    first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*")))
    return deduped.groupBy("doc_id", "text").agg(first_row.alias("row")).select("row.*")


def _link_similar_sets(
    docs: DataFrame, unique_sets: DataFrame, settings: MinHashSettings, scratch: Scratch
) -> DataFrame:
    """Return enough verified edges between distinct sets to preserve the full graph's connected components."""
    members = scratch.save(
        with_group_aggregates(
            unique_sets.select("doc_id", F.explode("buckets").alias("bucket")),
            ["bucket"],
            "doc_id",
            {"size": F.count("*")},
            lambda buckets: buckets.filter("size > 1"),
        )
    )
    # Only documents that share a bucket are candidates. Centrality is the total size of a document's shared buckets.
    shared = members.groupBy("doc_id").agg(
        F.collect_set("bucket").alias("shared"), F.sum("size").alias("centrality")
    )
    candidates, texts = run_concurrently(
        docs.sparkSession,
        lambda: scratch.save(unique_sets.drop("set_digest").join(shared, "doc_id")),
        lambda: scratch.save(
            docs.join(
                members.select("doc_id").distinct(), "doc_id", "left_semi"
            ).distinct()
        ),
    )

    def find_edges(bucket_members: DataFrame, settled: Column) -> DataFrame:
        weight = (1 + F.col("n_shingles") / _SHINGLES_PER_PLACE) / settings.block_size
        tiles = deal_into_tiles(bucket_members, ["bucket"], "doc_id", weight, settled)
        return _verify_candidates(
            tiles.select(*_BUCKET_TILE_KEYS, "block", "doc_id", "component"),
            candidates,
            texts,
            settings,
        )

    def find_mixed_buckets(components: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components, each tagged with its bucket hub's component."""
        df = components.select(
            "doc_id",
            "component",
            "n_shingles",
            "centrality",
            F.explode("shared").alias("bucket"),
        )
        rank = F.struct(F.negative("centrality"), "doc_id")
        aggregates = {
            "hub": F.min_by("component", rank),
            "mixed": F.min("component") < F.max("component"),
        }
        return with_group_aggregates(
            df,
            ["bucket"],
            "doc_id",
            aggregates,
            lambda buckets: buckets.filter("mixed"),
        )

    hub_groups = scratch.save(
        _regroup_by_hub(
            find_mixed_buckets(candidates.withColumn("component", F.col("doc_id")))
        )
    )
    roots = connected_components(
        find_edges(hub_groups, F.col("doc_id") != F.col("bucket")), scratch
    )
    mixed_buckets = scratch.save(
        find_mixed_buckets(with_root(candidates, roots, "doc_id", "component"))
    )
    return roots.union(
        find_edges(
            _prune_buckets(mixed_buckets, texts, settings, scratch), F.col("settled")
        )
    )


def _prune_buckets(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings, scratch: Scratch
) -> DataFrame:
    """Flag members that need no comparison with each other in a bucket as ``settled``, and add rare-shingle buckets.

    Settled members are those in the hub's component or, in an oversized bucket where they are more numerous, the
    documents with a rare prefix. The added buckets cover the rare-prefix pairs that still need comparing.
    """
    members = members.selectExpr(
        "bucket", "doc_id", "component", "n_shingles", "component = hub AS settled"
    )
    aggregates = {"crowded": F.count_if(~F.col("settled")) > settings.block_size}
    oversized = with_group_aggregates(
        members, ["bucket"], "doc_id", aggregates, lambda df: df.filter("crowded")
    )
    oversized = scratch.save(
        oversized.groupBy("doc_id", "component").agg(
            F.max("n_shingles").alias("n_shingles")
        )
    )
    if oversized.isEmpty():
        return members
    rare_prefix_ids, rare_buckets = _find_rare_prefixes(
        texts.join(oversized, "doc_id", "left_semi"), settings, scratch
    )
    flagged = members.join(
        rare_prefix_ids.withColumn("distinctive", F.lit(True)), "doc_id", "left"
    ).fillna(False)
    use_prefix_filter = F.count_if("distinctive") > F.count_if("settled")
    flagged = with_group_aggregates(
        flagged, ["bucket"], "doc_id", {"by_prefix": use_prefix_filter}
    )
    flagged = flagged.withColumn(
        "settled", F.expr("if(by_prefix, distinctive, settled)")
    ).select(members.columns)
    return scratch.save(
        flagged.unionByName(
            rare_buckets.join(oversized, "doc_id").withColumn("settled", F.lit(False))
        )
    )


def _find_rare_prefixes(
    texts: DataFrame, settings: MinHashSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the ids whose prefix has only rare shingles, and a ``bucket`` of documents per shared prefix shingle.

    For threshold ``t``, a set's prefix is just over the fraction ``(1 - t) / (1 + t)`` of its shingles, rarest first.
    If neither of two sets contains any shingle from the other's prefix, they cannot meet the threshold.
    """
    set_keys = ["doc_id", "set_hash", "n_shingles"]
    threshold_percent = settings.threshold_percent
    schema = "doc_id long, set_hash long, n_shingles long, shingle long, weight long"
    shingles = scratch.save(
        texts.mapInArrow(lambda batches: _explode_shingles(batches, settings), schema)
    )
    aggregates = {
        "holders": F.sum("weight"),
        "bucket": F.xxhash64(F.sum(F.xxhash64("doc_id").cast("decimal(38, 0)"))),
    }
    rare = with_group_aggregates(
        shingles,
        ["shingle"],
        "doc_id",
        aggregates,
        lambda df: df.filter(F.col("holders") <= _MAX_RARE_DOC_FREQ),
    )
    rank = F.dense_rank().over(
        Window.partitionBy(set_keys).orderBy("holders", "shingle")
    )
    prefix_size = F.expr(
        f"n_shingles * {100 - threshold_percent} div {100 + threshold_percent} + 1"
    )
    rare = scratch.save(rare.withColumn("beyond", rank - prefix_size))
    incomplete_prefixes = (
        shingles.select(set_keys)
        .distinct()
        .join(rare.filter("beyond = 0"), set_keys, "left_anti")
    )
    rare_prefix_ids = (
        rare.filter("beyond = 0")
        .select("doc_id")
        .subtract(incomplete_prefixes.select("doc_id"))
    )
    shared = rare.filter("holders > 1")
    rare_buckets = shared.join(
        shared.filter("beyond <= 0").select("bucket"), "bucket", "left_semi"
    )
    return rare_prefix_ids, rare_buckets.select("bucket", "doc_id").distinct()


def _regroup_by_hub(members: DataFrame) -> DataFrame:
    """Assign each document to the hub it shares the most buckets with, using the hub's id as the new bucket.

    A hub's documents all get the same component label, so they are compared with the hub but not with each other.
    """
    by_doc = members.filter("doc_id != hub").groupBy("doc_id", "n_shingles")
    assignments = by_doc.agg(F.mode("hub", deterministic=True).alias("bucket"))
    endpoints_expr = "stack(2, doc_id, n_shingles, 1L, bucket, 0L, 0L) AS (doc_id, n_shingles, component)"
    return assignments.selectExpr("bucket", endpoints_expr).distinct()


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Filter each tile by signature, then join the remaining documents to their text and verify Jaccard similarity."""
    min_matches = settings.least_agreement()
    # Force sort-merge joins: near-duplicates compress so well that file size could wrongly trigger a broadcast.
    return (
        tiles.join(
            candidates.select("doc_id", "signature", "buckets").hint("merge"), "doc_id"
        )
        .groupBy(*_BUCKET_TILE_KEYS)
        .applyInArrow(
            lambda tile: _check_signatures(tile, min_matches),
            "bucket long, left_block int, right_block int, doc_id long, component long",
        )
        .join(texts.hint("merge"), "doc_id")
        .groupBy(*_BUCKET_TILE_KEYS)
        .applyInArrow(
            lambda tile: _verify_jaccard(tile, settings), "node long, root long"
        )
    )


def _build_shingle_sets(
    texts: list[bytes], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = Words(texts, CASELESS)
    # Pad short texts so that each produces a single shingle that no longer text contains.
    padding = np.where(words.counts > 0, np.maximum(ngram_size - words.counts, 0), 0)
    hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padding), GOLDEN_RATIO_64
    )
    ngrams = hash_ngrams(hashes, ngram_size)
    bounds = sizes_to_offsets(words.counts + padding).tolist()
    sets = [
        np.sort(ngrams[start : max(start, stop - ngram_size + 1)])
        for start, stop in itertools.pairwise(bounds)
    ]
    shingles = np.concatenate(sets)
    doc_idx = np.repeat(np.arange(len(sets)), [len(doc_set) for doc_set in sets])
    distinct = run_starts(shingles, doc_idx)
    return shingles[distinct], np.searchsorted(
        doc_idx[distinct], np.arange(len(sets) + 1)
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Emit a row per document and shingle, pre-aggregating each shingle frequent in a chunk into one weighted row.

    The first shingle of every set is always emitted.
    """
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            shingles, offsets = _build_shingle_sets(texts, settings.shingle_words)
            shingles = shingles.view(np.int64)
            doc_idx = offsets_to_parent_indices(offsets)
            _, first_idx, inverse, counts = np.unique(
                shingles, return_index=True, return_inverse=True, return_counts=True
            )
            weights = np.where(counts > _MAX_RARE_DOC_FREQ, counts, 1)[inverse]
            emit_mask = weights == 1
            emit_mask[first_idx] = emit_mask[run_starts(doc_idx)] = True
            set_cols = {
                "set_hash": segment_sum(shingles, offsets)[doc_idx],
                "n_shingles": np.diff(offsets)[doc_idx],
            }
            cols = {
                "doc_id": batch["doc_id"][rows].take(doc_idx),
                **set_cols,
                "shingle": shingles,
                "weight": weights,
            }
            yield pa.record_batch(cols).filter(emit_mask)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures using the strongly universal hash family ``(a * x + b) mod 2**64 div 2**32``."""
    num_hashes = settings.bands * settings.band_rows
    factors, addends, band_salts = np.random.default_rng(settings.seed).integers(
        0, 2**64, (3, num_hashes), np.uint64
    )
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            shingles, offsets = _build_shingle_sets(texts, settings.shingle_words)
            # A sentinel key keeps the offsets of trailing empty sets in bounds; their minima are never used.
            keys = np.append(shingles >> np.uint64(32), np.uint64(0))
            hashed, minhashes = np.empty_like(keys), np.empty(
                (num_hashes, len(offsets)), np.uint64
            )
            for factor, addend, minhash_row in zip(factors, addends, minhashes):
                np.add(np.multiply(keys, factor, out=hashed), addend, out=hashed)
                np.minimum.reduceat(hashed, offsets, out=minhash_row)
            minhashes = np.ascontiguousarray(minhashes.T[:-1]) >> np.uint64(32)
            buckets = (
                mix64(minhashes ^ band_salts)
                .reshape(-1, settings.band_rows)
                .sum(axis=1)
            )
            sets = np.split(shingles, offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": np.diff(offsets),
                    "set_digest": [
                        hashlib.blake2b(doc_set, digest_size=16).digest()
                        for doc_set in sets
                    ],
                    # One byte per MinHash value is enough: collisions can only add false positives.
                    "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
                    "buckets": to_list_array(
                        buckets.view(np.int64), np.arange(len(offsets)) * settings.bands
                    ),
                }
            )


def _check_signatures(tile: pa.Table, min_matches: int) -> pa.Table:
    """Return the rows whose signature matches one from another component in at least ``min_matches`` positions.

    A pair counts only in its first shared bucket, so its texts are fetched once rather than once per band.
    """
    num_rows = tile.num_rows
    bucket = tile["bucket"][0].as_py()
    signatures = np.frombuffer(
        b"".join(to_utf8_bytes(tile["signature"])), np.uint8
    ).reshape(num_rows, -1)
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(num_rows, -1)
    )
    components = tile["component"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_single_block = tile["left_block"][0] == tile["right_block"][0]
    labels, component_sizes = np.unique(components, return_counts=True)
    has_match = np.zeros(num_rows, bool)
    for row in np.flatnonzero(components != labels[component_sizes.argmax()]):
        candidates = np.flatnonzero(
            (components != components[row])
            & ((blocks != blocks[row]) | is_single_block)
        )
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
            >= min_matches
        ]
        if bucket in buckets[row]:
            candidates = candidates[
                buckets[row][(buckets[candidates] == buckets[row]).argmax(axis=1)]
                == bucket
            ]
        has_match[candidates] = True
        has_match[row] |= len(candidates) > 0
    return tile.select([*_BUCKET_TILE_KEYS, "doc_id", "component"]).filter(has_match)


def _verify_jaccard(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Compute exact Jaccard similarity across components and return a spanning forest of the matching pairs."""
    sets = [
        _build_shingle_sets(texts, settings.shingle_words)
        for _, texts in iter_text_chunks(tile["text"])
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate([hashes for hashes, _ in sets]), return_inverse=True
    )
    offsets = sizes_to_offsets(sizes)
    ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy()
    labels, component_sizes = np.unique(components, return_counts=True)
    roots = ids.copy()
    for row in np.flatnonzero(
        (components != labels[component_sizes.argmax()]) & (sizes > 0)
    ):
        is_disconnected = (components != components[row]) & (roots != roots[row])
        if is_disconnected.any():
            has_shingle = np.zeros(len(vocabulary), bool)
            has_shingle[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            overlap = segment_sum(has_shingle[shingle_ids], offsets)
            is_match = 100 * overlap >= settings.threshold_percent * (
                sizes + sizes[row] - overlap
            )
            roots[np.isin(roots, roots[is_match])] = roots[is_match].min()
    return pa.table({"node": ids, "root": roots}).filter(ids != roots)
