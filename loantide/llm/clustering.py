"""K-means clustering of integer-quantised embeddings, with distances read from scalar lookup tables.

A quantised dimension has few distinct values. So in each iteration a task precomputes the squared difference between
every distinct value in a dimension and every centroid, and a distance is the sum of one table entry per dimension.
Tasks emit only a partial sum per centroid and dimension. All arithmetic is exact, so the result does not depend on
partitioning or row order.

Lookup tables use int64. An *outlier*, a vector that could overflow int64, falls back to a table of Python's
arbitrary-precision integers.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.lineage import Scratch, materialize

# Maximum lookup table size. Vectors are chunked to stay within it even if every value is distinct.
_TABLE_ENTRIES = 2**23

# A vector is an outlier if any quantised component reaches this magnitude.
_OUTLIER_THRESHOLD = 2**32

# Partial sums are split into digits of this many bits, so Spark can aggregate them without overflow.
_DIGIT_BITS = 62


@dataclass(frozen=True)
class ClusterSettings:
    dimensions: int = 64
    clusters: int = 16
    rounds: int = 3
    # A component x is quantised to floor(scale * x).
    scale: float = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.dimensions, self.clusters) < 1
            or self.rounds < 0
            or not 0 < self.scale < math.inf
        ):
            raise ValueError(
                "dimensions, clusters and scale must be above zero, and rounds must not be negative"
            )


class Clustering(NamedTuple):
    """The result of ``cluster_vectors``.

    Attributes:
        members: Each vector's ``vec_id``, ``cluster`` and squared ``distance`` from that cluster's centroid.
        centroids: One row per ``cluster``, with its ``centroid``, the centroid as a comma-separated decimal string
            (``spelled``), its size (``n_vectors``) and its sum of squared distances (``inertia``).

    A distance or component that overflows a long is null, as is an inertia that includes such a distance.
    """

    members: DataFrame
    centroids: DataFrame


def cluster_vectors(
    vectors: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> Clustering:
    """Cluster the rows (``vec_id``, ``embedding``) using Lloyd's algorithm.

    Centroids are initialised from the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the floor of its
    cluster's mean. An empty cluster keeps its centroid. A final assignment pass follows the last iteration.

    A vector is dropped if it is null, has the wrong length, or has a null or non-finite component. Finite components
    may have any magnitude. With fewer vectors than clusters, each vector seeds one cluster; with none, both tables are
    empty. Duplicate rows are counted separately. During initialisation, rows with the same id are ordered by vector,
    and null ids sort last. Other columns are ignored.
    """
    with Scratch(vectors.sparkSession) as scratch:
        valid_vectors = scratch.save(_filter_valid_vectors(vectors, settings))
        centroids = _init_centroids(valid_vectors, settings)
        for _ in range(settings.rounds):
            centroids = _update_centroids(valid_vectors, centroids, settings.scale)
        assign = partial(_assign_clusters, centroids, settings.scale)
        members = materialize(
            valid_vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")
        )

    inertia = F.when(
        F.count("distance") == F.count("*"),
        F.sum(F.col("distance").cast("decimal(38, 0)")),
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"), inertia.alias("inertia")
    )
    centroid_strings = pa.array(
        [",".join(map(str, centroid)) for centroid in centroids], pa.string()
    )
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "spelled": centroid_strings,
        }
    )
    summary = vectors.sparkSession.createDataFrame(centroid_table).join(
        cluster_stats, "cluster", "left"
    )
    return Clustering(
        members,
        summary.selectExpr(
            "cluster",
            "transform(split(spelled, ','), digits -> try_cast(digits AS long)) AS centroid",
            "spelled",
            "zeroifnull(n_vectors) AS n_vectors",
            "if(n_vectors IS NULL, 0, inertia) AS inertia",
        ),
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared distance from each point to each centroid.

    Uses a lookup table with one row per distinct (dimension, value) pair. With Python integers the result is exact.
    With int64, each per-dimension difference is capped at ``_max_safe_difference``.
    """
    dimensions = points.shape[1]
    keys = (points * dimensions + np.arange(dimensions)).T.ravel()
    if points.dtype == object:
        (unique_keys, lookup_indices), max_diff = (
            np.unique(keys, return_inverse=True),
            math.inf,
        )
    else:
        encoded = pa.array(keys).dictionary_encode()
        max_diff = _max_safe_difference(dimensions)
        unique_keys = encoded.dictionary.to_numpy()
        lookup_indices = encoded.indices.to_numpy()
    diffs = (unique_keys // dimensions)[:, None] - centroids.T[
        (unique_keys % dimensions).astype(int)
    ]
    lookup_table = np.minimum(abs(diffs), max_diff) ** 2
    distances = np.zeros((len(points), len(centroids)), points.dtype)
    for indices in lookup_indices.reshape(dimensions, -1):
        distances += lookup_table[indices]
    return distances


def _max_safe_difference(dimensions: int) -> int:
    """Return the largest per-dimension difference for which the squared distance cannot overflow int64."""
    return math.isqrt((2**63 - 1) // dimensions)


def _filter_valid_vectors(vectors: DataFrame, settings: ClusterSettings) -> DataFrame:
    embedding = F.col("embedding")
    if vectors.select(embedding).dtypes[0][1] != "array<float>":
        embedding = embedding.cast("array<double>")
    is_valid = (F.size(embedding) == settings.dimensions) & F.forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
    )


def _quantise_exact(embeddings: np.ndarray, scale: float) -> np.ndarray:
    def quantise(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    return np.array([quantise(x) for x in embeddings.ravel().tolist()], object).reshape(
        embeddings.shape
    )


def _init_centroids(vectors: DataFrame, settings: ClusterSettings) -> np.ndarray:
    id_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    rows = (
        vectors.withColumn("draw", id_hash)
        .orderBy(F.asc_nulls_last("draw"), "embedding")
        .take(settings.clusters)
    )
    embeddings = np.array([row.embedding for row in rows]).reshape(
        -1, settings.dimensions
    )
    return _quantise_exact(embeddings, settings.scale)


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, scale: float
) -> np.ndarray:
    schema = "cluster long, dimension long, shift long, digit long, size long"
    digit_sums = (
        vectors.select("embedding")
        .mapInArrow(partial(_sum_clusters, centroids, scale), schema)
        .groupBy("cluster", "dimension", "shift")
        .agg(F.sum(F.col("digit").cast("decimal(38, 0)")), F.sum("size"))
    )
    totals = np.zeros_like(centroids)
    sizes = np.zeros_like(centroids)
    for cluster, dimension, shift, digit, size in digit_sums.collect():
        totals[cluster, dimension] += int(digit) << shift
        sizes[cluster, dimension] += 0 if shift else size
    return np.where(sizes > 0, totals // np.maximum(sizes, 1), centroids)


class _AssignedBatch(NamedTuple):
    """A batch of rows with their quantised ``points``, ``nearest`` centroid index and squared ``distance`` to it."""

    rows: pa.RecordBatch
    points: np.ndarray
    nearest: np.ndarray
    distance: np.ndarray


def _iter_assignments(
    centroids: np.ndarray, scale: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[_AssignedBatch]:
    """Yield cluster assignments in chunks that fit one lookup table. Each chunk's outliers follow separately."""
    # A clipped centroid is still more than the maximum safe difference away from every non-outlier vector.
    clipped_centroids = centroids.clip(
        -2 * _OUTLIER_THRESHOLD, 2 * _OUTLIER_THRESHOLD
    ).astype(np.int64)
    for batch in batches:
        chunk_size = max(1, _TABLE_ENTRIES // centroids.size)
        for start in range(0, len(batch), chunk_size):
            rows = batch.slice(start, chunk_size)
            embeddings = (
                rows["embedding"]
                .flatten()
                .to_numpy()
                .reshape(len(rows), -1)
                .astype(np.float64)
            )
            with np.errstate(over="ignore"):
                points = (
                    np.floor(embeddings * scale)
                    .clip(-_OUTLIER_THRESHOLD, _OUTLIER_THRESHOLD)
                    .astype(np.int64)
                )
            distances = squared_distances(points, clipped_centroids)
            nearest = distances.argmin(axis=1)
            distance = distances.min(axis=1)
            is_exact = (abs(points).max(axis=1) < _OUTLIER_THRESHOLD) & (
                distance < _max_safe_difference(points.shape[1]) ** 2
            )
            yield _AssignedBatch(
                rows.filter(is_exact),
                points[is_exact],
                nearest[is_exact],
                distance[is_exact],
            )
            # Use smaller chunks for outliers, since Python integers need far more memory than int64.
            outliers, outlier_step = np.flatnonzero(~is_exact), max(1, chunk_size // 32)
            for indices in (
                outliers[i : i + outlier_step]
                for i in range(0, len(outliers), outlier_step)
            ):
                points = _quantise_exact(embeddings[indices], scale)
                distances = squared_distances(points, centroids)
                yield _AssignedBatch(
                    rows.take(indices),
                    points,
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                )


def _sum_clusters(
    centroids: np.ndarray, scale: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    for _, points, nearest, _ in _iter_assignments(centroids, scale, batches):
        batch_totals = np.zeros(centroids.shape, points.dtype)
        np.add.at(batch_totals, nearest, points)
        totals += batch_totals
        sizes += np.bincount(nearest, minlength=len(sizes))
    cluster, dimension = np.divmod(np.arange(totals.size), totals.shape[1])
    signs = np.sign(totals.ravel())
    magnitudes = abs(totals.ravel())
    for shift in range(0, magnitudes.max(initial=1).bit_length(), _DIGIT_BITS):
        digit = (signs * (magnitudes >> shift & 2**_DIGIT_BITS - 1)).astype(np.int64)
        sums = {
            "cluster": cluster,
            "dimension": dimension,
            "shift": np.full_like(digit, shift),
            "digit": digit,
        }
        yield pa.record_batch(sums | {"size": sizes[cluster]}).filter(
            sizes[cluster] > 0
        )


def _assign_clusters(
    centroids: np.ndarray, scale: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, _, nearest, distance in _iter_assignments(centroids, scale, batches):
        fits_int64 = distance <= 2**63 - 1
        distance = pa.array(
            np.where(fits_int64, distance, 0).astype(np.int64), mask=~fits_int64
        )
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "cluster": nearest.astype(np.int32),
                "distance": distance,
            }
        )
