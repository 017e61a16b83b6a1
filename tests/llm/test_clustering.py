"""Check clustering against an exact integer implementation of Lloyd's algorithm. All vectors are synthetic."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from loantide.llm.clustering import ClusterSettings, cluster_vectors, squared_distances
from loantide.llm.reports import embedding_clusters
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import with_clashing_columns
from tests.test_retries import fail_first_attempt


def make_vectors_df(spark, rows, num_partitions=3):
    return make_df(spark, "vec_id long, embedding array<double>", rows).repartition(
        num_partitions
    )


def reference_clustering(rows, settings):
    points = [
        (vec_id, [math.floor(settings.scale * Fraction(x)) for x in vector])
        for vec_id, vector in rows
    ]

    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{settings.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    centroids = [
        point for _, point in sorted(points, key=sampling_key)[: settings.clusters]
    ]
    for _ in range(settings.rounds):
        assignments = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster in set(assignments):
            members = [
                point
                for (_, point), assigned in zip(points, assignments)
                if assigned == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        Counter(
            (vec_id, *reversed(find_nearest_centroid(point)))
            for vec_id, point in points
        ),
        centroids,
    )


def test_squared_distances_match_direct_computation():
    rng = np.random.default_rng(1)
    for limit in (2, math.isqrt((2**63 - 1) // 7) // 2):
        points = rng.integers(-limit, limit, (200, 7))
        centroids = rng.integers(-limit, limit, (5, 7))
        assert (
            squared_distances(points, centroids)
            == ((points[:, None] - centroids) ** 2).sum(axis=2)
        ).all()


@pytest.mark.parametrize(
    "scale, rounds, partitions", [(64, 3, 5), (1, 2, 1), (1, 0, 2)]
)
def test_clusters_match_reference_with_ties(spark, scale, rounds, partitions):
    rows = list(
        enumerate(np.random.default_rng(2).normal(scale=0.5, size=(300, 3)).tolist())
    )
    rows += [*rows[:20], (None, [1.0, 1.0, 1.0]), (7, [-1.0, 0.0, -0.0])]
    settings = ClusterSettings(dimensions=3, clusters=12, rounds=rounds, scale=scale)
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, rows, partitions), "cluster", "point", "draw"
    )
    (assignments, centroids), (expected, expected_centroids) = cluster_vectors(
        vectors_df, settings
    ), reference_clustering(rows, settings)
    assert Counter(collect_tuples(assignments)) == expected
    distances_by_cluster = [
        [row[2] for row in expected.elements() if row[1] == cluster]
        for cluster in range(12)
    ]
    centroid_rows = collect_tuples(centroids.drop("spelled"))
    assert centroid_rows == [
        (i, expected_centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(distances_by_cluster)
    ]


def as_long(number):
    return number if -(2**63) <= number < 2**63 else None


@pytest.mark.parametrize("clusters, rounds", [(3, 0), (6, 3), (60, 1)])
def test_clustering_is_exact_for_extreme_finite_values(spark, clusters, rounds):
    extreme_values = [
        3e7,
        -3.4e7,
        2.0**26,
        -(2.0**26),
        2.0**26 - 1,
        1e12,
        -1e17,
        3e38,
        1e300,
        -1.7e308,
        -1.7e308,
    ]
    rows = list(
        enumerate(
            [
                *np.random.default_rng(4).normal(size=(40, 2)).tolist(),
                *([value, 0.5] for value in extreme_values),
            ]
        )
    )
    settings = ClusterSettings(dimensions=2, clusters=clusters, rounds=rounds)
    (assignments, centroids), (expected, expected_centroids) = cluster_vectors(
        make_vectors_df(spark, rows), settings
    ), reference_clustering(rows, settings)
    assert collect_tuples(assignments) == sorted(
        (vec_id, cluster, as_long(distance)) for vec_id, cluster, distance in expected
    )
    for row, centroid in zip(
        centroids.orderBy("cluster").collect(), expected_centroids, strict=True
    ):
        distances = [
            as_long(distance)
            for _, cluster, distance in expected
            if cluster == row.cluster
        ]
        assert (row.centroid, row.spelled) == (
            list(map(as_long, centroid)),
            ",".join(map(str, centroid)),
        )
        assert (row.n_vectors, row.inertia) == (
            len(distances),
            None if None in distances else sum(distances),
        )


def test_report_includes_float32_outlier(spark, tmp_path):
    embeddings = np.random.default_rng(5).normal(size=(60, 64)).astype(np.float32)
    embeddings[7, 3] = 1e7
    rows = list(enumerate(embeddings.tolist()))
    make_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report, (expected, expected_centroids) = embedding_clusters(
        spark, str(tmp_path)
    ), reference_clustering(rows, ClusterSettings())
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in expected_centroids
    ]
    inertia = [
        sum(distance for _, assigned, distance in expected if assigned == cluster)
        for cluster in range(16)
    ]
    assert collect_tuples(report) == sorted(
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in expected
    )


def test_drops_invalid_vectors_and_caps_clusters_at_vector_count(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(100, [0.0, 0.0]), (101, [1e6, -1e6])]
    settings = ClusterSettings(dimensions=2)
    assignments, centroids = cluster_vectors(
        make_vectors_df(spark, [*enumerate(invalid_vectors), *valid_rows]), settings
    )
    assert (
        Counter(collect_tuples(assignments))
        == reference_clustering(valid_rows, settings)[0]
        and centroids.count() == 2
    )
    assert [
        df.collect() for df in cluster_vectors(make_vectors_df(spark, []), settings)
    ] == [[], []]


def test_task_retries_do_not_change_results(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(50, 2)).tolist()))
    settings = ClusterSettings(2, 4)
    assignments, _ = cluster_vectors(
        fail_first_attempt(make_vectors_df(spark, rows, 2)), settings
    )
    assert (
        Counter(collect_tuples(assignments)) == reference_clustering(rows, settings)[0]
    )
