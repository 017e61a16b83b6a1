"""Detect near-duplicate embeddings by collision counting over random projections (Huang et al., QALSH, 2015).

Vectors are sorted along each of many random projections. Two vectors collide on a projection if one lies in a window
centred on the other. Similar vectors collide on most projections and dissimilar ones on few, so cosine similarity is
computed only for pairs that reach a collision threshold calibrated to the target recall.

A window covers a fixed fraction of all vectors, so counting over a large label at once would be quadratic. Each label
is therefore processed in several LSH rounds (sweeps), each hashing it into buckets (cells) by the signs of independent
projections, and a pair is counted in the first sweep where it shares a cell. The cells depend only on the settings.
A label's size only determines how many cells share a task. Identical vectors are deduplicated first, and tight
clusters (cliques) are linked without pairwise comparison.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loantide.llm.columns import quoted
from loantide.llm.components import connected_components, with_root
from loantide.llm.groups import (
    TILE_KEYS,
    deal_into_tiles,
    salted_left_join,
    with_group_aggregates,
)
from loantide.llm.lineage import Scratch, materialize

# Number of pivot vectors used to detect cliques. A clique holding 5% of all vectors is missed once in 700 runs,
# in which case it falls back to the regular tiled comparison.
_NUM_PIVOTS = 128

# Cliques with fewer distinct vectors save too little work to be worth handling separately.
_MIN_CLIQUE_SIZE = 32

# Numerical tolerance, in radians, for angles computed from cosines.
_ANGLE_ERROR = 1e-6

# Number of vector components gathered per batch when computing cosine similarities.
_COMPONENTS_PER_BATCH = 2**21

_CELL_KEYS = ["space", "sweep", "cell"]
_LINKS_SCHEMA = (
    "digest struct<high: long, low: long>, node long, root long, n_links long"
)


@dataclass(frozen=True)
class CollisionSettings:
    min_cosine: float = 0.93
    # Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
    recall: float = 0.999
    projections: int = 48
    # Window half-width, as a multiple of the distance between two unit vectors at the threshold.
    window: float = 1.5
    # Hash bits per sweep, splitting a label into 2**cuts cells; 0 disables splitting. See ``cuts_for``.
    cuts: int = 16
    # A task compares two blocks of about this many vectors at a time. It has no effect on the result.
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "min_cosine and recall must lie between 0 and 1, and projections between 0 and 256"
            )
        if not 0 <= self.cuts < 40:
            raise ValueError("cuts must be from 0 to 39")

    def least_collisions(self) -> int:
        """Return the highest collision threshold that uses at most half of the false-negative budget.

        The other half is reserved for hashing into cells.
        """
        n = self.projections
        p = math.erf(self.window / math.sqrt(2))
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            cdf <= (1 - self.recall) / 2 for cdf in itertools.accumulate(binomial_pmf)
        )

    def sweeps(self) -> int:
        """Return the minimum number of sweeps that uses at most half of the false-negative budget."""
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** self.cuts
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - p_same_cell))
            if self.cuts
            else 1
        )

    def comparisons(self, size: int) -> float:
        """Estimate the comparisons per vector when a label of this size is partitioned separately for each sweep."""
        return self.sweeps() * (size / 2**self.cuts + self.block_size)

    def cuts_for(self, size: int) -> int:
        """Return the cheapest ``cuts`` for labels of about this size. The default suits tens of millions of vectors."""
        return min(
            range(40), key=lambda cuts: replace(self, cuts=cuts).comparisons(size)
        )


def group_similar_embeddings(
    vectors: DataFrame,
    label_col: str | None = None,
    settings: CollisionSettings = CollisionSettings(),
) -> DataFrame:
    """Group near-duplicate rows (``vec_id``, ``embedding``), returning ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``, their vectors have the
    same dimension, and they match on ``label_col``, if given. ``n_links`` counts the other directly linked rows.
    ``component_id`` is the smallest id in the connected component, and the row with that id is flagged as ``kept``.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. A row with a null id has no component and is kept. Rows with the same id are counted
    separately and share a component. Other columns are ignored, and empty input returns no rows.
    """
    label = F.col(quoted(label_col)) if label_col else F.lit(0)
    # Keep float32 vectors as they are to halve the shuffle size, and upcast them only inside the tasks.
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("embedding"),
        F.when(label.isNotNull(), F.xxhash64(label, F.size("embedding"))).alias(
            "space"
        ),
    )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "space", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    df = df.withColumn(
        "digest",
        F.when(is_valid & F.isnotnull("space") & F.isnotnull("vec_id"), digest),
    )

    with Scratch(vectors.sparkSession) as scratch:
        points = scratch.save(
            df.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("space", "embedding")),
            )
        )
        edges = scratch.save(_link_similar_vectors(points, settings, scratch))
        degrees = edges.groupBy("digest").agg(
            F.sum("n_links").alias("n_links"), F.min("node").alias("node")
        )
        ids = scratch.save(df.select("vec_id", "digest"))
        linked = salted_left_join(
            ids.filter("digest IS NOT NULL"), degrees, ["digest"], spread="vec_id"
        )
        linked = scratch.save(
            linked.unionByName(ids.filter("digest IS NULL"), allowMissingColumns=True)
        )
        roots = connected_components(
            edges.select("node", "root").union(linked.select("vec_id", "node")), scratch
        )
        groups = with_root(
            linked.fillna({"n_links": 0}), roots, "vec_id", "component_id"
        )
        return materialize(
            groups.selectExpr(
                "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
            )
        )


def _link_similar_vectors(
    points: DataFrame, settings: CollisionSettings, scratch: Scratch
) -> DataFrame:
    """Return partial ``n_links`` counts per distinct vector, each with a ``root`` connected to its ``node``."""
    pivots = (
        points.orderBy("digest")
        .select("space", "embedding")
        .limit(_NUM_PIVOTS)
        .toArrow()
    )
    pivots = [
        (row["space"], _unit_vectors(np.array([row["embedding"]]))[0])
        for row in pivots.to_pylist()
    ]
    with_size = with_group_aggregates(points, ["space"], "node", {"size": F.count("*")})
    schema = f"{with_size.schema.toDDL()}, cells array<long>, pivot int, angle double"
    points = scratch.save(
        with_size.mapInArrow(
            lambda batches: _assign_cells_and_pivots(batches, pivots, settings), schema
        )
    )

    points = points.join(
        F.broadcast(_find_isolated_cliques(points, pivots, settings)), "pivot", "left"
    )
    points = points.withColumn("clumped", F.isnotnull("root"))

    cells = points.select(
        "digest", "space", "clumped", F.posexplode("cells").alias("sweep", "cell")
    )
    tiles = deal_into_tiles(
        cells, _CELL_KEYS, "digest", F.lit(1 / settings.block_size), F.col("clumped")
    )
    tile_links = (
        points.select(
            "digest",
            "node",
            "copies",
            "embedding",
            (F.size("cells") == 1).alias("all_sweeps"),
        )
        .join(tiles, "digest")
        .groupBy(*_CELL_KEYS, *TILE_KEYS)
        .applyInArrow(lambda tile: _link_tile(tile, settings), _LINKS_SCHEMA)
    )
    known_links = points.filter("clumped OR copies > 1")
    return tile_links.union(
        known_links.selectExpr("digest", "node", "root", "coalesce(rows, copies) - 1")
    )


def _find_isolated_cliques(
    points: DataFrame, pivots: list[tuple[int, np.ndarray]], settings: CollisionSettings
) -> DataFrame:
    """Return the cliques that can skip pairwise comparison, at most one per pivot, with their ``rows`` and ``root``.

    All vectors within half the threshold angle of a pivot are linked to each other. By the triangle inequality, none
    is linked to a sufficiently distant clique. If two cliques are closer than that, only the larger is selected.
    """
    aggs = (
        F.count("*").alias("points"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    cliques = (
        points.filter("pivot >= 0")
        .groupBy("pivot")
        .agg(*aggs, F.max("angle").alias("radius"))
    )

    def are_separated(clique: Row, other: Row) -> bool:
        (space, centre), (other_space, other_centre) = (
            pivots[clique.pivot],
            pivots[other.pivot],
        )
        min_separation = (
            clique.radius + other.radius + math.acos(settings.min_cosine) + _ANGLE_ERROR
        )
        return space != other_space or centre @ other_centre < math.cos(min_separation)

    selected = []
    for clique in sorted(
        cliques.filter(F.col("points") >= _MIN_CLIQUE_SIZE).collect(),
        key=lambda row: (-row.points, row),
    ):
        if all(are_separated(clique, other) for other in selected):
            selected.append(clique)
    columns = {
        name: pa.array([clique[name] for clique in selected], pa.int64())
        for name in ("pivot", "rows", "root")
    }
    return points.sparkSession.createDataFrame(pa.table(columns))


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector exactly by a power of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project(unit_vecs: np.ndarray, n_projections: int, seed: list[int]) -> np.ndarray:
    return unit_vecs @ np.random.default_rng(seed).normal(
        size=(unit_vecs.shape[1], n_projections)
    )


def _hash_to_cells(unit_vecs: np.ndarray, settings: CollisionSettings) -> np.ndarray:
    """Return each vector's LSH cell for every sweep."""
    shape = len(unit_vecs), settings.sweeps(), settings.cuts
    return (
        _project(unit_vecs, shape[1] * shape[2], [settings.seed, 1]).reshape(shape) > 0
    ) @ (1 << np.arange(shape[2]))


def _merge_cells(
    unit_vecs: np.ndarray, size: int, settings: CollisionSettings
) -> np.ndarray:
    """Assign vectors to cells merged to about one block each, or to a single cell for all sweeps if that is cheaper."""
    if size <= settings.comparisons(size):
        return np.zeros((len(unit_vecs), 1), np.int64)
    return (
        _hash_to_cells(unit_vecs, settings)
        % 2 ** (size // settings.block_size).bit_length()
    )


def _assign_cells_and_pivots(
    batches: Iterable[pa.RecordBatch],
    pivots: list[tuple[int, np.ndarray]],
    settings: CollisionSettings,
) -> Iterator[pa.RecordBatch]:
    """Append each vector's cells, the index of its first nearby pivot (-1 if none) and its angle to that pivot."""
    half_angle_cosine = math.sqrt((1 + settings.min_cosine) / 2) + 1e-9
    for batch in batches:
        spaces = batch["space"].to_numpy()
        cells = [None] * len(batch)
        pivot_ids = np.full(len(batch), -1, np.int32)
        angles = np.zeros(len(batch))
        for space in np.unique(spaces):
            rows = np.flatnonzero(spaces == space)
            unit_vecs = _unit_vectors(_to_matrix(batch["embedding"].take(rows)))
            for row, row_cells in zip(
                rows, _merge_cells(unit_vecs, batch["size"][rows[0]].as_py(), settings)
            ):
                cells[row] = row_cells
            for pivot_id, (pivot_space, pivot) in reversed(list(enumerate(pivots))):
                if pivot_space == space:
                    cosines = np.minimum(unit_vecs @ pivot, 1)
                    is_close = cosines >= half_angle_cosine
                    pivot_ids[rows[is_close]], angles[rows[is_close]] = (
                        pivot_id,
                        np.arccos(cosines[is_close]),
                    )
        batch = batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))
        yield batch.append_column("pivot", pa.array(pivot_ids)).append_column(
            "angle", pa.array(angles)
        )


def _find_first_collisions(
    unit_vecs: np.ndarray, src: np.ndarray, dst: np.ndarray, settings: CollisionSettings
) -> np.ndarray:
    """Return the first sweep in which each pair of vectors hashes to the same cell, or -1 if there is none."""
    sweeps = np.full(len(src), -1)
    pending = np.arange(len(src))
    for sweep, cells in enumerate(
        _hash_to_cells(unit_vecs, settings).T if len(src) else ()
    ):
        same_cell = cells[src[pending]] == cells[dst[pending]]
        sweeps[pending[same_cell]] = sweep
        pending = pending[~same_cell]
    return sweeps


def _count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_width: float
) -> np.ndarray:
    """For each (query, candidate) pair, count the projections on which the candidate falls in the query's window."""
    counts = np.zeros((len(queries), len(candidates)), np.uint8)
    rank_type = np.min_scalar_type(len(candidates))
    for centres, values in zip(queries.T, candidates.T):
        order = np.argsort(values)
        low, high = np.searchsorted(
            values[order], [centres - half_width, centres + half_width]
        ).astype(rank_type)
        # Unsigned subtraction wraps around, so a rank below the window also fails the width check.
        counts += (
            np.argsort(order).astype(rank_type) - low[:, None] < (high - low)[:, None]
        ).view(np.uint8)
    return counts


def _link_tile(tile: pa.Table, settings: CollisionSettings) -> pa.Table:
    """Return the linked row count and tile-local component root for each vector with links in the tile."""
    vectors = _rescale_vectors(_to_matrix(tile["embedding"].combine_chunks()))
    norms = np.linalg.norm(vectors, axis=1)
    proj = _project(vectors / norms[:, None], settings.projections, [settings.seed, 2])
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in TILE_KEYS
    )
    counts = _count_collisions(
        proj[left],
        proj[right],
        settings.window * math.sqrt(2 - 2 * settings.min_cosine),
    )
    src, dst = np.nonzero(counts >= settings.least_collisions())
    src, dst = left[src], right[dst]

    in_clique = tile["clumped"].to_numpy()
    is_new = ~(in_clique[src] & in_clique[dst])
    if tile["left_block"][0] == tile["right_block"][0]:
        is_new &= src < dst
    src, dst = src[is_new], dst[is_new]
    sweeps = _find_first_collisions(vectors / norms[:, None], src, dst, settings)
    is_new = (
        sweeps >= 0
        if tile["all_sweeps"][0].as_py()
        else sweeps == tile["sweep"][0].as_py()
    )
    src, dst = src[is_new], dst[is_new]

    batches = np.array_split(
        np.arange(len(src)), 1 + len(src) * vectors.shape[1] // _COMPONENTS_PER_BATCH
    )
    products = np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[src[batch]], vectors[dst[batch]])
            for batch in batches
        ]
    )
    is_similar = products / (norms[src] * norms[dst]) >= settings.min_cosine
    nodes = np.append(src[is_similar], dst[is_similar])
    neighbours = np.append(dst[is_similar], src[is_similar])

    roots = np.arange(tile.num_rows)
    while not np.array_equal(roots[nodes], roots[neighbours]):
        np.minimum.at(roots, nodes, roots[neighbours])
        roots = roots[roots]
    n_links = np.bincount(
        nodes, tile["copies"].to_numpy()[neighbours], tile.num_rows
    ).astype(np.int64)
    columns = {
        "digest": tile["digest"],
        "node": tile["node"],
        "root": tile["node"].take(roots),
        "n_links": n_links,
    }
    return pa.table(columns).filter(n_links > 0)
