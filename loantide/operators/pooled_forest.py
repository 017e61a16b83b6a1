"""A random forest whose trees are trained, stored and evaluated on the executors.

Deep trees have about as many nodes as rows, and MLlib keeps every node on the driver and resends them on each pass.
That works for a single monthly series but does not scale to data pooled across many segments. Here, large nodes are
split using histograms aggregated by Spark; these nodes form a tree's *trunk*. Below the trunk, rows are shuffled by tree
and node, and a single task trains each subtree (*branch*). The trunk cutoff does not affect the resulting trees.

The algorithm follows MLlib: Poisson bootstrap weights, 32 quantile bins per predictor, predictor subsampling at each
node, and splits that minimize squared error. All sampling is hash-based, so it is independent of row order and
partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.errors import FitError
from loantide.sources.filesystem import Location

_BINS = 32

# Nodes with more sampled rows than this belong to the trunk.
_BRANCH_ROWS = 10_000

# Target rows per partition when building blocks. Each task copies its rows once per tree.
_BLOCK_ROWS = 2_000

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

_LEAF = -1
_TRUNK = 0
_SUBTREE_SCHEMA = "tree long, root long, nodes array<struct<number: long, predictor: long, last_left_bin: long, mean: float>>"
_METADATA_FILE = "forest.json"


class _Nodes(NamedTuple):
    """Nodes of one tree, sorted by ID (``number``). The root is 1; node ``n`` has children ``2n`` and ``2n + 1``."""

    number: np.ndarray
    predictor: np.ndarray
    last_left_bin: np.ndarray
    mean: np.ndarray

    @classmethod
    def of(cls, nodes: pa.ListScalar) -> "_Nodes":
        return cls(*(field.to_numpy() for field in nodes.values.flatten()))

    @classmethod
    def joined(cls, levels: Iterable["_Nodes"]) -> "_Nodes":
        return cls(*map(np.concatenate, zip(*levels)))

    def as_part(self, tree: int, root: int) -> pa.Table:
        nodes = pa.ListArray.from_arrays(
            [0, len(self.number)], pa.StructArray.from_arrays(self, self._fields)
        )
        return pa.table({"tree": [tree], "root": [root], "nodes": nodes})

    def descend(self, bins: np.ndarray, root: int) -> np.ndarray:
        """Traverse from ``root`` and return, per row, the ID of the first node that is a leaf or outside this subtree."""
        node_ids = np.full(len(bins), root)
        active_rows = np.arange(len(bins))
        while len(active_rows):
            node_idx = np.searchsorted(self.number, node_ids[active_rows]).clip(
                max=len(self.number) - 1
            )
            is_internal = (self.number[node_idx] == node_ids[active_rows]) & (
                self.predictor[node_idx] != _LEAF
            )
            active_rows = active_rows[is_internal]
            node_idx = node_idx[is_internal]
            node_ids[active_rows] = 2 * node_ids[active_rows] + (
                bins[active_rows, self.predictor[node_idx]]
                > self.last_left_bin[node_idx]
            )
        return node_ids


@dataclass(frozen=True)
class PooledForest:
    """A fitted random forest model.

    Attributes:
        thresholds: The bin boundaries for each predictor.
        label_range: The minimum and maximum training label.
        parts: One row per branch, identified by its ``root`` node ID, and one row per trunk.
    """

    thresholds: Mapping[str, Sequence[float]]
    label_range: Sequence[float]
    parts: DataFrame

    @classmethod
    def load(cls, folder: Location) -> "PooledForest | None":
        """Load the model saved in ``folder``, or return ``None`` if it does not contain a pooled forest."""
        if not (metadata := (folder / _METADATA_FILE).read_json()):
            return None
        parts = folder.spark.read.schema(_SUBTREE_SCHEMA).parquet(
            (folder / "parts").path
        )
        return cls(dict(metadata["thresholds"]), metadata["label_range"], parts)

    def save(self, path: str) -> None:
        folder = Location(self.parts.sparkSession, path)
        self.parts.write.parquet((folder / "parts").path)
        (folder / _METADATA_FILE).write_json(
            {"thresholds": [*self.thresholds.items()], "label_range": self.label_range}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``pred``, the mean prediction across trees with a non-empty bootstrap sample."""
        num_predictors, (min_label, max_label) = len(self.thresholds), self.label_range

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for root, nodes, block in zip(
                    batch["root"], batch["nodes"], batch["block"]
                ):
                    nodes = _Nodes.of(nodes)
                    bins = block.values.field("bins")
                    leaf_ids = nodes.descend(
                        _as_matrix(bins, num_predictors), root.as_py()
                    )
                    yield pa.record_batch(
                        {
                            "bins": bins,
                            "vote": nodes.mean[np.searchsorted(nodes.number, leaf_ids)],
                        }
                    )

        trunk_table = self.parts.filter(F.col("root") == _TRUNK).toArrow()
        trunks = {
            tree.as_py(): _Nodes.of(nodes)
            for tree, nodes in zip(trunk_table["tree"], trunk_table["nodes"])
        }
        trees = sorted(
            row.tree for row in self.parts.select("tree").distinct().collect()
        )
        binned_df = df.withColumn("bins", _encode_bins(self.thresholds))
        blocks = _build_training_blocks(
            _spread(binned_df.select("bins").distinct(), df.count(), "bins"),
            num_predictors,
            trees,
            trunks,
        )
        tree_predictions = blocks.join(
            self.parts.hint("merge"), ["tree", "root"]
        ).mapInArrow(predict_batches, "bins binary, vote float")
        # Clamp to the label range, since rounding error could push the mean slightly outside it.
        pred = F.least(
            F.greatest(F.avg("vote"), F.lit(min_label)), F.lit(max_label)
        ).alias("pred")
        return binned_df.join(
            tree_predictions.groupBy("bins").agg(pred), "bins", "left"
        ).drop("bins")


@dataclass(frozen=True)
class ForestGrower:
    """Trains ``trees`` trees on ``predictors``, sampling ``mtry`` candidate predictors at each node."""

    predictors: Sequence[str]
    mtry: int
    trees: int
    min_leaf_rows: int
    max_depth: int
    seed: int

    def fit(self, train_df: DataFrame, label: str, keys: Sequence[str]) -> PooledForest:
        """Fit the forest, deriving each row's bootstrap weights from a hash of its ``keys``.

        Branches are trained lazily, so save the model before using it for prediction.
        """
        row_count, *label_range = train_df.agg(
            F.count("*"), F.min(label), F.max(label)
        ).first()
        if not row_count or not self.predictors:
            raise FitError(
                f"a forest can't be trained on {row_count} rows and {len(self.predictors)} predictors"
            )
        spark = train_df.sparkSession
        thresholds = _compute_bin_thresholds(train_df, self.predictors)
        columns = (
            _encode_bins(thresholds),
            F.col(label).cast("float"),
            F.xxhash64(*keys, F.lit(self.seed)),
        )
        examples = _spread(
            train_df.select(*columns).toDF("bins", "label", "draw"), row_count, "draw"
        )

        def build_filtered_blocks(
            trunks: Mapping[int, _Nodes], nodes: list[tuple[int, int]], join_type: str
        ) -> DataFrame:
            node_keys = F.broadcast(
                spark.createDataFrame(nodes, "tree long, root long")
            )
            blocks = _build_training_blocks(
                examples,
                len(self.predictors),
                range(self.trees),
                dict(trunks),
                bootstrap=True,
            )
            return blocks.join(node_keys, ["tree", "root"], join_type)

        trunks, leaves = {}, {}
        large_nodes = [
            (tree, 1) for tree in range(self.trees) if row_count > _BRANCH_ROWS
        ]
        while large_nodes:
            splits = self._split_crowded(
                build_filtered_blocks(trunks, large_nodes, "semi")
            )
            large_nodes = []
            for tree, root, node, child_sizes in zip(*splits.columns):
                tree, root, node = tree.as_py(), root.as_py(), _Nodes.of(node)
                if node.predictor[0] == _LEAF:
                    leaves[tree, root] = node.as_part(tree, root)
                    continue
                trunks[tree] = (
                    _Nodes.joined([trunks[tree], node]) if tree in trunks else node
                )
                large_nodes += [
                    (tree, 2 * root + side)
                    for side, size in enumerate(child_sizes.as_py())
                    if size > _BRANCH_ROWS
                ]

        blocks = build_filtered_blocks(trunks, list(leaves), "anti")
        parts = blocks.groupBy("tree", "root").applyInArrow(
            lambda group: self._grow_branch(group), _SUBTREE_SCHEMA
        )
        if driver_parts := [
            *(trunk.as_part(tree, _TRUNK) for tree, trunk in trunks.items()),
            *leaves.values(),
        ]:
            parts = parts.union(
                spark.createDataFrame(
                    pa.concat_tables(driver_parts).combine_chunks(), _SUBTREE_SCHEMA
                )
            )
        elif not blocks.count():
            raise FitError(f"none of {self.trees} trees drew a row")
        return PooledForest(thresholds, label_range, parts)

    def _split_crowded(self, blocks: DataFrame) -> pa.Table:
        """Return the best split and child ``sizes`` for each node in ``blocks``, sorted by node ID.

        Only histograms are shuffled, not the training rows.
        """

        def compute_partial_histograms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree, root, block in zip(
                    batch["tree"].to_pylist(), batch["root"].to_pylist(), batch["block"]
                ):
                    candidates = self._tried(tree, np.array([root]))
                    node_idx = np.zeros(len(block), int)
                    counts, label_sums = self._sums(
                        candidates, node_idx, *self._unpacked(block.values)
                    ).reshape(2, -1)
                    cells = np.flatnonzero(counts)
                    key_columns = {
                        "tree": np.full(len(cells), tree),
                        "root": np.full(len(cells), root),
                    }
                    yield pa.record_batch(
                        key_columns
                        | {
                            "cell": cells,
                            "n": counts[cells],
                            "total": label_sums[cells],
                        }
                    )

        def split_node(cells: pa.Table) -> pa.Table:
            tree = cells["tree"][0].as_py()
            root = cells["root"][0].as_py()
            histograms = np.zeros((2, self.mtry * _BINS))
            node_ids = np.array([root])
            histograms[:, cells["cell"].to_numpy()] = (
                cells["n"].to_numpy(),
                cells["total"].to_numpy(),
            )
            node, child_sizes = self._best_splits(
                node_ids,
                self._tried(tree, node_ids),
                histograms.reshape(2, 1, self.mtry, _BINS),
            )
            return node.as_part(tree, root).append_column(
                "sizes", pa.array(child_sizes.tolist())
            )

        return (
            blocks.mapInArrow(
                compute_partial_histograms,
                "tree long, root long, cell long, n double, total double",
            )
            .groupBy("tree", "root", "cell")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .groupBy("tree", "root")
            .applyInArrow(split_node, f"{_SUBTREE_SCHEMA}, sizes array<double>")
            .toArrow()
            .sort_by("root")
        )

    def _grow_branch(self, blocks: pa.Table) -> pa.Table:
        tree = blocks["tree"][0].as_py()
        root = blocks["root"][0].as_py()
        bins, labels, weights = self._unpacked(
            blocks["block"].combine_chunks().flatten()
        )
        row_node_ids, levels = np.full(len(bins), root), []
        while len(row_node_ids):
            node_ids, node_idx = np.unique(row_node_ids, return_inverse=True)
            candidates = self._tried(tree, node_ids)
            level, _ = self._best_splits(
                node_ids,
                candidates,
                self._sums(candidates, node_idx, bins, labels, weights),
            )
            levels.append(level)
            predictor = level.predictor[node_idx]
            row_node_ids = 2 * row_node_ids + (
                bins[np.arange(len(bins)), predictor] > level.last_left_bin[node_idx]
            )
            row_node_ids, bins, labels, weights = (
                values[predictor != _LEAF]
                for values in (row_node_ids, bins, labels, weights)
            )
        return _Nodes.joined(levels).as_part(tree, root)

    def _unpacked(
        self, rows: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels, weights = (
            rows.field(name).to_numpy().astype(float) for name in ("label", "weight")
        )
        return _as_matrix(rows.field("bins"), len(self.predictors)), labels, weights

    def _tried(self, tree: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample ``mtry`` candidate predictor indices for each node."""
        hashes = _splitmix64_hash(
            self.seed, tree, node_ids[:, None], np.arange(len(self.predictors))
        )
        return np.argsort(hashes, axis=1)[:, : self.mtry]

    def _sums(
        self,
        candidates: np.ndarray,
        places: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Build histograms of weighted counts and label sums by node, candidate predictor and bin.

        ``places`` holds each row's node index.
        """
        cells = (places[:, None] * self.mtry + np.arange(self.mtry)) * _BINS
        cells = (cells + np.take_along_axis(bins, candidates[places], axis=1)).ravel()
        histograms = [
            np.bincount(cells, values.repeat(self.mtry), candidates.size * _BINS)
            for values in (weights, weights * labels)
        ]
        return np.reshape(histograms, (2, *candidates.shape, _BINS))

    def _best_splits(
        self, node_ids: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[_Nodes, np.ndarray]:
        """Return the nodes of one level with their best splits, and the left and right child sizes.

        A node becomes a leaf if it is at ``max_depth`` or no valid split reduces the squared error.
        """
        left_n, left_total = histograms.cumsum(axis=-1).reshape(2, len(node_ids), -1)
        n, total = left_n[:, -1:], left_total[:, -1:]
        right_n = n - left_n
        gains = (left_total * n - total * left_n) ** 2 / np.maximum(left_n * right_n, 1)
        gains *= np.minimum(left_n, right_n) >= self.min_leaf_rows
        node_idx = np.arange(len(node_ids))
        best_idx = gains.argmax(axis=1)
        is_split = (gains[node_idx, best_idx] > 0) & (node_ids < 2**self.max_depth)
        predictor = np.where(is_split, candidates[node_idx, best_idx // _BINS], _LEAF)
        nodes = _Nodes(
            node_ids,
            predictor,
            best_idx % _BINS,
            (total / n).ravel().astype(np.float32),
        )
        return nodes, np.column_stack(
            [left_n[node_idx, best_idx], right_n[node_idx, best_idx]]
        )


def _cast_to_float(predictors: Iterable[str]) -> list[Column]:
    """Round predictors to single precision so that floating-point noise does not affect binning."""
    return [F.col(f"`{name}`").cast("float").cast("double") for name in predictors]


def _compute_bin_thresholds(
    train_df: DataFrame, predictors: Sequence[str]
) -> dict[str, list[float]]:
    """Compute each predictor's quantile bin boundaries as midpoints between adjacent values.

    Low-cardinality predictors get one bin per distinct value.
    """
    predictor_window = Window.partitionBy("pos")
    value_window = predictor_window.orderBy("col")
    quantile = F.floor(
        _BINS
        * (F.sum("count").over(value_window) - F.col("count") / 2)
        / F.sum("count").over(predictor_window)
    )
    thresholds_df = (
        train_df.select(F.posexplode(F.array(_cast_to_float(predictors))))
        .groupBy("pos", "col")
        .count()
        .withColumn(
            "bin",
            F.when(F.count("*").over(predictor_window) > _BINS, quantile).otherwise(
                F.row_number().over(value_window)
            ),
        )
        .withColumns(
            {
                "next_bin": F.lead("bin").over(value_window),
                "border": (F.col("col") + F.lead("col").over(value_window)) / 2,
            }
        )
        .filter("bin < next_bin")
        .groupBy("pos")
        .agg(F.sort_array(F.collect_list("border")))
    )
    thresholds_by_index = dict(thresholds_df.collect())
    return {
        name: thresholds_by_index.get(index, [])
        for index, name in enumerate(predictors)
    }


def _encode_bins(thresholds: Mapping[str, Sequence[float]]) -> Column:
    """Encode each row's bin indices as a binary value with one byte per predictor."""

    def bucketize(rows: pa.Array) -> pa.Array:
        columns = rows.flatten().to_numpy(False).reshape(-1, len(thresholds)).T
        if np.isnan(columns).any():
            raise ValueError("a forest's predictors must not be null or NaN")
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds.values(), columns)
            ]
        )
        return pa.array([row.tobytes() for row in bins.astype(np.uint8)], pa.binary())

    return F.arrow_udf(bucketize, "binary")(F.array(_cast_to_float(thresholds)))


def _spread(df: DataFrame, row_count: int, partition_key: str) -> DataFrame:
    return df.repartition(row_count // _BLOCK_ROWS + 1, partition_key)


def _build_training_blocks(
    df: DataFrame,
    num_predictors: int,
    trees: Sequence[int],
    trunks: Mapping[int, _Nodes],
    bootstrap: bool = False,
) -> DataFrame:
    """Route the rows, or a bootstrap sample, through each tree's trunk and group them into blocks by subtree ``root``."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in trees:
                tree_batch = _draw_bootstrap_sample(batch, tree) if bootstrap else batch
                roots = np.ones(len(tree_batch), int)
                if tree in trunks:
                    roots = trunks[tree].descend(
                        _as_matrix(tree_batch["bins"], num_predictors), 1
                    )
                order = np.argsort(roots, kind="stable")
                roots, offsets = np.unique(roots[order], return_index=True)
                block = pa.ListArray.from_arrays(
                    [*offsets, len(tree_batch)],
                    tree_batch.take(order).to_struct_array(),
                )
                yield pa.record_batch(
                    {"tree": np.full(len(roots), tree), "root": roots, "block": block}
                )

    fields = "bins: binary, label: float, weight: byte" if bootstrap else "bins: binary"
    return df.mapInArrow(
        route_batches, f"tree long, root long, block array<struct<{fields}>>"
    )


def _draw_bootstrap_sample(examples: pa.RecordBatch, tree: int) -> pa.RecordBatch:
    """Return a tree's Poisson bootstrap sample. ``weight`` is the number of times each example was sampled."""
    weights = np.searchsorted(
        _POISSON_CDF, _splitmix64_hash(examples["draw"].to_numpy(), tree) / 2.0**64
    ).astype(np.int8)
    weighted = pa.record_batch(
        {"bins": examples["bins"], "label": examples["label"], "weight": weights}
    )
    return weighted.filter(weights > 0)


def _splitmix64_hash(*values: int | np.ndarray) -> np.ndarray:
    """Hash ``values`` deterministically to uniform 64-bit integers using the SplitMix64 mixing function."""
    state = np.zeros(1, np.uint64)
    for value in values:
        state = (
            state + np.asarray(value).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        )
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def _as_matrix(bins: pa.Array, num_predictors: int) -> np.ndarray:
    return np.frombuffer(b"".join(bins.to_numpy(False)), np.uint8).reshape(
        -1, num_predictors
    )
