"""Pack tokenised documents into fixed-length training sequences, splitting only documents that exceed that length.

Pieces are sorted by length and assigned round-robin to pools, so each pool approximates the corpus's length
distribution. Each pool is packed by an island-model grouping genetic algorithm. An epoch is one Spark stage, and the
following shuffle migrates each island's best packing to its neighbour. Islands need only the length histogram and
use seeded random number generators, so failed tasks can be retried safely.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    to_list_array,
    to_struct_array,
    expand_ranges,
    sizes_to_offsets,
)
from loantide.llm.columns import columns_except, select_id_and_text, apply_text_udf
from loantide.llm.genetic import Island
from loantide.llm.groups import number_rows
from loantide.llm.lineage import materialize
from loantide.llm.tokenizer import ENCODE_BYTES, Tokenizer

_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, token_ids: binary>>"
_PACKINGS_SCHEMA = "pool long, island long, packing array<int>"


@dataclass(frozen=True)
class SearchSettings:
    """Genetic search parameters. Each pool may waste part of one sequence, and its runtime is linear in its size."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 20
    seed: int = 0


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``token_ids`` as little-endian uint32
    values. Only a document's first piece may be shorter than ``capacity``. A null or empty text yields a single
    one-token piece. Every row is encoded regardless of its id. Other columns are ignored, and empty input yields
    empty output. Each text must fit in a single task's memory.
    """

    def encode_and_split(texts: list[bytes]) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx, piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        token_ids = pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers)
        pieces = to_struct_array(
            piece=piece_idx.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            token_ids=token_ids,
        )
        return to_list_array(pieces, sizes_to_offsets(piece_counts))

    return select_id_and_text(docs).select(
        "doc_id",
        F.inline_outer(apply_text_udf(encode_and_split, _PIECES_TYPE, ENCODE_BYTES)),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Existing ``sequence_id`` and ``offset`` columns are replaced. Every row is assigned exactly once, including
    duplicates. A sequence holds at most ``capacity`` tokens, contiguous from offset 0. No pool uses more sequences
    than best-fit decreasing would. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    The remaining columns are shuffled only once.
    """
    payload = F.struct(*columns_except(pieces, ["sequence_id", "offset"])).alias("row")
    length = F.col("length").cast("long").alias("length")
    pieces = materialize(
        pieces.select(
            "doc_id",
            "piece",
            length,
            payload,
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    histogram = dict(
        pieces.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    # A full-length piece gets its own sequence. The rest are keyed by length and row number within that length.
    num_full_pieces = histogram.pop(capacity, 0)
    layout = _search_layout(pieces.sparkSession, _Pools(histogram, capacity, search))
    numbered = number_rows(
        pieces.drop("row"), ["length"], ["doc_id", "piece"], "number", ties=["row_id"]
    )
    assignments = numbered.join(
        layout.hint("merge"), ["length", "number"], "left"
    ).select(
        "row_id",
        F.coalesce(F.col("bin") + num_full_pieces, "number").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )
    return pieces.join(assignments, "row_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.groupBy("sequence_id").agg(parts).withColumn("token_ids", token_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "token_ids", "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


class _Pools:
    """Partitions pieces into pools and runs the genetic search on each pool's islands."""

    def __init__(
        self, histogram: dict[int, int], capacity: int, search: SearchSettings
    ) -> None:
        self.capacity, self.search = capacity, search
        self.lengths = np.array(sorted(histogram, reverse=True), np.int64)
        self.first_ranks = sizes_to_offsets(
            [histogram[length] for length in self.lengths]
        )
        self.count = math.ceil(self.first_ranks[-1] / search.pool_size)

    def pieces(self, pool_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each piece in a pool and its index among all pieces of that length."""
        ranks = np.arange(pool_id, self.first_ranks[-1], self.count)
        length_idx = np.searchsorted(self.first_ranks, ranks, "right") - 1
        return self.lengths[length_idx], ranks - self.first_ranks[length_idx]

    def run_epoch(self, epoch: int, group: pa.Table) -> pa.Table:
        """Evolve one island's population and copy its best packing to the next island in the ring."""
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        island = self._island(pool_id, island_id, epoch)
        population = (
            self._packings(group) if epoch else island.found(self.search.population)
        )
        population = island.evolve(
            population, self.search.population, self.search.generations
        )
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % self.search.islands
        ]
        packings = pa.array(
            [packing.astype(np.int32) for packing in (*population, population[0])]
        )
        return pa.table(
            {
                "pool": [pool_id] * len(target_islands),
                "island": target_islands,
                "packing": packings,
            }
        )

    def lay_out(self, group: pa.Table) -> pa.Table:
        """Return the bin and offset of each piece in a pool, using the best packing across its islands."""
        pool_id = group["pool"][0].as_py()
        island, (lengths, row_numbers) = self._island(pool_id), self.pieces(pool_id)
        best = min(self._packings(group), key=island.cost)
        order = np.argsort(best, kind="stable")
        offsets = (
            sizes_to_offsets(lengths[order])[:-1]
            - sizes_to_offsets(island.fills(best))[best[order]]
        )
        bins = best[order] * self.count + pool_id
        return pa.table(
            {
                "length": lengths[order],
                "number": row_numbers[order],
                "bin": bins,
                "offset": offsets,
            }
        )

    def _island(self, pool_id: int, *seed_parts: int) -> Island:
        return Island(
            self.pieces(pool_id)[0],
            self.capacity,
            np.random.default_rng([self.search.seed, pool_id, *seed_parts]),
        )

    @staticmethod
    def _packings(group: pa.Table) -> list[np.ndarray]:
        """Return the group's packings, sorted so that results don't depend on shuffle order."""
        packings = (
            group["packing"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(group.num_rows, -1)
        )
        return sorted(packings, key=np.ndarray.tobytes)


def _search_layout(spark: SparkSession, pools: _Pools) -> DataFrame:
    num_islands = pools.search.islands
    # The rows are tiny but compute-heavy, so Spark must not size these partitions by data volume.
    num_partitions = max(
        1,
        min(pools.count * num_islands, 2 * spark.sparkContext.defaultParallelism),
        pools.count // 100,
    )

    def apply_per_group(df: DataFrame, keys: list[str], func, schema: str) -> DataFrame:
        return (
            df.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .applyInArrow(lambda group: func(group), schema)
        )

    packings = spark.range(pools.count * num_islands).selectExpr(
        f"id div {num_islands} AS pool", f"id % {num_islands} AS island"
    )
    for epoch in range(pools.search.epochs):
        packings = apply_per_group(
            packings,
            ["pool", "island"],
            partial(pools.run_epoch, epoch),
            _PACKINGS_SCHEMA,
        )
    return apply_per_group(
        packings,
        ["pool"],
        pools.lay_out,
        "length long, number long, bin long, offset long",
    )
