"""Align two tokenizations of the same text, to transfer labels or logits between tokenizers.

Each text is split into byte ranges regardless of token boundaries. Each range is encoded independently, along with any
words it partially overlaps, and yields a fragment (see ``fragments``). A tree reduction merges a long text's fragments.

A *link* is a pair of an A token and a B token whose bytes overlap. It is assigned to the range in which the earlier of
the two ends, so links never need to be merged across ranges.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    run_starts,
    slice_by_weight,
)
from loantide.llm.columns import select_id_and_text
from loantide.llm.fragments import (
    COUNTS,
    FRAGMENT_TYPE,
    PARTS,
    reduce_tree,
    finalize_groups,
)
from loantide.llm.lineage import Scratch, materialize
from loantide.llm.tokenizer import Tokenizer
from loantide.llm.words import CHUNK_BYTES, to_utf8_bytes, iter_text_chunks

_ROW_KEYS = ["row_key", "doc_id"]
_PAIR_KEYS = ["a_id", "b_id"]

# ``chunk`` is the range's index, ``chunks`` is the number of ranges in its text, and ``size`` is its length in bytes.
_RANGE_SCHEMA = "row_key long, doc_id long, chunk int, chunks int, size int"
# ``a`` and ``b`` hold the packed ids of tokens overlapping the range. ``stops`` has one byte per token end boundary.
_TOKENS_SCHEMA = "a binary, b binary, stops binary, faithful boolean"

_ENCODE_BYTES = 2**21
_BYTES_PER_TASK = 2**25

# Keep row groups small: rows are large, and readers load a whole row group into memory.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2**24)}

# Boundary bit flags. Each range ends with a sentinel boundary that terminates tokens extending past the range.
_A_ENDS, _B_ENDS, _BEYOND = 1, 2, 4

_TokenizerPair = tuple[Tokenizer, Tokenizer]
# The vocabulary size of each tokenizer. After encoding, tasks need no other tokenizer state.
_VocabSizes = tuple[int, int]


@dataclass(frozen=True)
class AlignmentSettings:
    """Performance tuning options. These do not affect the result."""

    chunk_bytes: int = 2**15
    fan_in: int = 8
    # Maximum number of pair counts to broadcast. Less frequent pairs use a shuffle join.
    broadcast_pairs: int = 2**21

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or self.fan_in < 2:
            raise ValueError(
                "a chunk needs a byte, and a node of the tree two children"
            )


class TokenAlignment:
    """Alignment of tokenizers ``a`` and ``b`` over documents (``doc_id``, ``text``), each prefixed with one space.

    Both tokenizers must be lossless. Texts are encoded once, on construction, and the tokens are materialized.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes. Ids may be null
    or duplicated: every row is processed and gets a unique ``row_key``, the join key for the results. Other columns
    are ignored, and empty input produces empty output. Each text, and later its serialized groups, must fit in a task.
    """

    def __init__(
        self,
        docs: DataFrame,
        a: Tokenizer,
        b: Tokenizer,
        settings: AlignmentSettings = AlignmentSettings(),
    ) -> None:
        if not (a.keeps_every_byte and b.keeps_every_byte):
            raise ValueError(
                "only tokenizers that keep every byte of a text can be aligned"
            )
        self._sizes = (len(a.token_sizes()), len(b.token_sizes()))
        self._settings = settings
        split = partial(_split_into_ranges, (a, b), settings.chunk_bytes)
        encode = partial(_encode_ranges, (a, b))
        # Keys are generated in the task that writes them, so a task retry can't assign two keys to one row.
        sized_df = select_id_and_text(docs).withColumn(
            "size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1
        )
        keyed_cols = F.monotonically_increasing_id().alias("row_key"), "doc_id", "text"
        short_df = sized_df.filter(F.col("size") <= settings.chunk_bytes).select(
            *keyed_cols
        )
        long_df = sized_df.filter(F.col("size") > settings.chunk_bytes).select(
            *keyed_cols
        )
        long_df = long_df.withColumn("row_key", F.bitwise_not("row_key"))

        self._short = _materialize_tokens(
            short_df, lambda batches: encode(split(batches))
        )
        with Scratch(docs.sparkSession) as scratch:
            ranges_df = scratch.save(
                long_df.mapInArrow(split, f"{_RANGE_SCHEMA}, lead int, context binary")
            )
            self._most_chunks, total_bytes = ranges_df.agg(
                F.zeroifnull(F.max("chunks")), F.zeroifnull(F.sum("size"))
            ).first()
            n_partitions = max(
                total_bytes // _BYTES_PER_TASK,
                docs.sparkSession.sparkContext.defaultParallelism,
            )
            long_df = _materialize_tokens(
                ranges_df.repartition(n_partitions, "row_key", "chunk"), encode
            )
        # If any range fails to round-trip, drop the tokens for its entire text.
        self._spoilt = long_df.filter("NOT faithful").select(_ROW_KEYS).distinct()
        self._long = long_df.join(self._spoilt, "row_key", "left_anti")

    def groups(self) -> DataFrame:
        """Return each row's token, group and link counts, and its ``groups`` serialized as ``a1,a2|b1;a3|b2,b3``.

        A group ends at each boundary shared by both tokenizers. Use ``fragments.parse_token_groups`` to get lists.
        """
        fan_in = self._settings.fan_in
        schema = f"row_key long, doc_id long, chunk int, fragment {FRAGMENT_TYPE}"
        trees = [(self._short.unionByName(self._long.filter("chunks = 1")), 0)]
        max_leaves = 1
        while max_leaves < self._most_chunks:
            trees.append(
                (
                    self._long.filter(
                        F.col("chunks").between(max_leaves + 1, max_leaves * fan_in)
                    ),
                    len(trees),
                )
            )
            max_leaves *= fan_in
        build_leaves = partial(_build_fragments, self._sizes)
        roots = (
            reduce_tree(df.mapInArrow(build_leaves, schema), _ROW_KEYS, fan_in, height)
            for df, height in trees
        )
        fragment = F.col("fragment")
        aligned_df = reduce(DataFrame.union, roots).select(
            *_ROW_KEYS,
            *(fragment[name].alias(name) for name in COUNTS),
            finalize_groups(fragment).alias("groups"),
        )
        return aligned_df.union(
            self._spoilt.select(*_ROW_KEYS, *(F.lit(0) for _ in COUNTS), F.lit(""))
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Corpus-wide link counts per (``a_id``, ``b_id``). ``is_best`` flags the top count per B id, ties included."""
        tokens_df = self._short.unionByName(self._long)
        links_df = tokens_df.mapInArrow(
            partial(_count_links, self._sizes, False), "a_id int, b_id int, n long"
        )
        counts_df = links_df.groupBy(_PAIR_KEYS).agg(F.sum("n").alias("count"))
        return materialize(
            counts_df.withColumn(
                "is_best",
                F.col("count") == F.max("count").over(Window.partitionBy("b_id")),
            )
        )

    def link_scores(self) -> DataFrame:
        """Score each row with tokens: ``n_best`` counts its best links; ``count_sum`` sums every link's pair count."""
        counts_df = self.pair_counts
        tokens_df = self._short.unionByName(self._long)
        schema = "row_key long, a_id int, b_id int, n long"
        links_df = tokens_df.mapInArrow(
            partial(_count_links, self._sizes, True), schema
        )
        # At most ``broadcast_pairs`` pairs can exceed this share of the links. The rest are too rare to cause skew.
        total_links = counts_df.agg(F.sum("count")).first()[0]
        frequent_df = counts_df.filter(
            F.col("count") * float(self._settings.broadcast_pairs) > F.lit(total_links)
        )

        best_links = F.col("n") * F.col("is_best").cast("long")
        weighted_count = F.col("n") * F.col("count")
        # Aggregate each row's frequent links under a dummy join key that never matches, salted by row to avoid skew.
        is_rare = F.isnull("count")
        salt = F.hash("row_key")
        join_keys = F.when(is_rare, F.col("a_id")).otherwise(-1), F.when(
            is_rare, F.col("b_id")
        ).otherwise(salt)
        return (
            links_df.join(F.broadcast(frequent_df), _PAIR_KEYS, "left")
            .groupBy(
                "row_key",
                *(key.alias(name) for name, key in zip(_PAIR_KEYS, join_keys)),
            )
            .agg(
                F.sum("n").alias("n"),
                F.sum(best_links).alias("best"),
                F.sum(weighted_count).alias("summed"),
            )
            .join(counts_df, _PAIR_KEYS, "left")
            .groupBy("row_key")
            .agg(
                F.sum(F.coalesce("best", best_links)),
                F.sum(F.coalesce("summed", weighted_count)),
            )
            .toDF("row_key", "n_best", "count_sum")
        )


class _TokenStream(NamedTuple):
    """One tokenizer's ``ids``, a mask of the boundaries where a token ``ends``, and the token count ``before`` each."""

    ids: np.ndarray
    ends: np.ndarray
    before: np.ndarray


class _TokenBoundaries:
    """Tokens and boundaries for a batch of ranges. Range ``i`` covers boundaries ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, n_ids: _VocabSizes, ranges: pa.RecordBatch) -> None:
        self.kinds = np.frombuffer(b"".join(to_utf8_bytes(ranges["stops"])), np.uint8)
        self.offsets = sizes_to_offsets(pc.binary_length(ranges["stops"]).to_numpy())
        self.sides = []
        for name, vocab_size, flag in zip("ab", n_ids, (_A_ENDS, _B_ENDS)):
            ids = np.frombuffer(
                b"".join(to_utf8_bytes(ranges[name])), _token_id_dtype(vocab_size)
            )
            ends = self.kinds & flag > 0
            self.sides.append(_TokenStream(ids, ends, sizes_to_offsets(ends)))


def _materialize_tokens(
    df: DataFrame, encode: Callable[..., Iterator[pa.RecordBatch]]
) -> DataFrame:
    return materialize(
        df.mapInArrow(encode, f"{_RANGE_SCHEMA}, {_TOKENS_SCHEMA}"), **_PARQUET_OPTIONS
    )


def _token_id_dtype(n_ids: int) -> str:
    return "<u2" if n_ids <= 2**16 else "<u4"


def _split_into_ranges(
    tokenizers: _TokenizerPair, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into byte ranges. ``context`` extends each to word boundaries, starting ``lead`` bytes earlier."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _ENCODE_BYTES):
            row_indices, range_metadata, contexts = [], [], []
            for row_index, text in enumerate(texts):
                text = text and b" " + text
                bounds = [
                    (0, 0, 0),
                    *_find_split_points(tokenizers, text, chunk_bytes),
                    (len(text),) * 3,
                ]
                for chunk, (
                    (context_start, start, _),
                    (_, stop, context_stop),
                ) in enumerate(itertools.pairwise(bounds)):
                    row_indices.append(row_index)
                    range_metadata.append(
                        (chunk, len(bounds) - 1, stop - start, start - context_start)
                    )
                    contexts.append(text[context_start:context_stop])
            columns = {
                name: batch[name][row_slice].take(row_indices) for name in _ROW_KEYS
            }
            columns |= dict(
                zip(
                    ("chunk", "chunks", "size", "lead"),
                    np.array(range_metadata, np.int32).T,
                )
            )
            yield pa.record_batch(columns | {"context": contexts})


def _find_split_points(
    tokenizers: _TokenizerPair, text: bytes, chunk_bytes: int
) -> list[list[int]]:
    """Return ``[previous word start, offset, next word start]`` every ``chunk_bytes``. Longer words are not split."""
    if len(text) <= chunk_bytes:
        return []
    text_offsets = np.array([0, len(text)])
    is_word_start = np.logical_and(
        *(tokenizer.word_starts(text, text_offsets) for tokenizer in tokenizers)
    )
    is_word_start[text_offsets] = True
    starts = np.flatnonzero(is_word_start)
    splits = np.arange(chunk_bytes, len(text), chunk_bytes)
    prev_starts = starts[np.searchsorted(starts, splits, "right") - 1]
    next_starts = starts[np.searchsorted(starts, splits)]
    return np.column_stack([prev_starts, splits, next_starts])[
        next_starts - prev_starts <= chunk_bytes
    ].tolist()


def _encode_ranges(
    tokenizers: _TokenizerPair, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, contexts in iter_text_chunks(
            batch["context"], _ENCODE_BYTES + len(batch)
        ):
            ranges, (is_lossless, encoded) = batch[row_slice], _encode_lossless(
                tokenizers, contexts
            )
            context_offsets = sizes_to_offsets(
                np.array(list(map(len, contexts))) * is_lossless
            )
            starts = context_offsets[:-1] + ranges["lead"].to_numpy() * is_lossless
            ends = starts + ranges["size"].to_numpy() * is_lossless
            flags, token_cols = np.zeros(context_offsets[-1] + 1, np.uint8), {}
            for name, flag, (ids, token_offsets) in zip(
                "ab", (_A_ENDS, _B_ENDS), encoded
            ):
                flags[token_offsets] |= flag
                overlapping = zip(
                    np.searchsorted(token_offsets, starts, "right") - 1,
                    np.searchsorted(token_offsets, ends),
                )
                token_cols[name] = [
                    ids[first:stop].tobytes() for first, stop in overlapping
                ]
            sentinels = (flags[ends] ^ (_A_ENDS | _B_ENDS | _BEYOND)).tolist()
            range_flags = (
                flags[start + 1 : end + 1].tobytes().translate(None, b"\0")
                for start, end in zip(starts, ends)
            )
            token_cols |= {
                "stops": [
                    packed + bytes([sentinel])
                    for packed, sentinel in zip(range_flags, sentinels)
                ],
                "faithful": is_lossless,
            }
            metadata = ranges.drop_columns(["lead", "context"])
            yield pa.record_batch(
                dict(zip(metadata.column_names, metadata.columns)) | token_cols
            )


def _encode_lossless(
    tokenizers: _TokenizerPair, texts: list[bytes]
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a mask of the texts both tokenizers round-trip, and each tokenizer's ids and byte offsets for them."""
    encoded = [tokenizer.encode_stretches(texts) for tokenizer in tokenizers]
    is_lossless = np.ones(len(texts), bool)
    for tokenizer, (ids, offsets) in zip(tokenizers, encoded):
        decoded = _concat_by_offsets(tokenizer.token_bytes().take(ids), offsets)
        is_lossless &= pc.equal(decoded, pa.array(texts, decoded.type)).to_numpy(False)
    sides = []
    for token_sizes, (ids, offsets) in zip(
        (tokenizer.token_sizes() for tokenizer in tokenizers), encoded
    ):
        ids = ids[is_lossless.repeat(np.diff(offsets))]
        sides.append(
            (
                ids.astype(_token_id_dtype(len(token_sizes))),
                sizes_to_offsets(token_sizes.take(ids)),
            )
        )
    return is_lossless, sides


def _concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate ``strings[offsets[i]:offsets[i + 1]]`` for each ``i``, without copying the string data."""
    _, value_offsets, data = strings.buffers()
    value_offsets = pa.py_buffer(
        np.frombuffer(value_offsets, np.int64, len(strings) + 1)[offsets]
    )
    return pa.Array.from_buffers(
        strings.type, len(offsets) - 1, [None, value_offsets, data]
    )


def _iter_token_boundaries(
    n_ids: _VocabSizes, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, _TokenBoundaries]]:
    for batch in batches:
        for row_slice in slice_by_weight(batch["size"].to_numpy() + 1, CHUNK_BYTES):
            yield batch[row_slice], _TokenBoundaries(n_ids, batch[row_slice])


def _build_fragments(
    n_ids: _VocabSizes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Entry 4 * id + k serializes a token: k = 0 mid-group, 1 last on side A, 2 last on side B, 3 deferred to next range.
    token_ids = range(max(n_ids))
    token_strings = pa.array(
        [sep and f"{token_id}{sep}" for token_id in token_ids for sep in (*",|;", "")],
        pa.large_string(),
    )
    for ranges, boundaries in _iter_token_boundaries(n_ids, batches):
        is_group_end = boundaries.kinds == _A_ENDS | _B_ENDS
        is_sentinel = boundaries.kinds >= _BEYOND
        # Each group is serialized as its A tokens followed by its B tokens.
        group_indices, group_starts = sizes_to_offsets(
            is_group_end | is_sentinel
        ), np.append(0, np.flatnonzero(is_group_end | is_sentinel) + 1)
        a_offsets, b_offsets = (
            side.before.take(group_starts) for side in boundaries.sides
        )
        string_indices = np.empty(a_offsets[-1] + b_offsets[-1], np.int32)
        for end_code, side, other_offsets in zip(
            (1, 2), boundaries.sides, (b_offsets, a_offsets[1:])
        ):
            ends = np.flatnonzero(side.ends)
            sep_codes = np.uint8(end_code) * is_group_end + np.uint8(3) * is_sentinel
            positions = np.arange(len(ends)) + other_offsets.take(
                group_indices.take(ends)
            )
            string_indices[positions] = 4 * side.ids.astype(np.int32) + sep_codes.take(
                ends
            )

        # A range's last group is its open suffix. If it has more than one group, the first is its open prefix.
        bounds = 2 * group_indices[boundaries.offsets, None]
        half_group_offsets = np.hstack(
            [np.minimum(bounds[:-1] + [0, 1, 2], bounds[1:] - 2), bounds[1:] - [2, 1]]
        )
        half_group_offsets = np.append(half_group_offsets, bounds[-1])
        parts = _concat_by_offsets(
            token_strings.take(string_indices),
            a_offsets[(half_group_offsets + 1) // 2]
            + b_offsets[half_group_offsets // 2],
        )
        part_indices = np.arange(len(parts)).reshape(-1, len(PARTS)).T
        fields = {
            name: parts.take(indices).cast(pa.string())
            for name, indices in zip(PARTS, part_indices)
        }
        starts, sentinel_indices = boundaries.offsets[:-1], boundaries.offsets[1:] - 1
        counts = [
            prefix_sum[sentinel_indices] - prefix_sum[starts]
            for prefix_sum in (
                *(side.before for side in boundaries.sides),
                group_indices,
            )
        ]
        fields |= dict(zip(COUNTS, [*counts, sentinel_indices - starts]))
        yield ranges.select([*_ROW_KEYS, "chunk"]).append_column(
            "fragment", to_struct_array(**fields)
        )


def _count_links(
    n_ids: _VocabSizes, per_row: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count links by token id pair: per range if ``per_row`` is set, otherwise per batch of ranges."""
    id_bits = max(n_ids).bit_length()
    for ranges, boundaries in _iter_token_boundaries(n_ids, batches):
        a_ids, b_ids = (
            np.append(side.ids, side.ids.dtype.type(0)).take(side.before[:-1])
            for side in boundaries.sides
        )
        key_dtype = np.min_scalar_type(
            ((len(ranges) if per_row else 1) << 2 * id_bits) - 1
        )
        keys = a_ids.astype(key_dtype) << id_bits | b_ids
        if per_row:
            keys |= (
                (np.arange(len(ranges)) << 2 * id_bits)
                .astype(key_dtype)
                .repeat(np.diff(boundaries.offsets))
            )
        keys = np.sort(np.delete(keys, boundaries.offsets[1:] - 1))
        starts = run_starts(keys)
        counts, keys = np.diff(starts, append=len(keys)), keys.take(starts).astype(
            np.int64
        )
        a_ids, b_ids = (
            (packed & 2**id_bits - 1).astype(np.int32)
            for packed in (keys >> id_bits, keys)
        )
        links = {"a_id": a_ids, "b_id": b_ids, "n": counts}
        yield pa.record_batch(
            {"row_key": ranges["row_key"].take(keys >> 2 * id_bits)} | links
            if per_row
            else links
        )
