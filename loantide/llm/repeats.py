"""Exact byte-level substring deduplication using a content-partitioned suffix array.

A *window* is ``min_bytes`` consecutive bytes. Its *anchor* is a substring selected from the window's content alone,
as with minimizers. Consecutive windows with the same anchor form an *excerpt*, and all excerpts with the same anchor
form a *bucket*. Suffixes that share a window have equal anchors, so a bucket contains every subtree of the corpus's
interval tree that it touches, and buckets can be scanned independently.

Initially only digests are shuffled. Anchors that occur once are dropped, and identical excerpts are fetched only once.
A bucket with too many distinct excerpts, e.g. at the boundary of a very common passage, is split recursively using
longer anchors. In the base case the anchor is a whole window, whose excerpts differ only in their two context bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loantide.llm.arrays import GOLDEN_RATIO_64, to_struct_array, run_starts
from loantide.llm.columns import columns_except, with_struct_fields
from loantide.llm.groups import prefilter_by_keys, with_group_aggregates
from loantide.llm.interval_tree import (
    BOUNDARY_BYTE,
    Excerpt,
    Repeat,
    common_prefix,
    find_maximal_repeats,
)
from loantide.llm.lineage import Scratch, checkpoint_and_clean_shuffle, materialize
from loantide.llm.words import rolling_reduce, iter_text_chunks

# Each bucket split divides ``room``, the number of candidate anchor positions per window, by this factor.
_NARROWING = 14

_WINDOWS_PER_BATCH = 2**16
_ROWS_PER_BATCH = 2**15

_SPANS_SCHEMA = "digest binary, start long, length long"
_OCCURRENCES_SCHEMA = (
    f"{_SPANS_SCHEMA}, piece binary, open_left boolean, open_right boolean"
)

# Maps a bucket's excerpt digests and repeats to rows whose leading columns match ``_SPANS_SCHEMA``.
_ReportFn = Callable[[list[bytes], Iterable[Repeat]], Iterable[tuple]]


@dataclass(frozen=True)
class RepeatSettings:
    min_bytes: int = 400
    # Buckets with more distinct excerpts than this are split. Does not affect the result.
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.bucket_size) < 1:
            raise ValueError("min_bytes and bucket_size must be above zero")


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` UTF-8 bytes from ``text``, including the first occurrence.

    Repeats may overlap or occur within a single text, but never span texts. Adds ``n_bytes``, ``n_removed``, the
    merged ``removed`` ranges (``start``, ``stop``) and ``kept_bytes``, replacing existing columns with those names;
    other columns pass through. If a removal splits a character, its remaining bytes appear in ``text`` as U+FFFD.

    A null text is treated as empty and stays null. Ids don't affect the result and may be null or duplicated;
    duplicate rows count as repeats of each other. Empty input yields empty output. A task needs enough memory for
    several copies of a text.
    """
    with Scratch(docs.sparkSession) as scratch:
        spans = _scan_repeats(
            _pad_texts(docs), settings, _covered_spans, _SPANS_SCHEMA, scratch
        )
        spans = checkpoint_and_clean_shuffle(
            spans.groupBy("source").agg(
                F.collect_set(F.struct("start", "length")).alias("spans")
            )
        )
    df = docs.select(_source_key().alias("source"), F.struct("*").alias("row")).join(
        spans, "source", "left"
    )
    result_type = "n_bytes long, n_removed long, removed array<struct<start: long, stop: long>>, kept_bytes binary"
    df = with_struct_fields(
        df,
        F.arrow_udf(_remove_spans, result_type)(
            F.col("row.text").cast("binary"), "spans"
        ),
    )
    added_cols = StructType.fromDDL(result_type).names
    cleaned_text = F.when(
        F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    df = df.withColumn(
        "row", F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    )
    return df.select(
        *(f"row.{name}" for name in columns_except(docs, added_cols)), *added_cols
    )


def find_repeat_groups(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return one row per occurrence of a maximal repeat.

    The columns are ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``. Every repeated substring of
    ``min_bytes`` maps to a group: the longest enclosing string with the same occurrence count. A maximal repeat is
    therefore omitted only if all its windows belong to more frequent repeats. Together the occurrences cover exactly
    the bytes that ``remove_repeats`` removes, and nulls and duplicates are handled the same way.
    """
    texts = _pad_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        pieces = scratch.save(
            _scan_repeats(
                texts, settings, _iter_occurrences, _OCCURRENCES_SCHEMA, scratch
            )
        )
        chains = scratch.save(_merge_repeat_pieces(pieces))
        repeats = chains.where("NOT is_open").unionByName(
            _extend_chains(chains.where("is_open"), texts, scratch)
        )
        repeats = _with_location(repeats).withColumn(
            "repeat_id", F.md5(F.to_json(F.struct("first", "length")))
        )
        # Deduplicate: chains on either side of a more frequent passage extend to the same repeat.
        repeats = with_group_aggregates(
            repeats, ["repeat_id"], "place", {"chosen": F.min("piece")}
        ).where("piece = chosen")
        return materialize(
            repeats.selectExpr(
                "repeat_id",
                "length",
                "n_occurrences",
                "source.doc_id",
                "start - 1 AS start",
            )
        )


def _source_key() -> Column:
    """Build a row's join key. The text hash distinguishes rows with duplicate or null ids and avoids skew on them."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _with_location(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumn("place", F.struct("source", "start"))


def _pad_texts(docs: DataFrame) -> DataFrame:
    sentinel = F.lit(bytes([BOUNDARY_BYTE]))
    data = F.concat(sentinel, F.col("text").cast("binary"), sentinel)
    return docs.select(
        _source_key().alias("source"),
        data.alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )


def _scan_repeats(
    texts: DataFrame,
    settings: RepeatSettings,
    report: _ReportFn,
    schema: str,
    scratch: Scratch,
    room: int | None = None,
) -> DataFrame:
    """Apply ``report`` to all repeats in ``texts``. Each row has a ``source`` and a ``start`` offset in its ``data``."""
    room = room or (settings.min_bytes + 1) // 2
    texts = texts.where(F.length("data") >= settings.min_bytes + 2)
    locations = _find_shared_anchors(texts, settings.min_bytes, room)
    excerpts = scratch.save(_deduplicate_excerpts(locations, texts))

    is_oversized = (F.col("bucket_size") > settings.bucket_size) & F.lit(room > 1)
    scan = partial(
        _scan_buckets,
        settings.min_bytes,
        report,
        to_arrow_schema(StructType.fromDDL(schema)),
    )
    matches = (
        excerpts.where(~is_oversized)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(scan, schema)
    )
    oversized = excerpts.where(is_oversized).select(
        F.col("digest").alias("source"), "data", "copies"
    )
    if not oversized.isEmpty():
        split_matches = _scan_repeats(
            oversized.distinct(),
            settings,
            report,
            schema,
            scratch,
            max(1, room // _NARROWING),
        )
        matches = matches.unionByName(
            split_matches.withColumnRenamed("source", "digest")
        )

    locations = locations.select(
        "digest", "source", "offset", F.xxhash64("source", "offset").alias("spread")
    )
    occurrences = with_group_aggregates(
        locations,
        ["digest"],
        "spread",
        {},
        lambda digests: digests.join(matches, "digest"),
    )
    return occurrences.withColumn("start", F.col("start") + F.col("offset")).drop(
        "digest", "offset", "spread"
    )


def _find_shared_anchors(texts: DataFrame, min_bytes: int, room: int) -> DataFrame:
    """Return the locations of excerpts whose anchor occurs more than once."""
    passthrough_ddl = texts.select("source", "copies").schema.toDDL()
    schema = f"{passthrough_ddl}, offset int, size int, anchor int, bucket long, digest binary"
    with Scratch(texts.sparkSession) as scratch:
        locations = scratch.save(
            texts.mapInArrow(partial(_extract_excerpts, min_bytes, room), schema)
        )
        shared = with_group_aggregates(
            locations,
            ["bucket"],
            "source",
            {"total": F.sum("copies")},
            lambda buckets: buckets.where("total > 1"),
        )
        return checkpoint_and_clean_shuffle(shared.drop("total"))


def _deduplicate_excerpts(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct excerpt with its ``data``, ``copies`` and the number of distinct excerpts in its bucket."""
    first_location = F.min(F.struct("source", "offset", "size", "anchor")).alias(
        "first"
    )
    distinct = places.groupBy("bucket", "digest").agg(
        F.sum("copies").alias("copies"), first_location
    )
    fields = ["bucket", "digest", "copies", "bucket_size"]
    excerpts_by_source = (
        with_group_aggregates(
            distinct, ["bucket"], "digest", {"bucket_size": F.count("*")}
        )
        .groupBy("first.source")
        .agg(
            F.collect_list(
                F.struct(*fields, "first.anchor", "first.offset", "first.size")
            ).alias("wanted")
        )
    )

    def with_data(excerpt: Column) -> Column:
        data = F.substring("data", excerpt["offset"] + 1, excerpt["size"])
        return excerpt.withField("data", data).dropFields("offset", "size")

    # Force a sort-merge join: repetitive text compresses so well that its file size could wrongly trigger a broadcast.
    return (
        texts.hint("merge")
        .join(excerpts_by_source, "source")
        .select(F.inline(F.transform("wanted", with_data)))
    )


def _merge_repeat_pieces(pieces: DataFrame) -> DataFrame:
    """Merge a repeat's pieces from successive buckets into a chain. They overlap and share an occurrence pattern."""
    pieces = _with_location(pieces)
    # Pass piece-level attributes as group aggregates, so both joins need the same columns and reuse one shuffle.
    extent_aggs = {
        name: F.max(f"own_{name}") for name in ("length", "open_left", "open_right")
    }
    renamed = pieces.withColumnsRenamed({name: f"own_{name}" for name in extent_aggs})
    relative_location_hash = F.xxhash64(
        F.isnull("source.doc_id"), "source", F.col("start") - F.col("first.start")
    )
    piece_patterns = (
        with_group_aggregates(
            renamed, ["piece"], "place", {"first": F.min("place"), **extent_aggs}
        )
        .groupBy("piece", "first", *extent_aggs)
        .agg(
            F.count("*").alias("n_occurrences"),
            F.sum(relative_location_hash.cast("decimal(38, 0)")).alias("pattern"),
        )
    )
    pattern_keys = ["first.source", "n_occurrences", "pattern"]
    window_spec = Window.partitionBy(*pattern_keys).orderBy("first.start")
    stop = F.col("first.start") + F.col("length")
    chains = (
        piece_patterns.withColumn(
            "is_apart", F.col("first.start") > F.lag(stop).over(window_spec)
        )
        .withColumn("chain", F.count_if("is_apart").over(window_spec))
        .groupBy(*pattern_keys, "chain")
        .agg(
            F.min_by("piece", "first.start").alias("piece"),
            F.min("first").alias("first"),
            (F.max(stop) - F.min("first.start")).alias("length"),
            (
                F.min_by("open_left", "first.start")
                | F.max_by("open_right", "first.start")
            ).alias("is_open"),
        )
        .select("piece", "first", "length", "n_occurrences", "is_open")
    )
    chain_heads = with_group_aggregates(
        pieces.drop(*extent_aggs),
        ["piece"],
        "place",
        {},
        lambda groups: groups.join(chains, "piece"),
    )
    return chain_heads.drop("place")


def _extend_chains(chains: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Extend chains that border a more frequent passage by comparing each occurrence with the first."""
    # Few texts contain such a chain, so prefilter to avoid shuffling the rest.
    texts = (
        prefilter_by_keys(texts.select("source", "data"), chains, "source")
        .dropDuplicates(["source"])
        .hint("merge")
    )
    pairs = chains.groupBy("source", F.col("first.source").alias("model")).agg(
        F.collect_set(
            F.struct("piece", "start", F.col("first.start").alias("model_start"))
        ).alias("starts")
    )
    ref_texts = texts.toDF("model", "model_data")
    pairs = with_group_aggregates(
        pairs, ["model"], "source", {}, lambda groups: groups.join(ref_texts, "model")
    )
    match_udf = F.arrow_udf(
        _compute_match_lengths, "array<struct<piece: binary, back: long, ahead: long>>"
    )
    match_lengths = (
        pairs.join(texts, "source")
        .select(F.inline(match_udf("data", "model_data", "starts")))
        .groupBy("piece")
    )
    match_lengths = scratch.save(
        match_lengths.agg(F.min("back").alias("back"), F.min("ahead").alias("ahead"))
    )
    extended_cols = {
        "start": F.col("start") - F.col("back"),
        "first": F.col("first").withField(
            "start", F.col("first.start") - F.col("back")
        ),
        "length": F.col("back") + F.col("ahead"),
    }
    joined = with_group_aggregates(
        _with_location(chains),
        ["piece"],
        "place",
        {},
        lambda groups: groups.join(match_lengths, "piece"),
    )
    return joined.withColumns(extended_cols).select(chains.columns)


def _find_anchor_runs(
    data: bytes, min_bytes: int, room: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets in ``data`` of each excerpt's first window and of its anchor.

    A window's anchor starts at the position, among its first ``room``, whose next few bytes have the smallest hash.
    """
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    unused_bits = np.uint64(8 * max(0, 7 - min_bytes + room))
    offset_mask = np.uint64(2**32 - 1)
    anchors = np.empty(len(data) - min_bytes - 1, np.int32)
    for start in range(0, len(anchors), _WINDOWS_PER_BATCH):
        stop = min(start + _WINDOWS_PER_BATCH, len(anchors))
        sort_keys = (
            words[start + 1 : stop + room] << unused_bits
        ) * GOLDEN_RATIO_64 & ~offset_mask
        sort_keys |= np.arange(start + 1, stop + room, dtype=np.uint64)
        anchors[start:stop] = rolling_reduce(sort_keys, room, np.minimum) & offset_mask
    first_windows = run_starts(anchors)
    return first_windows + 1, anchors[first_windows]


def _extract_excerpts(
    min_bytes: int, room: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = min_bytes - room + 1
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["data"]):
            bounds = []
            for text_idx, data in enumerate(texts):
                first_windows, anchors = _find_anchor_runs(data, min_bytes, room)
                stops = np.append(first_windows[1:] + min_bytes, len(data))
                bounds.append(
                    np.array(
                        [
                            np.full(len(first_windows), text_idx),
                            first_windows - 1,
                            stops,
                            anchors,
                        ],
                        np.int32,
                    )
                )
            bounds = np.concatenate(bounds, axis=1)
            for chunk_start in range(0, bounds.shape[1], _ROWS_PER_BATCH):
                text_indices, offsets, stops, anchors = chunk = bounds[
                    :, chunk_start : chunk_start + _ROWS_PER_BATCH
                ]
                records = chunk.T.tolist()
                buckets = [
                    xxh3_64_intdigest(texts[idx][anchor : anchor + anchor_bytes])
                    for idx, _, _, anchor in records
                ]
                yield pa.record_batch(
                    {
                        "source": batch["source"][rows].take(text_indices),
                        "copies": batch["copies"][rows].take(text_indices),
                        "offset": offsets,
                        "size": stops - offsets,
                        "anchor": anchors - offsets,
                        "bucket": np.array(buckets, np.uint64).view(np.int64),
                        "digest": [
                            xxh3_128_digest(texts[idx][start:stop], room)
                            for idx, start, stop, _ in records
                        ],
                    }
                )


def _scan_buckets(
    min_bytes: int,
    report: _ReportFn,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = ("bucket", "digest", *Excerpt._fields)
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_numpy(False).tolist() for name in columns))
    )
    output_rows = []
    for _, bucket in groupby(rows, itemgetter(0)):
        # Deduplicate by digest, since duplicate input rows each produce the same excerpts.
        excerpts = {row[1]: Excerpt(*row[2:]) for row in bucket}
        output_rows += report(
            list(excerpts), find_maximal_repeats(list(excerpts.values()), min_bytes)
        )
        if len(output_rows) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)
            output_rows = []
    if output_rows:
        yield pa.record_batch(list(zip(*output_rows)), schema=schema)


def _iter_occurrences(
    digests: list[bytes], repeats: Iterable[Repeat]
) -> Iterator[tuple]:
    for length, occurrences, open_left, open_right in repeats:
        piece_id = xxh3_128_digest(
            repr((min((digests[idx], start) for idx, start in occurrences), length))
        )
        yield from (
            (digests[idx], start, length, piece_id, open_left, open_right)
            for idx, start in occurrences
        )


def _covered_spans(digests: list[bytes], repeats: Iterable[Repeat]) -> Iterator[tuple]:
    occurrences = sorted(
        (idx, start, repeat.length)
        for repeat in repeats
        for idx, start in repeat.occurrences
    )
    for idx, group in groupby(occurrences, itemgetter(0)):
        yield from (
            (digests[idx], start, stop - start)
            for start, stop in _runs(span[1:] for span in group)
        )


def _runs(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ``(start, length)`` spans, already sorted by start, into ``[start, stop]`` runs."""
    runs = []
    for start, length in spans:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + length)
        else:
            runs.append([start, start + length])
    return runs


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    sizes, removed, cleaned_texts = [], [], []
    for rows, chunk in iter_text_chunks(texts):
        for text, text_spans in zip(chunk, spans[rows].to_pylist()):
            runs = _runs(
                sorted((span["start"] - 1, span["length"]) for span in text_spans or ())
            )
            bounds = [0, *(bound for run in runs for bound in run), len(text)]
            sizes.append(len(text))
            removed.append(list(map(tuple, runs)))
            cleaned_texts.append(
                b"".join(
                    text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
    return to_struct_array(
        n_bytes=pa.array(sizes, pa.int64()),
        n_removed=pa.array(
            [size - len(cleaned) for size, cleaned in zip(sizes, cleaned_texts)],
            pa.int64(),
        ),
        removed=pa.array(
            removed, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        ),
        kept_bytes=pa.array(cleaned_texts, pa.binary()),
    )


def _compute_match_lengths(
    texts: pa.Array, models: pa.Array, starts: pa.Array
) -> pa.Array:
    """Count matching bytes backward and forward from each pair of offsets in a text and its reference in ``models``."""

    def match_length(
        left: bytes, left_start: int, right: bytes, right_start: int
    ) -> int:
        size = 1024
        while (
            matched := common_prefix(
                left[left_start : left_start + size],
                right[right_start : right_start + size],
            )
        ) == size:
            size *= 2
        return matched

    results = []
    for text, ref_text, start_pairs in zip(texts, models, starts):
        text = text.as_py()[1:-1]
        ref_text = ref_text.as_py()[1:-1]
        reversed_text = text[::-1]
        reversed_ref = ref_text[::-1]
        results.append([])
        for piece_id, start, ref_start in (
            pair.values() for pair in start_pairs.as_py()
        ):
            backward_length = match_length(
                reversed_text,
                len(text) - start + 1,
                reversed_ref,
                len(ref_text) - ref_start + 1,
            )
            results[-1].append(
                (
                    piece_id,
                    backward_length,
                    match_length(text, start - 1, ref_text, ref_start - 1),
                )
            )
    return pa.array(
        results,
        pa.list_(
            pa.struct({"piece": pa.binary(), "back": pa.int64(), "ahead": pa.int64()})
        ),
    )
