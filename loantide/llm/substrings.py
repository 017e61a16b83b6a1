"""Remove passages that duplicate an earlier document, using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one word n-gram from every window of ``min_words`` words
   as its anchor. Identical windows select the same anchor.
2. Documents are joined on their anchors. Each anchor is paired only with its earliest occurrence, so the number of
   seeds is linear, not quadratic, in the number of documents that share a passage.
3. The source page around each seed is joined to the later document, and the match is extended word by word in both
   directions. Matches that reach ``min_words`` are merged into maximal repeats.
4. A window that differs from the earliest occurrence of its anchor may still match another one. These few unresolved
   windows are joined again on the hash of the whole window, so that no match is missed.

The texts are shuffled once, and all steps that need them reuse that shuffle.

A word's ``place`` is its index in its text plus the text's base position, a large multiple of its checksum. This
distinguishes rows that have the same id but different texts.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    to_list_array,
    to_struct_array,
    span_coverage_mask,
    first_occurrence_indices,
    flatten,
    mix64,
    run_starts,
    segment_sum,
)
from loantide.llm.columns import (
    columns_except,
    select_id_and_text,
    quoted,
    with_struct_fields,
)
from loantide.llm.groups import with_group_aggregates
from loantide.llm.lineage import checkpoint_and_clean_shuffle
from loantide.llm.words import (
    VERBATIM,
    Words,
    to_utf8_bytes,
    hash_ngrams,
    rolling_reduce,
    iter_text_chunks,
)

# Number of anchor rows a task buffers and combines map-side before sending them to the shuffle.
_COMBINED_ROWS = 2**20

_ANCHORS_SCHEMA = "anchor long, doc_id long, place long"
_SOURCE_SCHEMA = "source_id long, source_place long"
_OUTPUT_COLUMNS = ["n_words", "n_removed", "repeats"]
_DEDUP_RESULT_SCHEMA = """
    text string, n_words long, n_removed long,
    repeats array<struct<start: long, length: long, source_id: long, source_start: long>>
"""


@dataclass(frozen=True)
class _Lengths:
    """Lengths in words of a window (the minimum repeat), an anchor, a flank (window minus anchor) and a page."""

    window: int
    anchor: int
    flank: int
    page: int


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove from each ``text`` every passage of at least ``min_words`` words found in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input rather than the
    deduplicated text. Each word is removed with its trailing whitespace; all other bytes are preserved. Repeats
    within a single document are kept. ``anchor_words``, by default half of ``min_words``, trades the number of
    anchors against the number of false-positive seeds and does not affect the result.

    Every row and column is returned. ``n_words`` (before removal), ``n_removed`` and ``repeats`` are added, replacing
    any columns with those names. Each repeat has a ``start`` and ``length`` in words, and the ``source_id`` and
    ``source_start`` of its earlier occurrence. A null text stays null and has no words. Rows with a null id keep
    their text and are never used as sources. Rows that share an id are processed independently and are not
    deduplicated against each other. Empty input gives empty output. A text must fit into one task.
    """
    anchor_words = (min_words + 1) // 2 if anchor_words is None else anchor_words
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor needs from one to min_words words")
    # The page length is a power of two so that each text's base position falls on a page boundary.
    lengths = _Lengths(
        min_words,
        anchor_words,
        min_words - anchor_words,
        2 ** (4 * min_words).bit_length(),
    )
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")

    def map_and_combine(df: DataFrame, map_fn: Callable, schema: str) -> DataFrame:
        # Sort so that a retried task picks the same leaders.
        sorted_df = df.sortWithinPartitions("doc_id")
        return sorted_df.mapInArrow(
            lambda batches: _combine_within_partition(map_fn(batches, lengths)),
            f"{schema}, {_SOURCE_SCHEMA}",
        )

    seeds = checkpoint_and_clean_shuffle(
        _pair_with_earliest(
            map_and_combine(texts, _extract_anchors, _ANCHORS_SCHEMA), ["anchor"]
        )
        .withColumn(
            "page", F.col("source_place") - F.col("source_place") % lengths.page
        )
        .groupBy("doc_id", "source_id", "page")
        .agg(F.collect_set(F.struct("place", "source_place")).alias("seeds"))
    )
    with_pages = texts.join(
        _fetch_source_pages(texts, seeds, lengths), "doc_id", "left"
    )
    matches = map_and_combine(
        with_pages,
        _extend_seeds,
        f"{_ANCHORS_SCHEMA}, window long, places array<long>, length long",
    )
    spans = (
        _pair_with_earliest(matches, ["window", "anchor"])
        .filter("source_id < doc_id")
        .withColumn("place", F.explode("places"))
        .groupBy("doc_id")
        .agg(
            F.collect_set(
                F.struct("place", "length", "source_id", "source_place")
            ).alias("spans")
        )
    )

    full_rows = select_id_and_text(
        docs,
        F.struct(*columns_except(docs, ["doc_id", "text", *_OUTPUT_COLUMNS])).alias(
            "others"
        ),
    )
    # Rows with a null id bypass the join, which would send them all to one task.
    with_id = full_rows.filter("doc_id IS NOT NULL").join(spans, "doc_id", "left")
    without_id = full_rows.filter("doc_id IS NULL").withColumn(
        "spans", F.lit(None).cast(dict(spans.dtypes)["spans"])
    )
    input_columns = [
        quoted(name) for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    # Spark keeps the aliases of a union's first branch, which would stop that branch from reusing the texts' shuffle.
    return (
        _apply_span_removal(without_id)
        .union(_apply_span_removal(with_id))
        .select(*input_columns, *_OUTPUT_COLUMNS)
    )


def _apply_span_removal(df: DataFrame) -> DataFrame:
    deduplicated = with_struct_fields(
        df.withColumnRenamed("text", "uncut"),
        F.arrow_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)("uncut", "spans"),
    )
    return deduplicated.select(
        "doc_id",
        F.coalesce("text", "uncut").alias("text"),
        "others.*",
        *_OUTPUT_COLUMNS,
    )


def _pair_with_earliest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Set each row's source to the earliest occurrence of its key, and drop that earliest occurrence.

    ``_combine_within_partition`` has already linked the occurrences within a task to their local earliest row, the
    leader. Only leaders are grouped by key, and each one's source is then propagated to its followers. This avoids
    skew, as no key collects more than one row per task.
    """
    leader_window = Window.partitionBy(*keys, "source_id").orderBy("doc_id", "place")
    leader_window = leader_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    paired = df.withColumns(
        {
            "leader": F.coalesce("source_id", "doc_id"),
            "source_id": F.coalesce("source_id", F.first("doc_id").over(leader_window)),
            "source_place": F.coalesce(
                "source_place", F.first("place").over(leader_window)
            ),
        }
    ).filter("source_id != doc_id OR source_place != place")
    follower_window = Window.partitionBy(*keys, "leader").orderBy(
        "source_id", "source_place"
    )
    source_columns = {
        name: F.first(name).over(follower_window)
        for name in ("source_id", "source_place")
    }
    return paired.withColumns(source_columns).drop("leader")


def _fetch_source_pages(
    texts: DataFrame, seeds: DataFrame, lengths: _Lengths
) -> DataFrame:
    """Collect the source pages referenced by each document's seeds. Each page is extracted only once."""

    def load_excerpts(pages: DataFrame) -> DataFrame:
        requested_pages = pages.groupBy(F.col("source_id").alias("doc_id"))
        requested_pages = requested_pages.agg(
            F.collect_list(F.struct("page", "salts")).alias("pages")
        )
        # An inner join would filter the texts before their shuffle, preventing the other steps from reusing it.
        sources = texts.join(requested_pages, "doc_id", "left").withColumn(
            "text", F.when(F.isnotnull("pages"), F.col("text"))
        )
        return sources.mapInArrow(
            lambda batches: _read_pages(batches, lengths),
            "source_id long, page long, salts long, first_place long, excerpt binary",
        )

    return (
        with_group_aggregates(
            seeds,
            ["source_id", "page"],
            "doc_id",
            {},
            lambda pages: load_excerpts(pages).hint("merge"),
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.struct("source_id", "first_place", "excerpt", "seeds")
            ).alias("pages")
        )
    )


def _compute_base_positions(texts: list[bytes]) -> np.ndarray:
    return np.array([zlib.crc32(text) >> 2 << 32 for text in texts], np.int64)


def _to_word_indices(positions: np.ndarray) -> np.ndarray:
    return positions & 0xFFFFFFFF


def _iter_non_null_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of the rows whose id and text are both non-null."""
    for batch in batches:
        for name in ("doc_id", "text"):
            batch = (
                batch.filter(batch[name].is_valid())
                if batch[name].null_count
                else batch
            )
        for rows, texts in iter_text_chunks(batch["text"]):
            yield batch[rows], texts


class _WinnowedChunk:
    """The windows and anchors of a chunk of texts. Word indices are relative to the whole chunk."""

    def __init__(self, texts: list[bytes], lengths: _Lengths) -> None:
        self.words = Words(texts, VERBATIM)
        self.hashes = self.words.hashes()
        self.origins = _compute_base_positions(texts)
        self.window_rows, self.windows = self.words.windows(lengths.window)
        ngram_hashes = hash_ngrams(self.hashes, lengths.anchor)
        # Pack the index into the low 32 bits so that a window's minimum carries its position and ties pick the leftmost.
        indexed_hashes = ngram_hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_anchors = _to_word_indices(
            rolling_reduce(indexed_hashes, lengths.flank + 1, np.minimum)[
                self.windows
            ].view(np.int64)
        )
        group_starts = run_starts(window_anchors)
        self.windows_per_anchor = np.diff(group_starts, append=len(window_anchors))
        self.anchors, self.anchor_rows = (
            window_anchors[group_starts],
            self.window_rows[group_starts],
        )
        self.anchor_hashes = ngram_hashes[self.anchors]
        self.first_in_text = first_occurrence_indices(
            self.anchor_hashes ^ mix64(self.anchor_rows)
        )

    def places(self, rows: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        return word_indices + (self.origins - self.words.offsets[:-1])[rows]


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], lengths: _Lengths
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each anchor in each text."""
    for batch, texts in _iter_non_null_chunks(batches):
        chunk = _WinnowedChunk(texts, lengths)
        is_first = chunk.first_in_text == np.arange(len(chunk.anchors))
        rows = chunk.anchor_rows[is_first]
        yield pa.record_batch(
            {
                "anchor": chunk.anchor_hashes[is_first].view(np.int64),
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "place": chunk.places(rows, chunk.anchors[is_first]),
            }
        )


def _combine_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each row without a source to its leader, the task's earliest row with that key. Leaders stay unlinked."""

    def combine_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        table = table.take(
            np.lexsort((table["place"].to_numpy(), table["doc_id"].to_numpy()))
        )
        keys = [
            table[name].to_numpy()
            for name in ("anchor", "window")
            if name in table.column_names
        ]
        leaders = first_occurrence_indices(keys[-1])
        leaders = pa.array(
            leaders,
            mask=(leaders == np.arange(len(leaders))) | (keys[0][leaders] != keys[0]),
        )
        columns = dict(zip(table.column_names, table.columns))
        for source_column, value_column in (
            ("source_id", "doc_id"),
            ("source_place", "place"),
        ):
            leader_values = table[value_column].take(leaders)
            columns[source_column] = (
                table[source_column].fill_null(leader_values)
                if source_column in columns
                else leader_values
            )
        return pa.table(columns).to_batches(2**16)

    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _COMBINED_ROWS:
            yield from combine_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield from combine_batches(buffer)


def _read_pages(
    batches: Iterable[pa.RecordBatch], lengths: _Lengths
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each requested page, with enough context to cover every window whose anchor starts on it."""
    for batch, texts in _iter_non_null_chunks(batches):
        words, base_positions = Words(texts, VERBATIM), _compute_base_positions(texts)
        rows, pages = flatten(batch["pages"])
        page_starts = pages.field("page").to_numpy() - base_positions[rows]
        in_bounds = (page_starts >= 0) & (page_starts < words.counts[rows])
        rows = rows[in_bounds]
        page_starts = page_starts[in_bounds]
        pages = pages.filter(in_bounds)
        first_word = np.maximum(page_starts - lengths.flank, 0)
        last_word = (
            np.minimum(
                page_starts + lengths.page + lengths.window - 1, words.counts[rows]
            )
            - 1
        )
        byte_ranges = zip(
            words.starts[words.offsets[rows] + first_word],
            words.ends[words.offsets[rows] + last_word],
        )
        yield pa.record_batch(
            {
                "source_id": batch["doc_id"].take(rows),
                "page": pages.field("page"),
                "salts": pages.field("salts"),
                "first_place": base_positions[rows] + first_word,
                "excerpt": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
        )


def _extend_seeds(
    batches: Iterable[pa.RecordBatch], lengths: _Lengths
) -> Iterator[pa.RecordBatch]:
    """Extend seeds into repeats and yield them with their sources, followed by unresolved windows with null sources."""
    for batch, texts in _iter_non_null_chunks(batches):
        chunk = _WinnowedChunk(texts, lengths)
        doc_ids = batch["doc_id"].to_numpy()
        page_rows, pages = flatten(batch["pages"])
        source_words = Words(to_utf8_bytes(pages.field("excerpt")), VERBATIM)
        page_bases = pages.field("first_place").to_numpy() - source_words.offsets[:-1]

        # A seed applies to every occurrence of its anchor in the text.
        seed_pages, seeds = flatten(pages.field("seeds"))
        seed_rows = page_rows[seed_pages]
        word_indices = seeds.field("place").to_numpy() - chunk.origins[seed_rows]
        valid_seeds = np.flatnonzero(
            (word_indices >= 0) & (word_indices < chunk.words.counts[seed_rows])
        )
        seed_by_word = np.full(len(chunk.words), -1)
        seed_by_word[
            chunk.words.offsets[seed_rows[valid_seeds]] + word_indices[valid_seeds]
        ] = valid_seeds
        anchor_seeds = seed_by_word[chunk.anchors[chunk.first_in_text]]
        has_seed = anchor_seeds >= 0
        target_starts = chunk.anchors[has_seed]
        rows = chunk.anchor_rows[has_seed]
        page_indices = seed_pages[anchor_seeds[has_seed]]
        source_starts = (
            seeds.field("source_place").to_numpy()[anchor_seeds[has_seed]]
            - page_bases[page_indices]
        )

        source_hashes = source_words.hashes()
        max_left = np.minimum(
            target_starts - chunk.words.offsets[rows],
            source_starts - source_words.offsets[page_indices],
        )
        max_right = np.minimum(
            chunk.words.offsets[rows + 1] - target_starts,
            source_words.offsets[page_indices + 1] - source_starts,
        )
        n_left = _compute_match_lengths(
            chunk.hashes,
            target_starts - 1,
            source_hashes,
            source_starts - 1,
            -1,
            np.minimum(max_left, lengths.flank),
        )
        n_right = _compute_match_lengths(
            chunk.hashes,
            target_starts,
            source_hashes,
            source_starts,
            1,
            np.minimum(max_right, lengths.window),
        )
        source_ids = pages.field("source_id").to_numpy()[page_indices]
        is_repeat = (n_left + n_right >= lengths.window) & (source_ids < doc_ids[rows])
        matches = (
            rows,
            target_starts - n_left,
            target_starts + n_right,
            source_ids,
            source_starts - n_left + page_bases[page_indices],
        )
        rows, starts, ends, source_ids, source_positions = _merge_adjacent_matches(
            *(column[is_repeat] for column in matches)
        )
        positions = chunk.places(rows, starts)
        # Key each resolved repeat by its own id and position so that it passes through the second join unmatched.
        yield pa.record_batch(
            {
                "anchor": doc_ids[rows],
                "doc_id": doc_ids[rows],
                "place": positions,
                "window": positions,
                "places": to_list_array(positions, np.arange(len(rows) + 1)),
                "length": ends - starts,
                "source_id": source_ids,
                "source_place": source_positions,
            }
        )

        # Only an anchor's first occurrence in the earliest text is used as a source, so later ones are unresolved too.
        is_shared = has_seed | (chunk.first_in_text != np.arange(len(has_seed)))
        is_matched = span_coverage_mask(
            len(chunk.words), starts, ends - lengths.window + 1
        )
        is_unresolved = (
            np.repeat(is_shared, chunk.windows_per_anchor) & ~is_matched[chunk.windows]
        )
        yield _build_unresolved_windows(chunk, doc_ids, is_unresolved, lengths)


def _compute_match_lengths(
    target_hashes: np.ndarray,
    target_starts: np.ndarray,
    source_hashes: np.ndarray,
    source_starts: np.ndarray,
    direction: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of starts, scanning in ``direction`` up to ``max_lengths``."""
    match_lengths = np.zeros_like(target_starts)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        offsets = direction * match_lengths[active]
        active = active[
            target_hashes[target_starts[active] + offsets]
            == source_hashes[source_starts[active] + offsets]
        ]
        match_lengths[active] += 1
        active = active[match_lengths[active] < max_lengths[active]]
    return match_lengths


def _merge_adjacent_matches(
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    source_ids: np.ndarray,
    source_positions: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge a text's overlapping or adjacent matches that have the same source and alignment."""
    order = np.lexsort((starts, source_positions - starts, source_ids, rows))
    rows, starts, ends, source_ids, source_positions = np.stack(
        [rows, starts, ends, source_ids, source_positions]
    )[:, order]
    # Offset each alignment group past the previous one so that a single running maximum works for all groups.
    group_offsets = (
        np.searchsorted(
            run_starts(rows, source_ids, source_positions - starts),
            np.arange(len(rows)),
            "right",
        )
        << 32
    )
    max_ends = np.maximum.accumulate(ends + group_offsets)
    first_indices = np.flatnonzero(
        starts + group_offsets > np.concatenate([[0], max_ends])[:-1]
    )
    return (
        rows[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
        source_ids[first_indices],
        source_positions[first_indices],
    )


def _build_unresolved_windows(
    chunk: _WinnowedChunk,
    doc_ids: np.ndarray,
    is_unresolved: np.ndarray,
    lengths: _Lengths,
) -> pa.RecordBatch:
    """Return one row per text and distinct unresolved window, with all of the window's positions in that text."""
    windows = chunk.windows[is_unresolved]
    rows = chunk.window_rows[is_unresolved]
    anchor_hashes = np.repeat(chunk.anchor_hashes, chunk.windows_per_anchor)[
        is_unresolved
    ].view(np.int64)
    window_hashes = hash_ngrams(chunk.hashes, lengths.window)[windows]
    first_indices = first_occurrence_indices(window_hashes ^ mix64(rows))
    order = np.argsort(first_indices, kind="stable")
    group_starts = run_starts(first_indices[order])
    distinct_indices = order[group_starts]
    null_sources = pa.nulls(len(group_starts), pa.int64())
    positions = chunk.places(rows, windows)[order]
    return pa.record_batch(
        {
            "anchor": anchor_hashes[distinct_indices],
            "doc_id": doc_ids[rows[distinct_indices]],
            "place": positions[group_starts],
            "window": window_hashes[distinct_indices].view(np.int64),
            "places": to_list_array(positions, np.append(group_starts, len(positions))),
            "length": np.full(len(group_starts), lengths.window),
            "source_id": null_sources,
            "source_place": null_sources,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_chunk_spans(chunk, spans[rows])
            for rows, chunk in iter_text_chunks(texts)
        ]
    )


def _remove_chunk_spans(texts: list[bytes], spans: pa.Array) -> pa.StructArray:
    """Remove the words covered by the spans. Unchanged texts are returned as null to avoid transferring them."""
    words = Words(texts, VERBATIM)
    rows, spans = flatten(spans)
    positions, span_lengths, source_ids, source_positions = (
        field.to_numpy() for field in spans.flatten()
    )
    word_indices = positions - _compute_base_positions(texts)[rows]
    in_bounds = (word_indices >= 0) & (
        word_indices + span_lengths <= words.counts[rows]
    )
    starts = words.offsets[rows] + word_indices
    repeats = _merge_adjacent_matches(
        *(
            column[in_bounds]
            for column in (
                rows,
                starts,
                starts + span_lengths,
                source_ids,
                source_positions,
            )
        )
    )
    order = np.argsort(repeats[1], kind="stable")
    rows, starts, ends, source_ids, source_positions = (
        column[order] for column in repeats
    )

    is_removed = span_coverage_mask(len(words), starts, ends)
    n_removed = segment_sum(is_removed, words.offsets)
    deduplicated_texts = [None] * len(texts)
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        byte_lengths = np.diff(
            words.starts[word_slice] - words.text_starts[row],
            prepend=0,
            append=len(texts[row]),
        )
        keep_mask = np.repeat(
            np.concatenate([[True], ~is_removed[word_slice]]), byte_lengths
        )
        deduplicated_texts[row] = np.frombuffer(texts[row], np.uint8)[
            keep_mask
        ].tobytes()
    repeat_structs = to_struct_array(
        start=starts - words.offsets[rows],
        length=ends - starts,
        source_id=source_ids,
        source_start=_to_word_indices(source_positions),
    )
    return to_struct_array(
        text=pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=n_removed,
        repeats=to_list_array(
            repeat_structs, np.searchsorted(rows, np.arange(len(texts) + 1))
        ),
    )
