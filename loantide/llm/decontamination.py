"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each, and binary-searches it for every suffix of
every benchmark item. The corpus is read once and is not shuffled. The benchmark is written to shared storage and read
by tasks one block at a time, so it does not need to fit in memory.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    to_list_array,
    to_struct_array,
    span_coverage_mask,
    expand_ranges,
    sizes_to_offsets,
    run_starts,
    slice_by_weight,
    segment_sum,
)
from loantide.llm.columns import (
    columns_except,
    select_id_and_text,
    apply_text_udf,
    quoted,
    with_struct_fields,
)
from loantide.llm.lineage import materialize
from loantide.llm.suffix_array import Sequences, SuffixArray
from loantide.llm.words import ALPHANUMERIC, Words, to_utf8_bytes
from loantide.sources.filesystem import arrow_uri

# Bytes of text per suffix array. A larger document gets its own shard.
_SHARD_BYTES = 2**22

# Number of (document, benchmark suffix) pairs compared per batch.
_PAIRS_PER_BATCH = 2**19

_ITEMS_PER_READ = 16

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A block of benchmark items: their ids and word sequences.
_Block = tuple[pa.Array, Sequences]

_OUTPUT_COLUMNS = ["n_words", "hit_words", "matches"]
_OVERLAP_SCHEMA = """
    n_words long, hit_words array<int>,
    matches array<struct<item_id: string, item_start: long, start: long, length: long>>
"""


def mark_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The following columns are added,
    replacing existing columns with the same names:

    - ``n_words``: the document's word count;
    - ``hit_words``: the zero-based indices of the words covered by a matching window;
    - ``matches``: the longest exact match for each item with a window in the document: ``item_id`` as a string, then
      ``item_start``, ``start`` in the document and ``length``, all measured in words.

    Null texts in either input are treated as empty. Each row of ``docs`` is processed independently, regardless of its
    id. Items are deduplicated, and those with a null id still match. An empty benchmark matches nothing, and empty
    ``docs`` return no rows. A task needs memory for one whole text from each input, plus about ``block_bytes`` of the
    benchmark.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = materialize(items.filter(F.isnotnull("text")).distinct())
    size, depth = items.agg(
        F.sum(F.octet_length("text")),
        F.max(F.regexp_count("text", F.lit(_WORD_PATTERN))),
    ).first()
    files = list(map(arrow_uri, items.inputFiles()))
    cached_blocks = []

    def search(texts: list[bytes]) -> pa.StructArray:
        if not cached_blocks and (size or 0) <= block_bytes:
            cached_blocks.extend(_read_blocks(files, block_bytes))
        return _search_shard(
            texts,
            cached_blocks or _read_blocks(files, block_bytes),
            window_words,
            depth or 1,
        )

    marked = docs.select(
        "text",
        F.struct(*columns_except(docs, ["text", *_OUTPUT_COLUMNS])).alias("others"),
    )
    marked = with_struct_fields(
        marked, apply_text_udf(search, _OVERLAP_SCHEMA, _SHARD_BYTES)
    )
    marked = marked.withColumns(
        {name: F.sort_array(name) for name in ("hit_words", "matches")}
    )
    input_cols = [
        quoted(name) for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    return marked.select("others.*", "text", *_OUTPUT_COLUMNS).select(
        *input_cols, *_OUTPUT_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows in which ``mark_benchmark_overlap`` finds a match, and return the rest unchanged."""
    wrapped = docs.select(
        "text", F.struct(*columns_except(docs, ["text"])).alias("row")
    )
    clean = mark_benchmark_overlap(wrapped, benchmark, window_words).filter(
        F.size("matches") == 0
    )
    return clean.select("row.*", "text").select(*map(quoted, docs.columns))


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the matching row count and the longest match across all shards for each item found in the corpus.

    Ties on match length are broken by the smallest ``doc_id``.
    """
    marked = mark_benchmark_overlap(select_id_and_text(docs), benchmark, window_words)
    match = F.struct("length", "item_start", "doc_id", "start")
    longest_match = F.min_by(
        match, F.struct(F.negative("length"), "doc_id", "start", "item_start")
    )
    return (
        marked.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(F.count("*").alias("n_documents"), longest_match.alias("longest"))
        .select("item_id", "n_documents", "longest.*")
    )


def _read_blocks(files: list[str], block_bytes: int) -> Iterator[_Block]:
    ids, texts, buffered_bytes = [], [], 0
    for filesystem, path in map(FileSystem.from_uri, files):
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            for items in file.iter_batches(_ITEMS_PER_READ, use_threads=False):
                if buffered_bytes >= block_bytes:
                    yield pa.array(ids, pa.string()), Sequences(
                        Words(texts, ALPHANUMERIC)
                    )
                    ids, texts, buffered_bytes = [], [], 0
                ids += items["item_id"].to_pylist()
                texts += to_utf8_bytes(items["text"])
                buffered_bytes += items.nbytes
    yield pa.array(ids, pa.string()), Sequences(Words(texts, ALPHANUMERIC))


def _search_shard(
    texts: list[bytes], blocks: Iterable[_Block], window_words: int, depth: int
) -> pa.StructArray:
    shard = Sequences(Words(texts, ALPHANUMERIC))
    index = SuffixArray(shard, depth)
    is_hit = np.zeros(len(shard.symbols), bool)
    doc_indices = []
    matches = []
    for item_ids, items in blocks:
        block_hits, (item_pos, doc_pos, lengths) = _search_block(
            index, items, window_words
        )
        is_hit |= block_hits
        doc_indices.append(shard.owners[doc_pos])
        item_id = item_ids.take(items.owners[item_pos])
        item_start = item_pos - items.offsets[items.owners[item_pos]]
        start = doc_pos - shard.offsets[doc_indices[-1]]
        matches.append(
            to_struct_array(
                item_id=item_id, item_start=item_start, start=start, length=lengths
            )
        )

    hits = np.flatnonzero(is_hit)
    doc_indices = np.concatenate(doc_indices)
    hit_words = (hits - shard.offsets[shard.owners[hits]]).astype(np.int32)
    matches = pa.concat_arrays(matches).take(np.argsort(doc_indices))
    return to_struct_array(
        n_words=shard.counts,
        hit_words=to_list_array(hit_words, np.searchsorted(hits, shard.offsets)),
        matches=to_list_array(
            matches, sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        ),
    )


def _search_block(
    index: SuffixArray, items: Sequences, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the shard's matched words, and the result of ``_longest_matches``."""
    min_lengths = np.clip(items.counts, 1, window_words)[items.owners]
    suffixes = np.flatnonzero(items.words_left >= min_lengths)
    suffixes = suffixes[index.shard.may_contain(items, suffixes, min_lengths[suffixes])]

    # A suffix shares its longest common prefix (LCP) with one of its two neighbours in the suffix array.
    slots = index.search(items, suffixes, items.words_left[suffixes])
    max_lcp = np.maximum(
        index.shared_words(slots - 1, items, suffixes),
        index.shared_words(slots, items, suffixes),
    )
    has_match = max_lcp >= min_lengths[suffixes]
    suffixes = suffixes[has_match]
    slots = slots[has_match]

    # All occurrences of a window are contiguous in the suffix array. Group suffixes that start with the same window.
    lower_bounds = index.search(items, suffixes, min_lengths[suffixes])
    order = np.lexsort((lower_bounds, min_lengths[suffixes]))
    suffixes = suffixes[order]
    slots = slots[order]
    lower_bounds = lower_bounds[order]
    group_starts = run_starts(lower_bounds, min_lengths[suffixes])
    widths = min_lengths[suffixes[group_starts]]
    upper_bounds = index.search(items, suffixes[group_starts], widths, behind=True)
    windows, occurrences = expand_ranges(
        lower_bounds[group_starts], upper_bounds - lower_bounds[group_starts]
    )
    starts = index.suffixes[occurrences]
    is_hit = span_coverage_mask(
        len(index.shard.symbols), starts, starts + widths[windows]
    )
    return is_hit, _longest_matches(
        index, items, suffixes, slots, group_starts, windows, occurrences
    )


def _longest_matches(
    index: SuffixArray,
    items: Sequences,
    suffixes: np.ndarray,
    slots: np.ndarray,
    group_starts: np.ndarray,
    windows: np.ndarray,
    occurrences: np.ndarray,
) -> np.ndarray:
    """Return the block position, shard position and length of the longest match per (document, item) pair.

    Results are ordered by document, then item. The item ``suffixes`` are grouped by their leading window, with window
    ``w`` starting at ``group_starts[w]``, and ``slots`` are their insertion points in the suffix array.
    ``occurrences[i]`` is a suffix array rank at which window ``windows[i]`` occurs.
    """
    n_suffixes = len(index.suffixes)
    rows = index.shard.owners[index.suffixes[occurrences]]
    doc_rank_keys = np.sort(rows * n_suffixes + occurrences)
    rows, windows = np.divmod(
        np.unique(rows * len(group_starts) + windows), max(len(group_starts), 1)
    )
    fan_out = np.diff(group_starts, append=len(suffixes))[windows]
    doc_offsets = np.append(run_starts(rows), len(rows))
    results = [np.empty((3, 0), np.int64)]
    for doc_slice in slice_by_weight(
        segment_sum(fan_out, doc_offsets), _PAIRS_PER_BATCH
    ):
        batch = slice(doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop])
        pair_idx, suffix_idx = expand_ranges(
            group_starts[windows[batch]], fan_out[batch]
        )
        row, suffix_idx = np.repeat(rows[batch][pair_idx], 2), np.repeat(suffix_idx, 2)
        # Within one document, the best match is likewise the nearest suffix on either side of the insertion point.
        nearest = (
            np.searchsorted(doc_rank_keys, row * n_suffixes + slots[suffix_idx])
            - np.arange(len(row)) % 2
        )
        nearest_row, rank = np.divmod(
            doc_rank_keys.take(nearest, mode="clip"), n_suffixes
        )
        row, item_pos, rank = (
            column[nearest_row == row] for column in (row, suffixes[suffix_idx], rank)
        )
        lengths = index.shared_words(rank, items, item_pos)
        order = np.lexsort((item_pos, -lengths, items.owners[item_pos], row))
        best_idx = order[run_starts(row[order], items.owners[item_pos[order]])]
        results.append(
            np.stack(
                [item_pos[best_idx], index.suffixes[rank[best_idx]], lengths[best_idx]]
            )
        )
    return np.concatenate(results, axis=1)
