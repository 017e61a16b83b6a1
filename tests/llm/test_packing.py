"""Check that sequence packing is lossless and the genetic search is at least as good as best-fit decreasing."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from loantide.llm.genetic import Island
from loantide.llm.packing import (
    SearchSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from loantide.llm.tokenizer import Tokenizer, tokenizer_file
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.llm.test_tokens import reference_token_ids


def make_triplet_lengths(num_bins):
    """Return lengths that exactly fill ``num_bins`` bins of 1,000, three per bin: a hard case for best-fit decreasing."""
    rng, lengths = Random(13), []
    for _ in range(num_bins):
        first = rng.randrange(380, 490)
        second = rng.randrange(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def make_pieces_df(spark, lengths):
    return make_df(
        spark,
        "doc_id long, piece int, length long",
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )


def sequence_sizes(packed_df):
    """Return the size of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(14)
    tokenizer_name = "byte_bpe_50k.json"
    texts = [" ".join(random_words(rng, rng.randrange(40))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(random_words(rng, 20_000)),
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)), "length", "piece")
    pieces_df = split_into_pieces(
        docs, Tokenizer(spark, tokenizer_file(tokenizer_name)), capacity=64, end_id=2
    )
    packed_df = pack_pieces(pieces_df, 64, SearchSettings(pool_size=100))
    assert max(sequence_sizes(packed_df)) == 64

    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == [[*ids, 2] for ids in reference_token_ids(tokenizer_name, texts)]


def test_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = make_triplet_lengths(60)
    settings = SearchSettings(generations=150)
    packed_df = pack_pieces(make_pieces_df(spark, lengths), 1000, settings)
    sizes = sequence_sizes(packed_df)
    assert max(sizes) <= 1000 and sum(sizes) == 60_000
    assert len(sizes) <= 63 < best_fit_decreasing(lengths, 1000)
    assert collect_tuples(
        pack_pieces(make_pieces_df(spark, lengths).repartition(5), 1000, settings)
    ) == collect_tuples(packed_df)


@pytest.mark.parametrize("seed", range(8))
def test_packings_are_valid_and_best_is_no_worse_than_best_fit_decreasing(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, rng.integers(2, 100), rng.integers(1, 300))
    island = Island(lengths, 100, rng)
    population = island.evolve(island.found(4), 4, generations=50)
    for packing in population:
        bin_loads = island.fills(packing)
        assert packing.min() == 0 and 0 < bin_loads.min() and bin_loads.max() <= 100
    assert island.cost(population[0])[0] <= best_fit_decreasing(lengths.tolist(), 100)


def test_crossover_injects_donor_bin_and_unassigns_overlapping_bins():
    island = Island(np.array([6, 4, 2, 3, 5]), 10, np.random.default_rng(0))
    child = island.cross(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert child[0] == child[1] > 2
    assert child[2:].tolist() == [-1, -1, 2]


def test_duplicate_rows_and_null_ids_are_each_packed_once(spark):
    rows = [(None, 0, 5), (1, 0, 5), (2, 0, 10), (None, None, 10)] * 6
    pieces_df = with_clashing_columns(
        make_df(spark, "doc_id long, piece int, length long", rows),
        "offset",
        "row",
        "row_id",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert sequence_sizes(packed_df) == [10] * 18
    assert Counter(
        collect_tuples(packed_df, "doc_id", "piece", "length", "row_id")
    ) == Counter((*row, "theirs") for row in rows)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    tokenizer = Tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), tokenizer, 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [4, 0, 9, None]), 8)
