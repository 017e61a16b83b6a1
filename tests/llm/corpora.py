"""Small synthetic test corpora, generated from numbered words."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "né 日本語 🙂 a b",
    "x" * 5000,
    "nul\x00inside",
    "a " * 300,
]


def sample_folder(name):
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def random_words(rng, length, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def mutate_words(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, with the given number of partitions."""
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(
        partitions
    )


def with_clashing_columns(df, *names):
    """Add columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.name")})


def spy_on_tile_row_counts(module, monkeypatch):
    """Patch ``module.deal_into_tiles`` and return a list that records the output row count of each call."""
    original, counts = module.deal_into_tiles, []

    def spy(*args):
        tiles = original(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(module, "deal_into_tiles", spy)
    return counts
