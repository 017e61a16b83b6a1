"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory, which contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Null or
empty text passes every filter and is packed as a single end token. Empty input produces empty output. Rows with a null
id are excluded from deduplication, but are otherwise filtered and packed as usual. Extra columns pass through the
filters regardless of their names. Each text must fit in a single task.

Usage: ``spark-submit corpus_pipeline.py <input folder> <output folder>``. The result is the ``best_fit_packing``
table in the output folder. If a run is interrupted, the same command resumes after the last completed stage.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.llm.columns import quoted
from loantide.llm.decontamination import drop_contaminated
from loantide.llm.lineage import run_in_stages
from loantide.llm.minhash import MinHashSettings, drop_near_duplicates
from loantide.llm.packing import pack_pieces
from loantide.llm.reports import SEQUENCE_TOKENS, build_training_pieces
from loantide.llm.substrings import remove_repeated_passages
from loantide.llm.tables import read_table
from loantide.llm.toxicity import drop_toxic, train_toxicity_chain
from loantide.session import build_session
from loantide.sources.filesystem import Location, new_checkpoint_location


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain trained on the labelled subset. Duplicates get the same result."""
    return drop_toxic(
        docs, train_toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster with 80% five-word shingle similarity. Duplicate rows are kept once."""
    return drop_near_duplicates(
        docs, MinHashSettings(shingle_words=5, threshold_percent=80)
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each only in the first document that contains it.

    ``n_chars`` is recomputed for modified documents, and documents that lose all their words are dropped.
    Duplicate rows get the same result.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    nested_df = docs.select(
        "doc_id", "text", F.struct(*map(quoted, other_cols)).alias("row")
    )
    deduped_df = remove_repeated_passages(nested_df, min_words=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: F.col("row")[name] for name in other_cols} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(columns[name].alias(name) for name in docs.columns))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Duplicates get the same result."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of up to 1,024 tokens."""
    packed_df = pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each under its name until the next stage completes.

    Checkpoints are written to ``output_dir`` if given, otherwise to a new directory under ``spark.checkpoint.dir``.
    A rerun with the same ``output_dir`` and input resumes after the last completed stage.
    """
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    checkpoint_dir = new_checkpoint_location(spark)
    fingerprint = ""
    if output_dir is not None:
        inputs = (
            Location(spark, sf_dir) / f"{table}.parquet"
            for table in ("documents", "labels", "benchmark")
        )
        checkpoint_dir = Location(spark, output_dir)
        fingerprint = " ".join(f"{table.uri()} {table.version()}" for table in inputs)
    return run_in_stages(
        read_table(spark, sf_dir, "documents"), stages, checkpoint_dir, fingerprint
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
