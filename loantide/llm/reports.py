"""Compact audit reports that run each corpus operator over the full tables of an input directory.

Texts and token ids are reported as digests here. The operators themselves return them in full.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loantide.llm import (
    decontamination,
    embeddings,
    minhash,
    packing,
    quality,
    quotations,
    sharding,
    toxicity,
)
from loantide.llm.alignment import TokenAlignment
from loantide.llm.clustering import ClusterSettings, cluster_vectors
from loantide.llm.columns import select_id_and_text
from loantide.llm.repeats import RepeatSettings, remove_repeats, find_repeat_groups
from loantide.llm.substrings import remove_repeated_passages
from loantide.llm.tables import read_table
from loantide.llm.token_counts import count_tokens
from loantide.llm.tokenizer import Tokenizer, tokenizer_file
from loantide.sources.filesystem import new_checkpoint_location

NUM_SHARDS = 8
CONTEXT_LIMIT = 2048
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
REPEAT_BYTES = 400


def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each label's vectors at a cosine similarity threshold of 0.93 and mark one per group to keep."""
    settings = embeddings.CollisionSettings(min_cosine=0.93)
    return embeddings.group_similar_embeddings(
        read_table(spark, input_dir, "embeddings"), "label", settings
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document; report word counts and the remaining text's digest."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, input_dir), min_words=13
    )
    remaining_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r]\s*+| \s++", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out third of the labels."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, input_dir)
    model = quality.train_quality_model(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    benchmark = read_table(spark, input_dir, "benchmark")
    overlaps = decontamination.mark_benchmark_overlap(
        _read_documents(spark, input_dir), benchmark, window_words=10
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def reply_ordered_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every conversation with quoted text removed and each message followed by its replies."""
    return quotations.collect_conversations(
        quotations.thread_messages(read_table(spark, input_dir, "conversations"))
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to one of eight equally weighted shards by id, and report its shard after adding a ninth."""
    docs = _read_documents(spark, input_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(docs, "doc_id", NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams and mark one per group to keep."""
    return minhash.group_near_duplicates(
        _read_documents(spark, input_dir), minhash.MinHashSettings(shingle_words=2)
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    pieces = build_training_pieces(_read_documents(spark, input_dir)).drop("token_ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's per-category and overall toxicity probabilities, and whether it is rejected."""
    docs = _read_documents(spark, input_dir)
    chain = toxicity.train_toxicity_chain(docs, read_table(spark, input_dir, "labels"))
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id", "toxic", "toxicity", "categories.*"
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a new cache by default."""
    tokenizer = Tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    counts = count_tokens(
        _read_documents(spark, input_dir),
        tokenizer,
        cache_dir or new_checkpoint_location(spark).path,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove substrings of 400+ bytes repeated anywhere; report byte counts and the remaining bytes' digest."""
    deduplicated = remove_repeats(
        _read_documents(spark, input_dir), RepeatSettings(REPEAT_BYTES)
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each maximal repeat that ``repeated_bytes`` removes, with all of its occurrences."""
    return find_repeat_groups(
        _read_documents(spark, input_dir), RepeatSettings(REPEAT_BYTES)
    )


def tokenizer_alignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the aligned pairs by frequency."""
    file_names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    # Limit the word caches because both tokenizers share one worker's memory.
    byte_tokenizer, piece_tokenizer = (
        Tokenizer(
            spark, tokenizer_file(name), special_strings=False, remembered_words=500_000
        )
        for name in file_names
    )
    alignment = TokenAlignment(
        _read_documents(spark, input_dir), byte_tokenizer, piece_tokenizer
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups = alignment.groups().withColumn("groups_sha256", digest).drop("groups")
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    scored = groups.join(alignment.link_scores(), "row_key", "left").fillna(
        0, count_columns
    )
    return scored.select("doc_id", *count_columns, "groups_sha256")


def embedding_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign vectors to 16 clusters in three iterations, and report per-cluster and total inertia."""
    settings = ClusterSettings(dimensions=64, clusters=16, rounds=3, scale=64, seed=1)
    assignments, centroids = cluster_vectors(
        read_table(spark, input_dir, "embeddings"), settings
    )
    global_window = Window.partitionBy()
    total_inertia = F.when(
        F.every(F.isnotnull("inertia")).over(global_window),
        F.sum("inertia").over(global_window),
    )
    cluster_stats = centroids.select(
        "cluster",
        F.col("inertia").try_cast("long").alias("cluster_inertia"),
        total_inertia.try_cast("long").alias("inertia"),
        F.sha2("spelled", 256).alias("centroid_sha256"),
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of byte-level tokens that each fit a sequence, with a checksum of the token ids."""
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.split_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return select_id_and_text(read_table(spark, input_dir, "documents"))
