"""Count tokens with a persistent cache keyed by content digest, so each text is encoded only once per tokenizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.columns import select_id_and_text, apply_text_udf
from loantide.llm.groups import salted_left_join
from loantide.llm.lineage import materialize
from loantide.llm.tokenizer import ENCODE_BYTES, Tokenizer
from loantide.sources.filesystem import Location

_CACHE_SCHEMA = "content_digest binary, n_tokens long"

# Composite join key that identifies a row without normalising its text, even if its id is null or not unique.
_ROW_KEY = ["id_hash", "text_hash"]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    The cache is a Parquet table in ``cache_dir``, partitioned by the digest of the tokenizer's file and library
    version and keyed by the SHA-256 of the normalised text. One text is encoded per missing digest, and the new
    counts are appended before this function returns. The cache is append-only, and duplicate entries are harmless.
    If there are no cache misses, no text is shuffled or encoded.

    A null text counts as empty. Every row gets a result, regardless of its id. Other columns are ignored, and empty
    input gives empty output. A text must fit into one task.
    """
    texts = select_id_and_text(docs).withColumns(
        {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    )
    digests = materialize(
        texts.select(
            "doc_id",
            *_ROW_KEY,
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.unhex(F.sha2(tokenizer.normalised(F.col("text")), 256)).alias(
                "content_digest"
            ),
        )
    )
    cache = (
        Location(docs.sparkSession, cache_dir) / f"tokenizer_digest={tokenizer.version}"
    )
    cache.make_folder()

    def read_cache() -> DataFrame:
        entries = docs.sparkSession.read.schema(_CACHE_SCHEMA).parquet(cache.path)
        return entries.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    cache_misses = materialize(
        digests.groupBy("content_digest")
        .agg(F.min(F.struct(*_ROW_KEY)).alias("example"))
        .join(read_cache(), "content_digest", "left_anti")
        .select("content_digest", "example.*")
    )
    if not cache_misses.isEmpty():
        n_tokens = apply_text_udf(
            lambda chunk: pa.array(np.diff(tokenizer.encode(chunk)[1])),
            "long",
            ENCODE_BYTES,
        )
        uncached_texts = (
            texts.drop("doc_id").join(cache_misses, _ROW_KEY).dropDuplicates(_ROW_KEY)
        )
        uncached_texts.select("content_digest", n_tokens.alias("n_tokens")).write.mode(
            "append"
        ).parquet(cache.path)

    token_counts = salted_left_join(
        digests, read_cache(), ["content_digest"], spread="id_hash"
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens")
