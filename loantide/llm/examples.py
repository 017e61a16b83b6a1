"""Sample a bounded set of labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.columns import select_id_and_text, quoted


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``doc_id``, full ``text`` and ``labels`` (0 or 1 per label column).

    The ids with the smallest hashes are selected, so the sample doesn't depend on partitioning or row order. A row of
    ``labels`` is used only if all ``label_cols`` are 0 or 1. Conflicting labels for the same id resolve to 1.
    """
    label_values = [F.col(quoted(name)).cast("int") for name in label_cols]
    sampled_labels = (
        labels.filter(F.forall(F.array(label_values), lambda value: value.isin(0, 1)))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.array([F.max(value) for value in label_values]).alias("labels"))
        .join(select_id_and_text(docs), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.first("labels").alias("labels")
    )
