"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.llm.words import CHUNK_BYTES, iter_text_chunks


def select_id_and_text(docs: DataFrame, *cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that operators expect, plus any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *cols
    )


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    excluded = {name.lower() for name in excluded}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The fields are expanded with a generator so that filtering on one of them doesn't evaluate the struct twice.
    """
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks of whole texts. Nulls are treated as empty."""

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return text_udf(F.col("text").cast("string"))
