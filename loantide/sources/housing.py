"""Housing index files: one headerless file per region, one value per line, and no dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import parse_number
from loantide.sources.raw_files import RawFiles


def read_positional_series(
    files: RawFiles, value_col: str, first_month: date
) -> DataFrame:
    """Read a directory of undated monthly series as ``(series_name, month, <value_col>)``."""
    series_df = files.whole().selectExpr(
        "file_name AS series_name", "string(content) AS content"
    )
    return assign_months_by_position(series_df, value_col, first_month)


def assign_months_by_position(
    files: DataFrame, value_col: str, first_month: date
) -> DataFrame:
    """Explode ``(series_name, content)`` into one row per line, assigning consecutive months from ``first_month``.

    Empty and unparseable lines become nulls and keep their position, so later months are not shifted.
    """
    lines = F.split(F.regexp_replace("content", r"\r?\n\z", ""), r"\r?\n")
    return (
        files.filter("content <> ''")
        .select("series_name", F.posexplode(lines).alias("position", "line"))
        .select(
            "series_name",
            F.add_months(F.lit(first_month), "position").alias("month"),
            parse_number("line").alias(value_col),
        )
    )
