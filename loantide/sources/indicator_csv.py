"""Indicator downloads: CSV files in Windows code page 949, with one record per line.

Spark's CSV reader silently drops blank lines and repairs malformed ones. This module splits files into lines itself,
so that every non-empty line after the header is either accepted or quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.session import bind_to_session, clone_session
from loantide.sources.raw_files import MAX_LINE_BYTES
from loantide.sources.schemas import SCHEMAS

RECORD_SCHEMA = SCHEMAS["macro_indicators"]

# Java's name for Windows code page 949. Java's "cp949" is an IBM code page that garbles the extended syllables.
WINDOWS_KOREAN = "MS949"

# Without these settings, Spark supports no Korean charset and fails the job on undecodable bytes.
_LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# Maps each byte to a distinct character, so binary data can be split as text and re-encoded losslessly.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# Columns stored for each quarantined line, in addition to its file name.
REJECTION_COLUMNS = ("line_no", "line", "raw_line", "problem")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RECORD_SCHEMA) - 1}}}\z"
)

# Invalid or unassigned bytes decode to the replacement character or a private-use character.
_UNDECODED_PATTERN = r"[\ufffd\ue000-\uf8ff]"


def split_and_validate_lines(
    blocks: DataFrame, encoding: str = WINDOWS_KOREAN
) -> DataFrame:
    """Split file blocks into lines with a 1-based ``line_no``, the decoded ``line`` and its bytes, ``raw_line``.

    ``blocks`` come from :meth:`~loantide.sources.raw_files.RawFiles.line_blocks`. ``problem`` is null for valid lines
    and otherwise holds the rejection reason: ``too long`` (to be read in full), ``undecodable`` or ``malformed``.
    """
    lines = blocks.select(
        "*",
        F.posexplode(
            F.split(F.decode("content", _BYTE_PRESERVING_ENCODING), r"\r?\n|\r\z")
        ),
    )
    numbered = lines.withColumn(
        "line_no", F.col("lines_before") + F.col("pos") + 1
    ).filter("line_no > 1 AND col <> ''")
    raw_lines = numbered.select(
        "file_name",
        "line_no",
        F.encode("col", _BYTE_PRESERVING_ENCODING).alias("raw_line"),
    )
    # A decode expression captures the session config in effect when it is created.
    lenient_df = bind_to_session(
        raw_lines, clone_session(blocks.sparkSession, _LENIENT_DECODING)
    )
    decoded_df = bind_to_session(
        lenient_df.withColumn("line", F.decode("raw_line", encoding)),
        blocks.sparkSession,
    )
    rejection_reason = (
        F.when(F.length("raw_line") > MAX_LINE_BYTES, "too long")
        .when(F.col("line").rlike(_UNDECODED_PATTERN), "undecodable")
        .when(~F.col("line").rlike(_RECORD_PATTERN), "malformed")
    )
    return decoded_df.withColumn("problem", rejection_reason)


def accepted_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``file_name`` and seven unquoted, untrimmed string fields; empty fields become null."""
    return (
        lines.filter("problem IS NULL")
        .select("file_name", _record().alias("record"))
        .select("file_name", "record.*")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are too long, cannot be decoded or don't have exactly seven well-formed fields."""
    return lines.filter("problem IS NOT NULL")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Combine :func:`accepted_records` and :func:`rejected_lines` in one pass, labelling each row's ``outcome``."""
    is_valid = F.isnull("problem")
    return lines.withColumn("record", F.when(is_valid, _record())).select(
        F.when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
        "file_name",
        "record.*",
        *(F.when(~is_valid, F.col(name)).alias(name) for name in REJECTION_COLUMNS),
    )


def _record() -> Column:
    return F.from_csv("line", RECORD_SCHEMA.simpleString(), {"escape": '"'})
