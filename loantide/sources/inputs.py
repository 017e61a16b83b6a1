"""Readers for the input directory, which holds one Parquet file or directory per table, named ``<table>.parquet``.

A raw-file table may instead be a plain directory of those files, named ``<table>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loantide.errors import SchemaError
from loantide.sources.filesystem import WATCH_OPTIONS, Location
from loantide.sources.raw_files import SUFFIXES, RawFiles
from loantide.sources.schemas import SCHEMAS, check_schema, conform_to_schema


def input_location(spark: SparkSession, input_dir: str, table: str) -> Location:
    """Return the location that an input table is read from or written to."""
    return (
        find_raw_folder(spark, input_dir, table)
        or Location(spark, input_dir) / f"{table}.parquet"
    )


def find_raw_folder(spark: SparkSession, input_dir: str, table: str) -> Location | None:
    """Return the plain directory backing a raw-file table, or ``None`` if there is none."""
    folder = Location(spark, input_dir) / table
    return folder if table in SUFFIXES and folder.exists() else None


def input_version(spark: SparkSession, input_dir: str, table: str) -> str:
    """Return a fingerprint that changes when an input table is redelivered."""
    raw_dir = find_raw_folder(spark, input_dir, table)
    return (
        RawFiles(raw_dir) if raw_dir else input_location(spark, input_dir, table)
    ).version()


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, after validating that schema against one of its files.

    Column names are case-insensitive, and the table may be partitioned by any of its columns.
    """
    if raw_dir := find_raw_folder(spark, input_dir, table):
        return conform_to_schema(
            RawFiles(raw_dir, suffix=SUFFIXES[table])
            .whole()
            .toDF(*SCHEMAS[table].names),
            table,
        )
    location = input_location(spark, input_dir, table)
    schema = _resolve_input_schema(location, table)
    return _select_declared_columns(
        spark.read.schema(schema).parquet(location.path), schema
    )


def stream_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a Parquet input table as a stream of its existing files and any added later."""
    location = input_location(spark, input_dir, table)
    schema = _resolve_input_schema(location, table)
    # Spark can only stream a single file if its path is a glob pattern.
    path = (
        location.path.removesuffix(".parquet") + "[.]parquet"
        if location.is_file()
        else location.path
    )
    return _select_declared_columns(
        spark.readStream.schema(schema).options(**WATCH_OPTIONS).parquet(path), schema
    )


def _resolve_input_schema(location: Location, table: str) -> StructType:
    if not location.exists():
        raise SchemaError(f"{table} was not found at {location.path}")
    data_file = location.first_data_file()
    if data_file is None:
        return SCHEMAS[table]
    partition_dirs = data_file.path.removeprefix(location.path).split("/")[1:-1]
    file_schema = location.spark.read.parquet(data_file.path).schema
    return check_schema(
        table, file_schema, [dir_name.partition("=")[0] for dir_name in partition_dirs]
    )


def _select_declared_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(*(f"`{name}` AS {name.lower()}" for name in schema.names))
