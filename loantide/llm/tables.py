"""Read corpus tables from an input directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{table}.parquet")
