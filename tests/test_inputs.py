"""Tests for reading input tables with their declared schemas and reporting validation errors."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loantide.errors import SchemaError
from loantide.settings import DEFAULTS
from loantide.sources.inputs import read_input
from loantide.sources.schemas import SCHEMAS
from tests.helpers import make_input_table, physical_plan, collect_tuples


def round_trip_input(spark, input_dir, arrow_table, table_name="credit_info"):
    pq.write_table(arrow_table, input_dir / f"{table_name}.parquet")
    return read_input(spark, str(input_dir), table_name)


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_ignores_column_case_order_and_extra_columns(
    spark, tmp_path, session_setting, case_sensitive
):
    session_setting("spark.sql.caseSensitive", case_sensitive)
    df = round_trip_input(
        spark,
        tmp_path,
        pa.table(
            {"Note": ["x"], "GRADE": pa.array([4], pa.int32()), "Request_Id": [9]}
        ),
    )
    assert df.schema == SCHEMAS["credit_info"]
    assert collect_tuples(df) == [(9, 4)]


def test_narrower_integers_are_widened(spark, tmp_path):
    arrow_table = pa.table(
        {"request_id": pa.array([9], pa.int32()), "grade": pa.array([4], pa.int8())}
    )
    assert collect_tuples(round_trip_input(spark, tmp_path, arrow_table)) == [(9, 4)]


def test_schema_error_reports_missing_columns(spark, tmp_path):
    arrow_table = make_input_table("loan_snapshot", [{}]).drop_columns(
        ["ppd", "writeoff"]
    )
    with pytest.raises(SchemaError, match="loan_snapshot lacks columns: ppd, writeoff"):
        round_trip_input(spark, tmp_path, arrow_table, "loan_snapshot")


def test_schema_error_reports_type_mismatches(spark, tmp_path):
    with pytest.raises(
        SchemaError, match="request_id is string, not bigint; grade is bigint, not int"
    ):
        round_trip_input(spark, tmp_path, pa.table({"request_id": ["9"], "grade": [4]}))


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="applications was not found"):
        read_input(spark, str(tmp_path), "applications")


def test_month_range_filter_prunes_partitions(spark, tmp_path):
    arrow_table = make_input_table(
        "loan_snapshot", [{"close_month": "201702"}, {"close_month": "201703"}]
    )
    pq.write_to_dataset(
        arrow_table, tmp_path / "loan_snapshot.parquet", partition_cols=["close_month"]
    )
    loans_df = DEFAULTS.segment_population.select(
        read_input(spark, str(tmp_path), "loan_snapshot")
    )
    assert collect_tuples(loans_df, "close_month") == [("201703",)]
    assert (
        "PartitionFilters: [isnotnull(close_month), (close_month >= 201703)"
        in physical_plan(loans_df)
    )
