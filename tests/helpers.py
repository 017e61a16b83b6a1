"""Helpers for building small test inputs and comparing results."""

import re
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loantide.sources.schemas import SCHEMAS

_DEFAULT_ROWS = {
    "loan_snapshot": {
        "loan_id": 1,
        "close_month": "201801",
        "orig_date": date(2017, 6, 15),
        "customer_id": 1,
        "receipt_no": 1,
        "portfolio_id": 1,
        "product_class": "신용",
        "product_subclass": "11",
        "ppd": 0,
        "balance": 100,
        "writeoff": 0,
        "loaded_at": datetime(2018, 2, 3),
    },
    "bureau_records": {
        "customer_id": 1,
        "record_date": date(2018, 1, 20),
        "loaded_at": datetime(2018, 2, 3),
    },
    "applications": {"receipt_no": 1, "task_type": "01", "request_id": 1},
    "credit_info": {"request_id": 1},
    "segment_history": {
        "grade": 1,
        "multi_debt": 0,
        "latent_default": 0,
        "subprime": 0,
        "balance": 1.0,
        "n": 1,
    },
    "macro_indicators": {"obs_month": "201801", "item_code1": "FMB"},
}


def month(key):
    """Convert a ``yyyyMM`` integer such as ``201801`` to the first day of that month."""
    return date(key // 100, key % 100, 1)


def make_input_table(table, rows):
    """Build an Arrow input table in which each row overrides the table's default values."""
    return pa.Table.from_pylist(
        [_DEFAULT_ROWS.get(table, {}) | row for row in rows],
        to_arrow_schema(SCHEMAS[table]),
    )


def make_input_df(spark, table, *rows):
    return spark.createDataFrame(make_input_table(table, rows), SCHEMAS[table])


def write_inputs(folder, **rows_by_table):
    """Write all input tables to ``folder``. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_input_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def make_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_monthly_df(spark, **columns):
    """Create a monthly time series of double columns, starting in January 2018."""
    rows = [
        (date(2018 + step // 12, step % 12 + 1, 1), *values)
        for step, values in enumerate(zip(*columns.values()))
    ]
    return make_df(
        spark, ", ".join(["month date", *(f"{name} double" for name in columns)]), rows
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return [tuple(row) for row in selected.orderBy(selected.columns).collect()]


def collect_by_month(df, column):
    return [row[column] for row in df.orderBy("month").collect()]


def physical_plan(df):
    """Return the initial physical plan, with expression ids removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def list_parquet_files(folder):
    """List the Parquet files under ``folder``. Spark gives every file that it writes a unique name."""
    return {str(path.relative_to(folder)) for path in folder.rglob("part-*.parquet")}


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, including nulls, in any row order. Doubles use a relative ``tolerance``."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name]
        right = expected[name].cast(actual[name].type)
        if name in float_columns:
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance / 100,
                err_msg=name,
            )
        else:
            assert left.equals(right), f"values differ in {name}"


def _to_arrow(data):
    if isinstance(data, DataFrame):
        return data.toArrow()
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return pa.table(data)
