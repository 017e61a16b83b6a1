"""Declared schemas of the input tables, and validation of sources against them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loantide.errors import SchemaError


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "loan_snapshot": _schema(
        loan_id=LongType(),
        close_month=StringType(),
        orig_date=DateType(),
        customer_id=LongType(),
        receipt_no=LongType(),
        portfolio_id=LongType(),
        product_class=StringType(),
        product_subclass=StringType(),
        ppd=IntegerType(),
        balance=LongType(),
        writeoff=LongType(),
        loaded_at=TimestampNTZType(),
    ),
    "bureau_records": _schema(
        customer_id=LongType(),
        record_date=DateType(),
        grade=IntegerType(),
        open_loans=IntegerType(),
        overdue_days=IntegerType(),
        subprime_amt=LongType(),
        loaded_at=TimestampNTZType(),
    ),
    "applications": _schema(
        receipt_no=LongType(), task_type=StringType(), request_id=LongType()
    ),
    "credit_info": _schema(request_id=LongType(), grade=IntegerType()),
    "segment_history": _schema(
        close_month=IntegerType(),
        grade=IntegerType(),
        multi_debt=IntegerType(),
        latent_default=IntegerType(),
        subprime=IntegerType(),
        balance=DoubleType(),
        n=LongType(),
    ),
    "macro_indicators": _schema(
        obs_month=StringType(),
        stat_name=StringType(),
        item_code1=StringType(),
        item_name1=StringType(),
        item_name2=StringType(),
        item_name3=StringType(),
        data_value=StringType(),
    ),
    "indicator_files": _schema(file_name=StringType(), content=BinaryType()),
    "housing_files": _schema(series_name=StringType(), content=StringType()),
}

# Stored types that the Parquet reader widens to a declared type without loss.
_NARROWER_TYPES = {
    IntegerType(): (ByteType(), ShortType()),
    LongType(): (ByteType(), ShortType(), IntegerType()),
    DoubleType(): (FloatType(),),
}


def check_schema(
    table: str, actual: StructType, partition_columns: Collection[str] = ()
) -> StructType:
    """Validate ``actual`` and return the declared schema of ``table``, using the source's column name casing.

    ``partition_columns`` are not type-checked; they take the declared type. Raises
    :class:`SchemaError` naming every missing or mistyped column; Spark itself would read a missing
    column as nulls.
    """
    name_map = _resolve_column_names(table, [*actual.names, *partition_columns])
    fields = [
        StructField(name_map[field.name], field.dataType) for field in SCHEMAS[table]
    ]
    type_mismatches = [
        f"{field.name} is {actual[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}"
        for field in fields
        if field.name in actual.names
        and actual[field.name].dataType
        not in (field.dataType, *_NARROWER_TYPES.get(field.dataType, ()))
    ]
    if type_mismatches:
        raise SchemaError(f"{table} has mistyped columns: {'; '.join(type_mismatches)}")
    return StructType(fields)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast columns to the declared schema, for sources with their own type system, such as databases."""
    name_map = _resolve_column_names(table, df.columns)
    return df.select(
        [
            F.col(name_map[field.name]).cast(field.dataType).alias(field.name)
            for field in SCHEMAS[table]
        ]
    )


def _resolve_column_names(table: str, columns: Collection[str]) -> dict[str, str]:
    name_map = {column.lower(): column for column in columns}
    missing = [name for name in SCHEMAS[table].names if name not in name_map]
    if missing:
        raise SchemaError(f"{table} lacks columns: {', '.join(missing)}")
    return name_map
