"""Create small typed DataFrames from literal rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse.errors import SchemaMismatchError
from tarnhouse.functions.expressions import quote_name


def as_schema(schema: StructType | str) -> StructType:
    """Accept a schema or its DDL text, such as ``"id int, name string"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an explicit schema.

    Rows are transferred via Arrow, so the planner has size statistics and no Python worker starts.
    """
    schema = as_schema(schema)
    _check_column_count(rows, len(schema))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def inline_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a SQL ``VALUES`` table from ``rows`` with the given column names and inferred types."""
    _check_column_count(rows, len(columns))
    row_params = [
        {f"v{r}_{c}": value for c, value in enumerate(row)}
        for r, row in enumerate(rows)
    ]
    placeholders = ", ".join(f"(:{', :'.join(params)})" for params in row_params)
    return spark.sql(
        f"SELECT * FROM VALUES {placeholders} AS literal({', '.join(map(quote_name, columns))})",
        {name: value for params in row_params for name, value in params.items()},
    )


def _check_column_count(rows: Sequence[tuple], expected_count: int) -> None:
    for row in rows:
        if len(row) != expected_count:
            raise SchemaMismatchError(f"expected {expected_count} values, got {row!r}")
