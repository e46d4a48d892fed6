"""Profile every column of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NullType, StructField

from tarnhouse.functions.expressions import quote_name
from tarnhouse.operators import sketches


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row and null counts, min, max, max length and approximate distinct count per column.

    Values are compared in their native type and reported as strings. Nested values are profiled
    as JSON.
    """
    profiles = F.array(*(_profile_column(field) for field in df.schema))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _profile_column(field: StructField) -> Column:
    value = F.col(quote_name(field.name))
    if not isinstance(field.dataType, AtomicType | NullType):
        value = F.to_json(value)
    return F.struct(
        F.lit(field.name).alias("col_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("nulls"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        F.max(F.length(value.cast("string"))).alias("max_length"),
        sketches.estimate_distinct_count(sketches.hll_sketch(value)).alias(
            "approx_distinct"
        ),
    )
