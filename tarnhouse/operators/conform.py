"""Schema enforcement and type coercion for writes, shared by all table formats.

The rules follow ANSI store assignment: any atomic type can be cast to string and numeric types to
each other, but strings are never cast to numbers. Values that overflow fail the write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DateType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tarnhouse.errors import SchemaMismatchError
from tarnhouse.functions.expressions import quote_name

_COMPATIBLE_TYPE_GROUPS = (NumericType, (DateType, TimestampType, TimestampNTZType))


def is_assignable(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``source_type`` values can be stored in a ``target_type`` column."""
    match source_type, target_type:
        case NullType(), _:
            return True
        case AtomicType(), StringType():
            return True
        case ArrayType(), ArrayType():
            return is_assignable(source_type.elementType, target_type.elementType)
        case MapType(), MapType():
            return source_type.keyType == target_type.keyType and is_assignable(
                source_type.valueType, target_type.valueType
            )
        case StructType(), StructType():
            return len(source_type) == len(target_type) and all(
                is_assignable(a.dataType, b.dataType)
                for a, b in zip(source_type, target_type, strict=True)
            )
    return source_type == target_type or any(
        isinstance(source_type, group) and isinstance(target_type, group)
        for group in _COMPATIBLE_TYPE_GROUPS
    )


def cast_to_field(value: Column, source_type: DataType, field: StructField) -> Column:
    """Cast ``value`` from ``source_type`` to the data type of ``field``."""
    target_type = field.dataType
    if source_type == target_type:
        return value
    if not is_assignable(source_type, target_type):
        raise SchemaMismatchError(
            f"column {field.name} is {target_type.simpleString()} "
            f"and cannot take {source_type.simpleString()}"
        )
    if not isinstance(target_type, NumericType):
        return value.cast(target_type)
    # A plain cast would wrap around on overflow when ANSI mode is disabled.
    converted = value.try_cast(target_type)
    message = F.concat(value.cast("string"), F.lit(f" overflows column {field.name}"))
    overflows = value.isNotNull() & converted.isNull()
    return F.when(overflows, F.raise_error(message)).otherwise(converted)


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to ``schema``, matching them by position as ``INSERT`` does."""
    if len(df.schema) != len(schema):
        raise SchemaMismatchError(
            f"the table has {len(schema)} columns, not {len(df.schema)}"
        )
    return df.toDF(*schema.names).select(
        *(
            cast_to_field(
                F.col(quote_name(field.name)), source_field.dataType, field
            ).alias(field.name)
            for source_field, field in zip(df.schema, schema, strict=True)
        )
    )


def by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema`` by name, filling missing columns with nulls."""
    if extra_fields := find_new_fields(df, schema):
        names = ", ".join(field.name for field in extra_fields)
        raise SchemaMismatchError(f"the table has no column {names}")
    source_names = {name.lower() for name in df.columns}
    ordered_cols = (
        F.col(quote_name(n)) if n.lower() in source_names else F.lit(None)
        for n in schema.names
    )
    return conform_by_position(df.select(*ordered_cols), schema)


def find_new_fields(df: DataFrame, schema: StructType) -> list[StructField]:
    """Return the fields of ``df`` missing from ``schema``. Names are case-insensitive, as in SQL."""
    existing_names = {name.lower() for name in schema.names}
    return [
        field
        for field in df.schema.toNullable()
        if field.name.lower() not in existing_names
    ]
