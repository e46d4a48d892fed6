"""Read, write, convert and validate the delimited staff export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tarnhouse.errors import OperationRejectedError
from tarnhouse.functions.expressions import evaluate_once
from tarnhouse.operators.compare import bag_difference
from tarnhouse.sources.datasets import LINE_KEY, SCHEMAS, load
from tarnhouse.sources.delimited import INTEGER_PATTERN, DelimitedFormat
from tarnhouse.sources.literals import as_schema
from tarnhouse.sources.text import write_lines
from tarnhouse.tables import Lakehouse
from tarnhouse.workspace import new_folder_path

STAFF_SCHEMA = SCHEMAS["employees"]


def parse_permissive(lines: DataFrame, layout: DelimitedFormat) -> DataFrame:
    """Parse the ``line`` column into typed rows, using the same rules as a delimited table."""
    return _with_fields(lines, layout).selectExpr(*layout.columns_sql("fields"))


def load_strict(
    lake: Lakehouse,
    lines: DataFrame,
    layout: DelimitedFormat,
    table: str,
    quarantine: str | None = None,
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Validate numbered ``lines``, load them into the Parquet table ``table``, and return it.

    Invalid values are never coerced to null. A line that does not match ``layout`` is written
    unchanged to the ``quarantine`` table with its ``problem``, or fails the load if no quarantine
    is given. Overflow or division by zero in the ``derived`` columns also fails the load.
    A failed load leaves ``table`` unchanged.
    """
    if derived and lake.spark.conf.get("spark.sql.ansi.enabled").lower() != "true":
        raise OperationRejectedError(
            "derived columns are only checked with spark.sql.ansi.enabled"
        )
    error = F.col("problem")
    checked_df = _with_fields(lines, layout).withColumn(
        "problem", evaluate_once(_validation_error(layout))
    )
    if quarantine is None:
        raise_expr = F.raise_error(F.format_string("%s, line %d: %s", *LINE_KEY, error))
        valid_df = checked_df.filter(F.when(error.isNull(), True).otherwise(raise_expr))
    else:
        lake.save(
            quarantine,
            checked_df.filter(error.isNotNull()).select(*LINE_KEY, "line", error),
        )
        valid_df = checked_df.filter(error.isNull())
    typed_df = valid_df.selectExpr(*LINE_KEY, *layout.columns_sql("fields"))
    return lake.save(table, typed_df.withColumns(derived or {}))


def delimited_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staff export to files, create a typed table over them and read it by name."""
    folder = new_folder_path(spark, "staff-export")
    write_lines(load(spark, data_dir, "employee_lines"), "line", folder)
    lake = Lakehouse.isolated(spark)
    lake.create_database("raw")
    lake.create_delimited_table(
        "raw.staff_export", STAFF_SCHEMA, "Staff export", location=folder
    )
    return lake.read("raw.staff_export")


def delimited_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export employees as text and return each one's serialized line or rejection reason."""
    lake = Lakehouse.isolated(spark)
    lake.create_database("cur")
    export = lake.create_delimited_table("cur.staff_export", STAFF_SCHEMA)
    quarantine = lake.create_parquet_table(
        "cur.staff_export_quarantine", export.quarantine_schema
    )
    export.insert(load(spark, data_dir, "employees"), quarantine)
    stored_df = _with_fields(export.lines().toDF("line"), export.layout)
    accepted_df = stored_df.selectExpr(export.layout.columns_sql("fields")[0], "line")
    rejected_df = quarantine.read().select("employee_id", "reason")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def strict_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff export in strict mode and return each line's typed values or its error."""
    lake = Lakehouse.isolated(spark)
    lake.create_database("com")
    lines = load(spark, data_dir, "employee_lines")
    layout = _staff_format()
    loaded_df = load_strict(lake, lines, layout, "com.staff", "com.staff_quarantine")
    rejected_df = lake.read("com.staff_quarantine").drop("line")
    return rejected_df.unionByName(loaded_df, allowMissingColumns=True)


def text_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the staff table and its text export."""
    exported = parse_permissive(
        load(spark, data_dir, "employee_lines"), _staff_format()
    )
    employees = load(spark, data_dir, "employees")
    return bag_difference(employees, exported, ("parquet_rows", "text_rows"))


def _staff_format() -> DelimitedFormat:
    return DelimitedFormat(as_schema(STAFF_SCHEMA))


def _with_fields(lines: DataFrame, layout: DelimitedFormat) -> DataFrame:
    return lines.withColumn("fields", F.expr(layout.split_sql("line")))


def _validation_error(layout: DelimitedFormat) -> Column:
    """Return a line's first validation error. Error codes use the last word of the column name."""
    error = F.when(F.size("fields") != len(layout.schema), "field_count")
    for position, field in enumerate(layout.schema):
        if isinstance(field.dataType, StringType):
            continue
        label = field.name.rpartition("_")[2]
        raw_value = F.expr(layout.text_sql("fields", position))
        cast_failed = (
            raw_value.isNotNull()
            & F.expr(layout.value_sql("fields", position)).isNull()
        )
        if isinstance(field.dataType, IntegralType):
            error = error.when(
                cast_failed & raw_value.rlike(INTEGER_PATTERN), f"{label}_overflow"
            )
        error = error.when(cast_failed, f"bad_{label}")
    return error
