"""Commands to run ad hoc SQL and to list, create and drop databases and tables."""

import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.cli.commands import (
    LAKEHOUSE_OPTIONS,
    KEY_VALUE_SETTINGS,
    Argument,
    CommandGroup,
)
from tarnhouse.errors import OperationRejectedError, TarnhouseError
from tarnhouse.plans.worksheet import run_worksheet
from tarnhouse.tables import Lakehouse

_DATABASE = Argument("database", "the name of a database")
_TABLE = Argument("table", "a name such as raw.regions")

commands = CommandGroup()


@commands.add(
    Argument("--file", "a file of SQL statements, separated by semicolons", type=Path),
    Argument("--sql", "the statement or statements themselves"),
    Argument(
        "--input",
        "a Parquet path for ${NAME}",
        **KEY_VALUE_SETTINGS,
        action="append",
        dest="inputs",
    ),
    Argument(
        "--keep-going", "do not stop at a statement that fails", action="store_true"
    ),
    *LAKEHOUSE_OPTIONS,
)
def worksheet(
    spark: SparkSession,
    file: Path | None = None,
    sql: str | None = None,
    inputs: Sequence = (),
    keep_going: bool = False,
    **lake: str,
) -> None:
    """Run SQL statements in order, showing the status and a result preview for each."""
    if (file is None) == (sql is None):
        raise OperationRejectedError("give either --file or --sql")
    input_dfs = {name: spark.read.parquet(path) for name, path in inputs}
    sql_text = file.read_text() if file else sql
    results = run_worksheet(Lakehouse(spark, **lake), sql_text, input_dfs, keep_going)
    for number, result_df, error in results:
        if error:
            print(f"statement {number} failed: {error}", file=sys.stderr)
        else:
            print(f"statement {number} succeeded")
        if result_df is not None:
            result_df.show(truncate=False)
    if failed_statements := [str(result.number) for result in results if result.error]:
        raise TarnhouseError(f"failed statements: {', '.join(failed_statements)}")


@commands.add(*LAKEHOUSE_OPTIONS)
def databases(spark: SparkSession, **lake: str) -> None:
    """List the databases."""
    print(*Lakehouse(spark, **lake).databases(), sep="\n")


@commands.add(_DATABASE, *LAKEHOUSE_OPTIONS)
def tables(spark: SparkSession, database: str, **lake: str) -> None:
    """List all tables in a database, regardless of format."""
    print(*Lakehouse(spark, **lake).tables(database), sep="\n")


@commands.add(_DATABASE, *LAKEHOUSE_OPTIONS)
def create_database(spark: SparkSession, database: str, **lake: str) -> None:
    """Create a database that does not exist yet."""
    Lakehouse(spark, **lake).create_database(database)


@commands.add(_DATABASE, *LAKEHOUSE_OPTIONS)
def drop_database(spark: SparkSession, database: str, **lake: str) -> None:
    """Drop an empty database."""
    Lakehouse(spark, **lake).drop_database(database)


@commands.add(_TABLE, *LAKEHOUSE_OPTIONS)
def drop_table(spark: SparkSession, table: str, **lake: str) -> None:
    """Drop a Parquet, text or versioned table. External table files are not deleted."""
    Lakehouse(spark, **lake).drop_table(table)


@commands.add(
    _TABLE,
    Argument("folder", "the existing text files"),
    Argument("columns", "names and types, such as 'id bigint, name string'"),
    Argument("--delimiter", "what separates the fields (default: a comma)"),
    Argument("--comment", "a description of the table"),
    *LAKEHOUSE_OPTIONS,
)
def declare_delimited(
    spark: SparkSession,
    table: str,
    folder: str,
    columns: str,
    delimiter: str = ",",
    comment: str | None = None,
    **lake: str,
) -> DataFrame:
    """Create and preview an external table over delimited files, using the given schema."""
    lakehouse = Lakehouse(spark, **lake)
    return lakehouse.create_delimited_table(
        table, columns, comment, folder, delimiter
    ).read()
