"""Commands to load, modify and inspect tables."""

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.cli.commands import (
    EMPLOYEES_ARG,
    LAKEHOUSE_OPTIONS,
    KEY_VALUE_SETTINGS,
    REGIONS_ARG,
    Argument,
    CommandGroup,
)
from tarnhouse.jobs.staff.replica import DepartmentAges, StaffReplica
from tarnhouse.jobs.warehouse.regions import rebuild_regions
from tarnhouse.plans.staff_summary import refresh_staff_summary
from tarnhouse.plans.steps import load_steps, run_steps
from tarnhouse.session import configure_shuffle_partitions
from tarnhouse.tables import Lakehouse, Merge, Version, VersionedTable

_TABLE = Argument("table", "a versioned table: its name, or a path with a slash")
_WHERE = Argument("where", "a SQL condition")
_SOURCE = Argument("source", "a Parquet dataset")
_KEY = Argument("--on", "the key columns", nargs="+", required=True)

commands = CommandGroup()


@commands.add(
    Argument("steps", "a TOML file with one [[step]] section per table", type=Path),
    Argument(
        "--param",
        "a value for :NAME",
        **KEY_VALUE_SETTINGS,
        action="append",
        dest="params",
    ),
    Argument(
        "--input",
        "a Parquet path for ${NAME}",
        **KEY_VALUE_SETTINGS,
        action="append",
        dest="inputs",
    ),
    *LAKEHOUSE_OPTIONS,
)
def sql(
    spark: SparkSession,
    steps: Path,
    params: Sequence = (),
    inputs: Sequence = (),
    **lake: str
) -> DataFrame:
    """Run the SQL steps in a TOML file, saving each result as a table."""
    parameters = {name: _parse_scalar(value) for name, value in params}
    input_dfs = {name: spark.read.parquet(path) for name, path in inputs}
    configure_shuffle_partitions(spark, *(path for _, path in inputs))
    return run_steps(
        Lakehouse(spark, **lake), load_steps(steps.read_text()), parameters, input_dfs
    )


@commands.add(EMPLOYEES_ARG, REGIONS_ARG, *LAKEHOUSE_OPTIONS)
def staff_summary(
    spark: SparkSession, employees: str, regions: str, **lake: str
) -> DataFrame:
    """Refresh the staff and region tables from the raw layer through to the cur layer."""
    configure_shuffle_partitions(spark, employees, regions)
    read = spark.read.parquet
    return refresh_staff_summary(
        Lakehouse(spark, **lake), read(employees), read(regions)
    )


@commands.add(
    EMPLOYEES_ARG,
    Argument("changes", "a batch of the staff's change feed, as Parquet"),
    Argument("folder", "where the changed staff is kept between runs"),
    *LAKEHOUSE_OPTIONS,
)
def refresh_ages(
    spark: SparkSession, employees: str, changes: str, folder: str, **lake: str
) -> DataFrame:
    """Incrementally refresh the mean age per department in the cur layer from a CDC batch."""
    configure_shuffle_partitions(spark, employees, changes)
    replica = StaffReplica.open(spark.read.parquet(employees), folder)
    ages = DepartmentAges.open(Lakehouse(spark, **lake), replica)
    ages.apply(spark.read.parquet(changes))
    return ages.read()


@commands.add(REGIONS_ARG, *LAKEHOUSE_OPTIONS)
def region_tables(spark: SparkSession, regions: str, **lake: str) -> DataFrame:
    """Load regions into tables of all three formats and show their union."""
    return rebuild_regions(Lakehouse(spark, **lake), spark.read.parquet(regions))


@commands.add(Argument("table", "the name of a table of any format"))
def describe(spark: SparkSession, table: str) -> DataFrame:
    """Show the schema, format, comment, size and location of a catalog table."""
    return Lakehouse(spark).describe(table)


@commands.add(_TABLE)
def history(spark: SparkSession, table: str) -> DataFrame:
    """Show the commit history of a versioned table, newest first."""
    return _open(spark, table).history()


@commands.add(
    _TABLE,
    Argument("--version", "as of this version", type=int),
    Argument(
        "--timestamp", "as of this time, in UTC by default", type=datetime.fromisoformat
    ),
)
def show(
    spark: SparkSession,
    table: str,
    version: int | None = None,
    timestamp: datetime | None = None,
) -> DataFrame:
    """Show a versioned table's latest snapshot, or time travel to a version or timestamp."""
    return _open(spark, table).read(version, timestamp)


@commands.add(
    _TABLE,
    Argument("before", "the earlier version", type=int),
    Argument("after", "the later version", type=int),
    _KEY,
)
def diff(
    spark: SparkSession, table: str, before: int, after: int, on: list[str]
) -> DataFrame:
    """Show the rows that were inserted, deleted or updated between two versions."""
    return _open_table_and_size_shuffles(spark, table).diff(before, after, on)


@commands.add(
    _TABLE,
    _SOURCE,
    Argument(
        "--allow-new-columns",
        "widen the table instead of refusing",
        action="store_true",
    ),
)
def append(
    spark: SparkSession, table: str, source: str, allow_new_columns: bool = False
) -> Version:
    """Append a Parquet dataset to a versioned table, matching columns by name."""
    return _open(spark, table).append(spark.read.parquet(source), allow_new_columns)


@commands.add(_TABLE, _WHERE)
def delete(spark: SparkSession, table: str, where: str) -> Version:
    """Delete rows matching a SQL predicate from a versioned table."""
    return _open(spark, table).delete(where)


@commands.add(
    _TABLE,
    _WHERE,
    Argument("assignments", "a column and SQL for it", **KEY_VALUE_SETTINGS, nargs="+"),
)
def update(
    spark: SparkSession, table: str, where: str, assignments: Sequence
) -> Version:
    """Update rows matching a SQL predicate in a versioned table."""
    return _open(spark, table).update(where, dict(assignments))


@commands.add(_TABLE, _SOURCE, _KEY)
def merge(spark: SparkSession, table: str, source: str, on: list[str]) -> Version:
    """Upsert a Parquet dataset into a versioned table."""
    return _open_table_and_size_shuffles(spark, table, source).merge(
        spark.read.parquet(source), Merge(on)
    )


@commands.add(_TABLE, Argument("version", "the version to go back to", type=int))
def restore(spark: SparkSession, table: str, version: int) -> Version:
    """Restore a table to an earlier version."""
    return _open(spark, table).restore(version)


@commands.add(
    _TABLE,
    Argument(
        "--files", "the most files to write (default: as the size needs)", type=int
    ),
    Argument("--sort-by", "columns by which to sort and cut the rows", nargs="+"),
)
def compact(
    spark: SparkSession,
    table: str,
    files: int | None = None,
    sort_by: Sequence[str] = (),
) -> Version:
    """Compact a versioned table into fewer files, optionally sorting the rows."""
    return _open(spark, table).compact(files, sort_by)


def _open(spark: SparkSession, name_or_path: str) -> VersionedTable:
    if "/" in name_or_path:
        return VersionedTable(spark, name_or_path)
    return Lakehouse(spark).versioned_table(name_or_path)


def _open_table_and_size_shuffles(
    spark: SparkSession, name_or_path: str, *others: str
) -> VersionedTable:
    table = _open(spark, name_or_path)
    configure_shuffle_partitions(spark, table.location, *others)
    return table


def _parse_scalar(value: str) -> object:
    """Parse ``value`` as JSON (e.g. a number or boolean), falling back to the raw string."""
    try:
        return json.loads(value)
    except ValueError:
        return value
