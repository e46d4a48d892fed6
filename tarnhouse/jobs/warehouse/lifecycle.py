"""Catalog smoke test: valid DDL should succeed, and conflicting or unsafe DDL should be rejected.

Run it after migrating to a new metastore or warehouse. It uses isolated databases.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.errors import CatalogError
from tarnhouse.sources.datasets import load
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.tables import Lakehouse

REPORT_SCHEMA = "step int, ok boolean, databases string, table_rows bigint"

_TABLE = "raw.regions"


def run_lifecycle_check(lake: Lakehouse, df: DataFrame) -> DataFrame:
    """Run a table's full lifecycle in an empty lakehouse and report the state after each step.

    Steps 1, 3 and 8 must be rejected, and the table recreated in step 10 must be empty.
    """

    def create_downstream_layers() -> None:
        lake.create_database("com")
        lake.create_database("cur")

    def drop_raw_layer() -> None:
        lake.drop_table(_TABLE)
        lake.drop_database("raw")

    steps = (
        lambda: lake.drop_database("raw"),
        lambda: lake.create_database("raw"),
        lambda: lake.create_database("raw"),
        lambda: lake.create_database("raw", if_missing=True),
        create_downstream_layers,
        lambda: lake.drop_table(_TABLE),
        lambda: lake.save(_TABLE, df),
        lambda: lake.drop_database("raw"),
        lambda: lake.drop_table(_TABLE),
        lambda: lake.create_parquet_table(_TABLE, df.schema),
        drop_raw_layer,
    )
    report = [
        (step_no, *_try_step(lake, step)) for step_no, step in enumerate(steps, start=1)
    ]
    return create_literal_df(lake.spark, report, REPORT_SCHEMA)


def database_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lifecycle check with the regions dataset and return its report."""
    return run_lifecycle_check(
        Lakehouse.isolated(spark), load(spark, data_dir, "region_rows")
    )


def _try_step(
    lake: Lakehouse, step: Callable[[], object]
) -> tuple[bool, str, int | None]:
    try:
        step()
        succeeded = True
    except CatalogError:
        succeeded = False
    table_rows = lake.read(_TABLE).count() if lake.has_table(_TABLE) else None
    return succeeded, ",".join(lake.databases()), table_rows
