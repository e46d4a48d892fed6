"""Region data stored in three table formats: Parquet, delimited text and versioned."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.ranking import first_per_group
from tarnhouse.sources.datasets import load
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.tables import Lakehouse, Merge, Version, VersionedTable
from tarnhouse.workspace import new_folder_path

REGION_SCHEMA = "region_id string, region_name string, table_type string"

PARQUET_TABLE = "raw.regions_spark"
TEXT_TABLE = "raw.regions_hive"
VERSIONED_TABLE = "raw.regions_delta"
REGION_TABLES = (PARQUET_TABLE, TEXT_TABLE, VERSIONED_TABLE)
TEXT_QUARANTINE = "raw.regions_hive_quarantine"
TEXT_COMMENT = "User information table"

_INSERT_ONLY_MERGE = Merge(on=["region_id"], update_when=None)


def load_region_tables(lake: Lakehouse, regions: DataFrame) -> None:
    """Recreate the three tables and insert ``regions`` into each, tagged with the table type.

    Rows that cannot be represented as delimited text go to the text table's quarantine.
    """

    def with_table_type(table_type: str) -> DataFrame:
        return regions.select("region_id", "region_name", F.lit(table_type))

    lake.create_layers()
    for name in (*REGION_TABLES, TEXT_QUARANTINE):
        lake.drop_table(name)
    lake.create_parquet_table(PARQUET_TABLE, REGION_SCHEMA).insert(
        with_table_type("spark")
    )
    text = lake.create_delimited_table(TEXT_TABLE, REGION_SCHEMA, TEXT_COMMENT)
    text.insert(
        with_table_type("hive"),
        lake.create_parquet_table(TEXT_QUARANTINE, text.quarantine_schema),
    )
    lake.create_versioned_table(VERSIONED_TABLE, REGION_SCHEMA).insert(
        with_table_type("delta")
    )


def read_region_tables(lake: Lakehouse) -> DataFrame:
    """Return the union of all three tables, keeping duplicates."""
    return reduce(DataFrame.union, map(lake.read, REGION_TABLES))


def rebuild_regions(
    lake: Lakehouse, regions: DataFrame, id_to_delete: str = "1"
) -> DataFrame:
    """Reload the tables, delete one region from the versioned table, and return their union.

    Only the versioned table supports deletes.
    """
    load_region_tables(lake, regions)
    lake.table(VERSIONED_TABLE).delete(F.col("region_id") == id_to_delete)
    return read_region_tables(lake)


def add_new_regions(
    table: VersionedTable, source_df: DataFrame, quarantine_dir: str
) -> Version:
    """Insert the earliest source row for each ID not already in ``table``. Reloads are idempotent.

    ``quarantine_dir`` is overwritten with the rows that have a null ID.
    """
    has_id = F.col("region_id").isNotNull()
    overwrite_folder(source_df.filter(~has_id), quarantine_dir)
    order_by = ["load_no", F.asc_nulls_last("region_name")]
    deduplicated_df = first_per_group(source_df.filter(has_id), ["region_id"], order_by)
    return table.merge(deduplicated_df, _INSERT_ONLY_MERGE)


def multi_format_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three region tables after deleting region 1 from the versioned table."""
    return rebuild_regions(
        Lakehouse.isolated(spark), load(spark, data_dir, "region_rows")
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three region tables and report their columns, format, comment, size and location."""
    lake = Lakehouse.isolated(spark)
    load_region_tables(lake, load(spark, data_dir, "region_rows"))
    return reduce(DataFrame.union, map(lake.describe, REGION_TABLES))


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions from the initial load, plus those with new IDs from later loads."""
    regions = load(spark, data_dir, "region_rows")
    table = VersionedTable.from_rows(
        regions.filter("load_no <= 1"), new_folder_path(spark, "regions")
    )
    add_new_regions(
        table, regions.filter("load_no > 1"), new_folder_path(spark, "quarantine")
    )
    return table.read()
