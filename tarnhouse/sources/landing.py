"""Ingest raw cluster and user files into the datasets of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.sources.datasets import SCHEMAS, dataset_path
from tarnhouse.sources.event_logs import read_event_log_folder
from tarnhouse.sources.listings import read_listing_folder
from tarnhouse.sources.literals import as_schema
from tarnhouse.sources.parquet import check_no_overlap, overwrite_folder
from tarnhouse.sources.service_logs import read_host_log_folders
from tarnhouse.sources.text import read_numbered_lines


def read_book_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read book lines, one book per file, using a hash of the relative path as ``book_id``."""
    return read_numbered_lines(spark, folder).select(
        F.xxhash64("file_path").alias("book_id"),
        "line_no",
        F.col("line").alias("value"),
    )


READERS = {
    "book_lines": read_book_folder,
    "employee_lines": read_numbered_lines,
    "event_log_lines": read_event_log_folder,
    "service_log_lines": read_host_log_folders,
    "audit_log_lines": read_numbered_lines,
    "file_listing": read_listing_folder,
    "mirror_listing": read_listing_folder,
}


def land_dataset(
    spark: SparkSession, name: str, folder: str, data_dir: str
) -> DataFrame:
    """Ingest the files in ``folder``, overwriting dataset ``name`` in ``data_dir``."""
    target_path = dataset_path(data_dir, name)
    check_no_overlap(spark, folder, target_path)
    df = READERS[name](spark, folder)
    return overwrite_folder(df.select(*as_schema(SCHEMAS[name]).names), target_path)
