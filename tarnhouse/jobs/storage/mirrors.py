"""Source-to-target synchronization for datasets and directory trees.

Both use the same rule: load an empty target, refresh one that differs, and skip one that matches.
Comparing counts is cheap, but misses changes that leave the count the same.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.paths import parent_directory
from tarnhouse.operators.compare import bag_difference
from tarnhouse.sources import filesystem
from tarnhouse.sources.datasets import load
from tarnhouse.sources.parquet import (
    read_folder,
    check_target_not_input,
    overwrite_folder,
)

COMPARISON_MODES = ("count", "rows")


@dataclass(frozen=True)
class SyncResult:
    """The action taken, the pre-sync row counts, and whether the target is now in sync."""

    action: str
    source_rows: int
    target_rows: int
    in_sync: bool


def sync_dataset(
    source: DataFrame, target_dir: str, compare: str = "count"
) -> SyncResult:
    """Mirror ``source`` to a Parquet directory, writing only if the target is empty or differs.

    ``in_sync`` is true if the source and target end up with the same non-zero row count.
    """
    if compare not in COMPARISON_MODES:
        raise ValueError(
            f"unknown comparison {compare!r}; choose from {', '.join(COMPARISON_MODES)}"
        )
    check_target_not_input(source, target_dir)
    spark = source.sparkSession
    source_rows = source.count()
    target_exists = filesystem.exists(spark, target_dir)
    target_rows = (
        read_folder(spark, target_dir, source.schema).count() if target_exists else 0
    )
    if not target_rows:
        action = "load"
    elif source_rows != target_rows or (
        compare == "rows" and _rows_differ(source, target_dir)
    ):
        action = "refresh"
    else:
        action = "none"
    rows_after = (
        target_rows
        if action == "none"
        else overwrite_folder(source, target_dir).count()
    )
    return SyncResult(
        action, source_rows, target_rows, in_sync=0 < source_rows == rows_after
    )


def find_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the files that are ``missing``, ``extra`` or ``resized`` in the target listing."""
    drift = (
        F.when(F.col("target_bytes").isNull(), "missing")
        .when(F.col("source_bytes").isNull(), "extra")
        .otherwise("resized")
    )
    return (
        _join_listings(source, target)
        .filter("NOT source_bytes <=> target_bytes")
        .select("path", drift.alias("drift"), "source_bytes", "target_bytes")
    )


def plan_sync(source: DataFrame, target: DataFrame) -> DataFrame:
    """Choose a sync action per source directory from file counts, and flag drift they miss."""
    action = (
        F.when(F.col("target_files") == 0, "load")
        .when(F.col("target_files") != F.col("source_files"), "refresh")
        .otherwise("none")
    )
    return (
        _join_listings(source, target)
        .groupBy(parent_directory("path").alias("directory"))
        .agg(
            F.count("source_bytes").alias("source_files"),
            F.count("target_bytes").alias("target_files"),
            F.expr("bool_or(NOT source_bytes <=> target_bytes) AS differs"),
        )
        .filter("source_files > 0")
        .withColumns(
            {"action": action, "hidden_drift": (action == "none") & F.col("differs")}
        )
        .drop("differs")
    )


def mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files to copy, remove or replace to bring the cluster's mirror in sync."""
    source = load(spark, data_dir, "file_listing")
    target = load(spark, data_dir, "mirror_listing")
    return find_drift(source, target)


def mirror_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which directories of the cluster's mirror need a load or a refresh."""
    source = load(spark, data_dir, "file_listing")
    target = load(spark, data_dir, "mirror_listing")
    return plan_sync(source, target)


def _rows_differ(source: DataFrame, target_dir: str) -> bool:
    target = source.sparkSession.read.parquet(filesystem.escape_glob(target_dir))
    if dict(target.dtypes) != dict(source.dtypes):
        return True
    return not bag_difference(source, target).isEmpty()


def _join_listings(source: DataFrame, target: DataFrame) -> DataFrame:
    source_files = source.filter("NOT is_dir").selectExpr(
        "path", "size_bytes AS source_bytes"
    )
    target_files = target.filter("NOT is_dir").selectExpr(
        "path", "size_bytes AS target_bytes"
    )
    return source_files.join(target_files, "path", "full")
