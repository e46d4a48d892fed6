"""Storage inventory: file counts and sizes by directory, from a file listing or a filesystem scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions import paths
from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.operators import quantiles
from tarnhouse.sources.datasets import load
from tarnhouse.sources.folder_trees import walk_folders

BLOCK_BYTES = 128 * 1024 * 1024
REPLICATION_FACTOR = 3

# Rank file sizes in 4 MiB buckets, so each task sorts at most about four million distinct values.
_SIZE_BITS = 22


def get_listed_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to files and add each file's parent ``directory``."""
    return listing.filter("NOT is_dir").withColumn(
        "directory", paths.parent_directory("path")
    )


def summarize_listing(listing: DataFrame, pattern: str = "*.jar") -> DataFrame:
    """Count files and bytes directly in each directory, in total and matching ``pattern``."""
    matches = paths.name_matches("path", pattern)
    return (
        get_listed_files(listing)
        .groupBy("directory")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.count_if(matches).alias("matching_files"),
            sum_or_zero(F.when(matches, F.col("size_bytes"))).alias("matching_bytes"),
        )
    )


def summarize_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Return the count and size of data files matching ``pattern`` per directory under ``root``.

    Empty and hidden files are excluded. Only file metadata is read.
    """
    return walk_folders(spark, root, pattern).filter("files > 0")


def compute_directory_usage(listing: DataFrame) -> DataFrame:
    """Compute recursive totals of files, bytes and replicated bytes for each directory.

    Files are pre-aggregated by parent directory, so only directory rows are exploded to ancestors.
    """
    is_file = ~F.col("is_dir")
    agg_exprs = [
        *(sum_or_zero(name).alias(name) for name in ("files", "bytes", "disk_bytes")),
        F.max("newest_at").alias("newest_at"),
    ]
    entry_usage = listing.select(
        F.when(is_file, paths.parent_directory("path"))
        .otherwise(F.col("path"))
        .alias("directory"),
        F.when(is_file, 1).alias("files"),
        F.when(is_file, F.col("size_bytes")).alias("bytes"),
        F.when(is_file, F.col("size_bytes") * F.col("replication")).alias("disk_bytes"),
        F.when(is_file, F.col("modified_at")).alias("newest_at"),
    )
    return (
        entry_usage.groupBy("directory")
        .agg(*agg_exprs)
        .withColumn("directory", F.explode(paths.with_ancestors("directory")))
        .groupBy("directory")
        .agg(*agg_exprs)
    )


def find_small_files(listing: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find directories with more files than their total size requires, and report the excess."""
    data_files = get_listed_files(listing).filter(
        (F.col("size_bytes") > 0) & ~paths.is_hidden("path")
    )
    size_histogram = quantiles.histogram(data_files, ["directory"], "size_bytes")
    dir_stats = quantiles.summarize(
        quantiles.rank_values(size_histogram, ["directory"], block_bits=_SIZE_BITS),
        ["directory"],
        files=quantiles.row_count(),
        bytes=quantiles.total(),
        median_bytes=quantiles.percentile(50),
    )
    return (
        dir_stats.withColumn(
            "needed_files", F.expr(f"(bytes - 1) DIV {block_bytes:d} + 1")
        )
        .withColumn("excess_files", F.col("files") - F.col("needed_files"))
        .filter("excess_files > 0")
    )


def find_replication_gaps(
    listing: DataFrame, replication: int = REPLICATION_FACTOR
) -> DataFrame:
    """Report files with fewer than ``replication`` replicas and the bytes to copy, by directory.

    ``single_copy_bytes`` is the data at risk from a single disk failure. Empty files are excluded
    because they have no blocks.
    """
    size = F.col("size_bytes")
    replicas = F.col("replication")
    return (
        get_listed_files(listing)
        .filter((replicas < replication) & (size > 0))
        .groupBy("directory")
        .agg(
            F.count("*").alias("files"),
            sum_or_zero(F.when(replicas <= 1, size)).alias("single_copy_bytes"),
            F.sum(size * (replication - replicas)).alias("bytes_to_copy"),
        )
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts and sizes per cluster directory, for all files and for JAR files."""
    return summarize_listing(load(spark, data_dir, "file_listing"))


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recursive disk usage for each cluster directory."""
    return compute_directory_usage(load(spark, data_dir, "file_listing"))


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster directories that would benefit from compaction."""
    return find_small_files(load(spark, data_dir, "file_listing"))


def replication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster directories containing files with fewer than three replicas."""
    return find_replication_gaps(load(spark, data_dir, "file_listing"))
