"""Default SparkSession setup for callers that do not provide their own."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tarnhouse.sources import filesystem

DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# On-disk data expands several times over in a shuffle, and a partition should still fit in memory.
STORED_BYTES_PER_PARTITION = 128 * 1024 * 1024
MAX_PARTITIONS = 200_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, *paths: str) -> None:
    """Set the initial shuffle partition count based on the size of the data in ``paths``.

    Adaptive query execution coalesces small partitions, but never adds partitions to an
    aggregation. An initial count already set on the session is left unchanged.
    """
    if spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is not None:
        return
    existing_paths = (path for path in paths if filesystem.exists(spark, path))
    num_partitions = (
        sum(filesystem.total_bytes(spark, p) for p in existing_paths)
        // STORED_BYTES_PER_PARTITION
    )
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, min(num_partitions, MAX_PARTITIONS))
