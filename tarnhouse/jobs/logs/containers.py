"""Parse ``yarn logs`` output: one file per application, with container logs delimited by markers.

::

    Container: container_1700000000000_0007_01_000002 on worker-3_8041
    LogType:stderr
    LogContents:
    24/03/05 10:11:12 WARN Loader: slow read
    End of LogType:stderr

Any of these markers may be missing, so lines are attributed using only the markers present.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.windows import BlockedWindow, Running, get_block_id
from tarnhouse.sources.datasets import LINE_KEY, SCHEMAS, dataset_path, load
from tarnhouse.sources.literals import as_schema
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.workspace import materialize, new_folder_path

log = logging.getLogger(__name__)

UNPLACED_DATASET = "unplaced_container_lines"

_HEADER = r"^Container: (container_(?:e\d+_)?(\d+_\d+)_\d+_\d+) on ([^ ]+)[_:]\d+\z"
_TYPE = "LogType:"
_START = "LogContents:"
_END = "End of LogType:"


def split_container_logs(lines: DataFrame) -> DataFrame:
    """Tag distinct content lines with ``app_id``, ``container_id``, ``host`` and ``log_type``.

    A line is log content if the preceding marker is a start marker. An end marker resets the
    container and log type to null; a new header also resets the log type.
    """
    line = F.col("line")
    is_header = line.rlike(_HEADER)
    is_type = line.startswith(_TYPE)
    is_end = line.startswith(_END)
    is_marker = is_header | is_type | is_end | (line == _START)
    container = F.struct(
        F.concat(F.lit("application_"), F.regexp_extract(line, _HEADER, 2)).alias(
            "app_id"
        ),
        F.regexp_extract(line, _HEADER, 1).alias("container_id"),
        F.regexp_extract(line, _HEADER, 3).alias("host"),
    )
    log_type = F.substr(line, F.lit(len(_TYPE) + 1))
    state = {
        "is_open": _forward_fill(is_marker, line == _START),
        "container": _forward_fill(is_header | is_end, F.when(is_header, container)),
        "name": _forward_fill(is_header | is_type | is_end, F.when(is_type, log_type)),
    }
    return (
        BlockedWindow(["file_path"], ["line_no"], get_block_id("line_no"))
        .accumulate(lines.select(*LINE_KEY, line, "arrived_at").distinct(), state)
        .filter(~is_marker & F.col("is_open.value"))
        .selectExpr(
            *LINE_KEY,
            "container.value.*",
            "name.value AS log_type",
            "line",
            "arrived_at"
        )
    )


def land_container_logs(lines: DataFrame, data_dir: str) -> DataFrame:
    """Split aggregated logs, overwrite the service logs in ``data_dir``, and return the lines.

    Each container log gets its own ``file_path``, so a stack trace never spans two logs.
    Lines without a host are quarantined in ``UNPLACED_DATASET``, and their count is logged.
    """
    split_lines = materialize(split_container_logs(lines))
    log_path = F.concat_ws("/", "file_path", "container_id", "log_type")
    service_lines = (
        split_lines.filter("host IS NOT NULL")
        .withColumns({"file_path": log_path, "layout": F.lit("spark")})
        .select(*as_schema(SCHEMAS["service_log_lines"]).names)
    )
    overwrite_folder(service_lines, dataset_path(data_dir, "service_log_lines"))
    quarantined = overwrite_folder(
        split_lines.filter("host IS NULL"), dataset_path(data_dir, UNPLACED_DATASET)
    )
    log.info("set aside %d container log lines without a host", quarantined.count())
    return split_lines.drop("arrived_at")


def container_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregated log lines with their application, container, host and log type."""
    lines = load(spark, data_dir, "aggregated_log_lines")
    return land_container_logs(lines, new_folder_path(spark, "container-logs"))


def _forward_fill(condition: Column, value: Column) -> Running:
    """Forward-fill ``value``, even if null, from the most recent line matching ``condition``."""
    return Running.max(F.when(condition, F.struct("line_no", value.alias("value"))))
