"""Read and parse daemon and container logs in the Spark, Hadoop and Hive log layouts.

An *entry* is a line that fully matches its layout and has a valid timestamp::

    spark   24/03/05 10:11:12 WARN Loader: slow read
    hadoop  2024-03-05 10:11:12,345 ERROR org.example.Loader: failed: disk
    hive    2024-03-05T10:11:12,345  INFO [main] example.Loader: done
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import evaluate_once
from tarnhouse.sources.datasets import LINE_KEY, load_for_parsing
from tarnhouse.sources.text import read_numbered_lines

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")
ERROR_LEVELS = ("ERROR", "FATAL")

TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SHORT_TIMESTAMP_PATTERN = rf"\d\d/\d\d/\d\d {TIME_OF_DAY_PATTERN}"
_LONG_TIMESTAMP_PATTERN = rf"\d\d\d\d-\d\d-\d\d[ T]{TIME_OF_DAY_PATTERN},\d\d\d"
_SHORT_TIMESTAMP_LENGTH = len("yy/MM/dd HH:mm:ss")
_LONG_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss,SSS")

# Maps each layout to regexes for its timestamp and thread field (between the level and the logger).
LAYOUTS = {
    "spark": (_SHORT_TIMESTAMP_PATTERN, ""),
    "hadoop": (_LONG_TIMESTAMP_PATTERN, ""),
    "hive": (_LONG_TIMESTAMP_PATTERN, r"\[[^\]]*\] "),
}


def load_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``service_log_lines`` dataset from ``data_dir``."""
    return load_for_parsing(spark, data_dir, "service_log_lines")


def read_service_log_folder(
    spark: SparkSession, folder: str, layout: str, host: str | None = None
) -> DataFrame:
    """Read a folder of log files that share one layout into the ``service_log_lines`` schema."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}")
    return _read_files(spark, folder, F.lit(host).cast("string"), F.lit(layout))


def read_host_log_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read log files from per-host subfolders, detecting the layout of each line."""
    # Try the Hive layout first: a thread name containing a colon could be mistaken for a logger.
    layout = (
        F.when(F.col("line").rlike(_header_pattern("hive", LEVELS)), "hive")
        .when(F.col("line").rlike(_header_pattern("hadoop", LEVELS)), "hadoop")
        .otherwise("spark")
    )
    return _read_files(spark, folder, F.substring_index("file_path", "/", 1), layout)


def parse_lines(lines: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Add ``ts, level, thread, logger, message, parsed`` to every line, keeping duplicates.

    If a line is not an entry at one of ``levels``, its full text becomes the message. The regex
    is evaluated once to extract the header, and the fields are then extracted by position.
    """
    line, header = F.col("line"), F.col("header")
    is_spark = F.col("layout") == "spark"
    ts = F.when(is_spark, _parse_leading_short_timestamp(header)).otherwise(
        parse_leading_timestamp(header)
    )
    timestamped_lines = lines.withColumn(
        "header", evaluate_once(_header(levels))
    ).withColumn("ts", evaluate_once(F.when(header != "", ts)))

    ts_length = F.when(is_spark, _SHORT_TIMESTAMP_LENGTH).otherwise(
        _LONG_TIMESTAMP_LENGTH
    )
    level = F.substring_index(F.ltrim(F.substr(header, ts_length + 1)), " ", 1)
    thread = F.substring_index(F.substr(header, F.instr(header, "[") + 1), "]", 1)
    logger = F.substring_index(F.substring_index(header, " ", -2), ":", 1)
    is_parsed = F.col("ts").isNotNull()
    return timestamped_lines.withColumns(
        {
            "level": F.when(is_parsed, level),
            "thread": F.when(is_parsed & (F.col("layout") == "hive"), thread),
            "logger": F.when(is_parsed, logger),
            "message": F.when(
                is_parsed, F.substr(line, F.length(header) + 1)
            ).otherwise(line),
            "parsed": is_parsed,
        }
    ).drop("header")


def parse_entries_by_level(
    lines: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Parse log entries at the given levels without deduplicating."""
    return parse_lines(lines, levels).filter("parsed")


def entries(
    lines: DataFrame, columns: Sequence[Column | str], levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Return deduplicated log entries at the given levels, with the line key and ``columns``."""
    return parse_entries_by_level(lines, levels).select(*LINE_KEY, *columns).distinct()


def parse_leading_timestamp(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss,SSS`` timestamp, returning null for invalid dates."""
    ts_text = F.replace(text.substr(1, _LONG_TIMESTAMP_LENGTH), F.lit(","), F.lit("."))
    return ts_text.try_cast("timestamp_ntz")


def _parse_leading_short_timestamp(text: Column) -> Column:
    """Parse a leading ``yy/MM/dd HH:mm:ss`` timestamp as year 20yy, returning null if invalid."""
    ts_text = F.replace(text.substr(1, _SHORT_TIMESTAMP_LENGTH), F.lit("/"), F.lit("-"))
    return F.concat(F.lit("20"), ts_text).try_cast("timestamp_ntz")


def _header(levels: Sequence[str]) -> Column:
    """Extract the header preceding the log message; empty or null for non-matching lines."""
    headers = {
        name: F.regexp_extract("line", _header_pattern(name, levels), 0)
        for name in LAYOUTS
    }
    return F.coalesce(
        *(F.when(F.col("layout") == name, header) for name, header in headers.items())
    )


def _header_pattern(layout: str, levels: Sequence[str]) -> str:
    ts_pattern, thread_pattern = LAYOUTS[layout]
    return f"^{ts_pattern} +(?:{'|'.join(levels)}) {thread_pattern}[^ :]+: "


def _read_files(
    spark: SparkSession, folder: str, host: Column, layout: Column
) -> DataFrame:
    app_id = F.nullif(
        F.regexp_extract("file_path", r"application_\d+_\d+", 0), F.lit("")
    )
    lines = read_numbered_lines(spark, folder)
    return lines.withColumns({"host": host, "layout": layout, "app_id": app_id})
