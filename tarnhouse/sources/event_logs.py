"""Read Spark event logs (JSON Lines) with an explicit schema.

Each job specifies the fields it needs. Only those fields are parsed and shuffled during
deduplication; the raw lines are never shuffled.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.errors import UnreadableFileError
from tarnhouse.functions.expressions import evaluate_once, quote_name
from tarnhouse.functions.paths import file_name
from tarnhouse.functions.times import from_epoch_ms
from tarnhouse.sources import filesystem
from tarnhouse.sources.datasets import LINE_KEY, load_for_parsing
from tarnhouse.sources.text import read_numbered_lines

# Event kinds as LIKE patterns. SQL event names are prefixed with their package.
APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"
SQL_START = "%SQLExecutionStart"
SQL_END = "%SQLExecutionEnd"

# Maps each column name to its data type and JSON path. Timestamps are epoch milliseconds.
FIELDS = {
    "event": ("string", "Event"),
    "timestamp": ("bigint", "Timestamp"),
    "app_name": ("string", "App Name"),
    "user_name": ("string", "User"),
    "executor_id": ("string", "Executor ID"),
    "executor_host": ("string", "Executor Info", "Host"),
    "executor_cores": ("int", "Executor Info", "Total Cores"),
    "removed_reason": ("string", "Removed Reason"),
    "job_id": ("bigint", "Job ID"),
    "submitted": ("bigint", "Submission Time"),
    "completed": ("bigint", "Completion Time"),
    "stage_ids": ("array<bigint>", "Stage IDs"),
    "pool": ("string", "Properties", "spark.scheduler.pool"),
    "job_execution": ("string", "Properties", "spark.sql.execution.id"),
    "result": ("string", "Job Result", "Result"),
    "stage": ("bigint", "Stage Info", "Stage ID"),
    "stage_parents": ("array<bigint>", "Stage Info", "Parent IDs"),
    "stage_submitted": ("bigint", "Stage Info", "Submission Time"),
    "stage_completed": ("bigint", "Stage Info", "Completion Time"),
    "stage_id": ("bigint", "Stage ID"),
    "attempt": ("int", "Stage Attempt ID"),
    "task_id": ("bigint", "Task Info", "Task ID"),
    "task_attempt": ("int", "Task Info", "Attempt"),
    "task_executor": ("string", "Task Info", "Executor ID"),
    "host": ("string", "Task Info", "Host"),
    "locality": ("string", "Task Info", "Locality"),
    "launched": ("bigint", "Task Info", "Launch Time"),
    "finished": ("bigint", "Task Info", "Finish Time"),
    "failed": ("boolean", "Task Info", "Failed"),
    "reason": ("string", "Task End Reason", "Reason"),
    "error_class": ("string", "Task End Reason", "Class Name"),
    "run_ms": ("bigint", "Task Metrics", "Executor Run Time"),
    "gc_ms": ("bigint", "Task Metrics", "JVM GC Time"),
    "spill_bytes": ("bigint", "Task Metrics", "Disk Bytes Spilled"),
    "input_bytes": ("bigint", "Task Metrics", "Input Metrics", "Bytes Read"),
    "remote_bytes": (
        "bigint",
        "Task Metrics",
        "Shuffle Read Metrics",
        "Remote Bytes Read",
    ),
    "local_bytes": (
        "bigint",
        "Task Metrics",
        "Shuffle Read Metrics",
        "Local Bytes Read",
    ),
    "written_bytes": (
        "bigint",
        "Task Metrics",
        "Shuffle Write Metrics",
        "Shuffle Bytes Written",
    ),
    "execution_id": ("bigint", "executionId"),
    "description": ("string", "description"),
    "time": ("bigint", "time"),
}

EVENT_TABLE_SCHEMA = (
    "app_id string, file_path string, line_no bigint, parsed boolean, event string, "
    "event_time timestamp_ntz, job_id bigint, stage_id bigint, attempt int, task_id bigint, "
    "executor_id string, failed boolean, app_name string, result string, run_ms bigint"
)

# The typed event table resolves these fields from the top level, then Stage Info, then Task Info.
_PARENT_PATHS = ((), ("Stage Info",), ("Task Info",))
_MULTI_PATH_FIELDS = {
    "timestamp": ("bigint", "Timestamp"),
    "time": ("bigint", "time"),
    "completed": ("bigint", "Completion Time"),
    "submitted": ("bigint", "Submission Time"),
    "finished": ("bigint", "Finish Time"),
    "launched": ("bigint", "Launch Time"),
    "job_id": ("bigint", "Job ID"),
    "stage_id": ("bigint", "Stage ID"),
    "attempt": ("int", "Stage Attempt ID"),
    "task_id": ("bigint", "Task ID"),
    "executor_id": ("string", "Executor ID"),
    "failed": ("boolean", "Failed"),
}

_EVENT_PREFIX = '{"Event":"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Suffixes that Spark appends to the application ID when naming a single-file log.
_LOG_SUFFIX_PATTERN = r"(\.(lz4|lzf|snappy|zstd|zst|gz|bz2))?(\.inprogress)?\z"

# Spark writes lz4, lzf and snappy with framing its text reader does not support, and an extra suffix
# prevents detection of any codec. The reader would silently return corrupt data or no rows.
_UNSUPPORTED_SUFFIX_PATTERN = (
    r"\.(lz4|lzf|snappy|(lz4|lzf|snappy|zstd|zst|gz|bz2)\.(inprogress|compact))\z"
)
_MAX_NAMES_SHOWN = 20


def load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``event_log_lines`` dataset from ``data_dir``."""
    return load_for_parsing(spark, data_dir, "event_log_lines")


def read_event_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a ``spark.eventLog.dir`` into the ``event_log_lines`` schema.

    Supports single-file logs as well as rolling, compressed ``eventlog_v2_*`` folders.
    Raises ``UnreadableFileError`` with the offending paths if any files cannot be decoded.
    """
    unreadable_files = (
        _list_log_files(spark, folder).filter(is_unreadable()).orderBy("path")
    )
    if paths := [row.path for row in unreadable_files.take(_MAX_NAMES_SHOWN)]:
        raise UnreadableFileError(
            f"{unreadable_files.count()} event logs cannot be decoded; write them with zstd or without "
            f"compression, and let them finish: {', '.join(paths)}"
        )
    return with_app_id(read_numbered_lines(spark, folder))


def is_unreadable() -> Column:
    """Return whether the ``path`` column names an event log the text reader cannot decode."""
    return F.col("path").rlike(_UNSUPPORTED_SUFFIX_PATTERN)


def has_final_name() -> Column:
    """Return whether ``path`` is an event log that will not be renamed. Excludes status markers."""
    return ~F.col("path").endswith(".inprogress") & ~file_name("path").startswith(
        "appstatus_"
    )


def find_in_progress_files(spark: SparkSession, paths: Iterable[str]) -> set[str]:
    """Return the files still being written in the rolling logs that ``paths`` belong to.

    The active file is the latest event file in a folder with an ``.inprogress`` status marker.
    """
    in_progress_files = set()
    for folder in set(map(dirname, paths)):
        is_rolling_log = basename(folder).startswith("eventlog_v2_")
        if is_rolling_log and filesystem.count_files(
            spark, folder, "appstatus_*.inprogress"
        ):
            names = map(basename, filesystem.glob_paths(spark, folder, "events_*"))
            sorted_names = sorted(names, key=lambda name: int(name.split("_")[1]))
            in_progress_files.update(f"{folder}/{name}" for name in sorted_names[-1:])
    return in_progress_files


def with_app_id(lines: DataFrame) -> DataFrame:
    """Prepend an ``app_id`` column extracted from ``file_path``."""
    id_from_folder = F.regexp_extract(
        "file_path", r"(?:^|/)eventlog_v2_([^/]+)/[^/]+\z", 1
    )
    id_from_file = F.regexp_replace(file_name("file_path"), _LOG_SUFFIX_PATTERN, "")
    return lines.select(
        F.coalesce(F.nullif(id_from_folder, F.lit("")), id_from_file).alias("app_id"),
        "*",
    )


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each line into ``parsed``, ``event`` and the requested ``FIELDS``, keeping duplicates."""
    field_specs = {name: FIELDS[name] for name in ("event", *fields)}
    return _parse_json_body(lines, list(field_specs.values())).selectExpr(
        "app_id",
        *LINE_KEY,
        "body IS NOT NULL AS parsed",
        *(
            f"{_field_sql(path)} AS {quote_name(name)}"
            for name, (_, *path) in field_specs.items()
        ),
    )


def parse_events_by_kind(
    lines: DataFrame, kinds: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Parse events of the given kinds without deduplicating.

    This avoids a shuffle and is sufficient for min, max and distinct aggregations.
    """
    return (
        parse_lines(lines.filter(_may_match_kinds(kinds)), fields)
        .filter(is_kind(*kinds))
        .drop("parsed")
    )


def events(lines: DataFrame, kinds: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Return deduplicated events of the given kinds, with ``app_id``, the line key and ``fields``."""
    parsed_events = parse_events_by_kind(lines, kinds, fields)
    return (
        parsed_events.drop("event") if len(kinds) == 1 else parsed_events
    ).distinct()


def is_kind(*kinds: str) -> Column:
    """Return whether the ``event`` column matches any of ``kinds``."""
    return reduce(or_, (F.col("event").like(kind) for kind in kinds))


def when_kind(kind: str, value: Column | str) -> Column:
    """Return ``value`` for events matching ``kind``, and null otherwise."""
    return F.when(is_kind(kind), F.col(value) if isinstance(value, str) else value)


def parse_typed_events(
    lines: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into a typed row of common event fields, keeping duplicates.

    Truncated or malformed lines are retained with ``parsed`` set to false and null event fields.
    ``passthrough_columns`` lists additional columns of ``lines`` to include in the output.
    """
    multi_path_specs = {
        name: [(data_type, *parent_path, key) for parent_path in _PARENT_PATHS]
        for name, (data_type, key) in _MULTI_PATH_FIELDS.items()
    }
    single_path_specs = {
        name: [FIELDS[name]] for name in ("event", "app_name", "result", "run_ms")
    }
    field_specs = multi_path_specs | single_path_specs
    columns = {
        name: F.expr(f"coalesce({', '.join(_field_sql(path) for _, *path in specs)})")
        for name, specs in field_specs.items()
    }
    epoch_ms = F.coalesce(
        *(columns[name] for name in ("timestamp", "time", "completed", "submitted")),
        F.nullif(columns["finished"], F.lit(0)),
        columns["launched"],
    )
    id_fields = ("job_id", "stage_id", "attempt", "task_id", "executor_id")
    return _parse_json_body(
        lines, [spec for specs in field_specs.values() for spec in specs]
    ).select(
        "app_id",
        *LINE_KEY,
        F.col("body").isNotNull().alias("parsed"),
        columns["event"].alias("event"),
        from_epoch_ms(epoch_ms).alias("event_time"),
        *(
            columns[name].alias(name)
            for name in (*id_fields, "failed", "app_name", "result", "run_ms")
        ),
        *passthrough_columns,
    )


def _list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(
        filesystem.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    return files.select("path")


def _may_match_kinds(kinds: Sequence[str]) -> Column:
    """Build a prefilter that skips JSON parsing for lines that are clearly of another event kind.

    Spark writes the kind first. Lines in any other format, or with an escape in the kind, always pass.
    """
    prefix = F.substring_index("line", '"', _EVENT_PREFIX.count('"') + 1)
    has_standard_prefix = F.col("line").startswith(_EVENT_PREFIX) & ~prefix.contains(
        "\\"
    )
    return (
        reduce(or_, (prefix.endswith(kind.lstrip("%")) for kind in kinds))
        | ~has_standard_prefix
    )


def _parse_json_body(
    lines: DataFrame, field_specs: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Add a ``body`` struct of parsed fields, null unless the line is exactly one JSON object.

    ``from_json`` ignores anything after the first value, so two concatenated lines would parse as
    the first. Wrapping the line in a JSON envelope detects anything but a single complete value.
    """
    schema_tree: dict = {}
    for data_type, *parents, key in field_specs:
        reduce(lambda node, parent: node.setdefault(parent, {}), parents, schema_tree)[
            key
        ] = data_type
    envelope = F.from_json(
        F.concat(F.lit('{"items":['), "line", F.lit('],"closed":true}')),
        f"items array<{_type_sql(schema_tree)}>, closed boolean, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_sql = (
        "envelope.closed AND envelope.malformed IS NULL AND size(envelope.items) = 1"
    )
    return lines.withColumn("envelope", evaluate_once(envelope)).withColumn(
        "body", F.expr(f"CASE WHEN {is_valid_sql} THEN get(envelope.items, 0) END")
    )


def _type_sql(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    fields = (f"{quote_name(name)}: {_type_sql(child)}" for name, child in node.items())
    return f"struct<{', '.join(fields)}>"


def _field_sql(path: Sequence[str]) -> str:
    return ".".join(["body", *map(quote_name, path)])
