"""Parse log lines into a table and reassemble multiline entries with their stack traces."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import evaluate_once
from tarnhouse.operators.windows import BlockedWindow, Running, get_block_id
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.sources.service_logs import load_service_lines, parse_lines
from tarnhouse.workspace import new_folder_path

LINES_PER_BLOCK = 4096

_ENTRY_FIELDS = ("ts", "level", "logger", "message")

# Captures the exception class from the first line of a stack trace or a "Caused by" line.
_EXCEPTION_LINE = r"^(?:Caused by: )?([A-Za-z0-9._$]*(?:Exception|Error))(?::|\z)"


def write_log_table(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the parsed, deduplicated lines and return them."""
    columns = ("host", "ts", "level", "thread", "logger", "message", "parsed")
    return overwrite_folder(
        parse_lines(lines).select(*LINE_KEY, *columns).distinct(), output_dir
    )


def assemble_entries(lines: DataFrame) -> DataFrame:
    """Return one row per log entry, with its continuation lines as ``detail``.

    Lines before a file's first entry form a row whose entry columns are null. The text is shuffled
    once, into blocks of consecutive lines. Only a block's first and last fragments can belong to an
    entry that crosses a block boundary, so only those are shuffled again.
    """
    line = F.struct("line_no", "parsed", *_ENTRY_FIELDS)
    fragments = (
        parse_lines(lines)
        .groupBy("file_path", F.floor(F.col("line_no") / LINES_PER_BLOCK))
        .agg(F.sort_array(F.collect_set(line)).alias("lines"))
        .withColumn(
            "starts", F.array_compact(F.transform("lines", _index_if_entry_start))
        )
        .select("file_path", F.inline(F.transform("starts", _entry_fragment)))
    )
    is_parsed = F.col("parsed")
    at_boundary = F.expr("is_last OR NOT parsed")
    file_window = Window.partitionBy("file_path").orderBy("line_no")
    merged_entries = (
        fragments.filter(at_boundary)
        .withColumn(
            "entry", F.max(F.when(is_parsed, F.col("line_no"))).over(file_window)
        )
        .groupBy("file_path", "entry")
        .agg(
            F.min("line_no").alias("line_no"),
            *(F.max(name).alias(name) for name in _ENTRY_FIELDS),
            F.sum("extra_lines").alias("extra_lines"),
            F.expr(r"listagg(detail, '\n') WITHIN GROUP (ORDER BY line_no) AS detail"),
        )
        .drop("entry")
    )
    return (
        fragments.filter(~at_boundary)
        .select(*merged_entries.columns)
        .union(merged_entries)
    )


def count_root_causes(lines: DataFrame) -> DataFrame:
    """Count stack traces by top-level ``exception`` and ``root_cause``."""
    exception_class = F.when(
        ~F.col("parsed"), F.regexp_extract("line", _EXCEPTION_LINE, 1)
    )
    relevant_lines = (
        parse_lines(lines)
        .select(
            *LINE_KEY,
            "host",
            "ts",
            "parsed",
            evaluate_once(exception_class).alias("named"),
        )
        .filter("parsed OR named != ''")
        .distinct()
    )
    traces = (
        _with_entry_key(relevant_lines, F.struct("line_no", "ts", "host"))
        .filter("NOT parsed AND entry IS NOT NULL")
        .groupBy("file_path", "entry")
        .agg(
            F.min_by("named", "line_no").alias("exception"),
            F.max_by("named", "line_no").alias("root_cause"),
        )
    )
    return traces.groupBy("exception", "root_cause").agg(
        F.count("*").alias("entries"),
        F.count_distinct("entry.host").alias("hosts"),
        F.min("entry.ts").alias("first_ts"),
        F.max("entry.ts").alias("last_ts"),
    )


def service_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the collected service logs into a single typed table."""
    return write_log_table(
        load_service_lines(spark, data_dir), new_folder_path(spark, "service-logs")
    )


def log_entries_with_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collected service log entries with their stack traces."""
    return assemble_entries(load_service_lines(spark, data_dir))


def exception_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the root causes of exceptions in the collected service logs."""
    return count_root_causes(load_service_lines(spark, data_dir))


def _index_if_entry_start(line: Column, place: Column) -> Column:
    return F.when(line["parsed"] | (place == 0), place)


def _entry_fragment(start: Column, number: Column) -> Column:
    """Combine a block's ``lines`` from ``start`` up to the next index in ``starts`` into a row."""
    first_line = F.col("lines")[start]
    next_start = F.get("starts", number + 1)
    detail_start = start + first_line["parsed"].cast("int")
    num_extra_lines = F.coalesce(next_start, F.size("lines")) - detail_start
    detail = F.array_join(
        F.slice("lines", detail_start + 1, num_extra_lines)["message"], "\n"
    )
    return F.struct(
        first_line["line_no"].alias("line_no"),
        *(
            F.when(first_line["parsed"], first_line[name]).alias(name)
            for name in _ENTRY_FIELDS
        ),
        num_extra_lines.cast("bigint").alias("extra_lines"),
        F.when(num_extra_lines > 0, detail).alias("detail"),
        first_line["parsed"].alias("parsed"),
        next_start.isNull().alias("is_last"),
    )


def _with_entry_key(lines: DataFrame, entry: Column) -> DataFrame:
    """Forward-fill ``entry`` from the last parsed line. It must increase with the line number."""
    file_window = BlockedWindow(["file_path"], ["line_no"], get_block_id("line_no"))
    return file_window.accumulate(
        lines, {"entry": Running.max(F.when(F.col("parsed"), entry))}
    )
