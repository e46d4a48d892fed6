"""Read and write folders of UTF-8 text files. Lines may end with LF, CRLF or CR."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.paths import decoded_uri
from tarnhouse.functions.times import from_epoch_ms
from tarnhouse.sources import filesystem
from tarnhouse.workspace import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_IDS_PER_TASK = 2**33


def write_lines(df: DataFrame, column: str, folder: str) -> None:
    """Append the non-null values of ``column`` to ``folder`` as LF-terminated lines."""
    text = F.col(column)
    # Readers strip one BOM at the start of a file, so prepend another if the data begins with one.
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    extra_bom = F.when(
        is_first_row & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    df.filter(text.isNotNull()).select(F.concat_ws("", extra_bom, text)).write.save(
        folder, format="text", mode="append"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in ``folder`` into a ``value`` column, one row per line.

    Blank lines become empty strings. Compression is detected from the file extension.
    """
    return spark.read.text(folder, recursiveFileLookup=True)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The files beneath ``folder`` as rows of ``file_path, line_no, line, arrived_at``."""
    return number_lines(
        with_source_file(read_lines(spark, filesystem.escape_glob(folder)), folder)
    )


def with_source_file(lines: DataFrame, folder: str) -> DataFrame:
    """Add source file metadata to a batch or streaming scan, with paths relative to ``folder``."""
    root = filesystem.qualify_path(lines.sparkSession, folder).rstrip("/")
    path = decoded_uri("_metadata.file_path")
    relative_path = F.nullif(F.substr(path, F.lit(len(root) + 2)), F.lit(""))
    return lines.select(
        F.coalesce(relative_path, "_metadata.file_name").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
        from_epoch_ms(F.unix_millis("_metadata.file_modification_time")).alias(
            "arrived_at"
        ),
    )


def number_lines(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Assign 1-based line numbers per file to the output of ``with_source_file``.

    Large files are read in multiple splits. Offsets are computed from per-split line counts, so no
    file has to pass through a single task. The lines are materialized first, in ``folder`` if
    given, because a second scan might split the files differently.
    """
    indexed_lines = materialize(
        lines.withColumn("read_as", F.monotonically_increasing_id()), folder
    )
    split_window = Window.partitionBy("file_path").orderBy("split")
    split_offsets = (
        indexed_lines.groupBy("file_path", "split")
        .agg(F.count("*").alias("lines"), F.max("read_as").alias("last_read"))
        .select(
            "file_path",
            "split",
            (F.sum("lines").over(split_window) - F.col("last_read")).alias("shift"),
        )
    )
    return indexed_lines.join(split_offsets, ["file_path", "split"]).select(
        "file_path",
        (F.col("read_as") + F.col("shift")).alias("line_no"),
        "line",
        "arrived_at",
    )
