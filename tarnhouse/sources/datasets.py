"""Raw input datasets. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.sources.parquet import row_position_hash

_LISTING_SCHEMA = (
    "path string, is_dir boolean, size_bytes bigint, replication int, owner string, "
    "modified_at timestamp_ntz"
)
_LOG_LINES_SCHEMA = (
    "file_path string, line_no bigint, line string, arrived_at timestamp_ntz"
)
_STATEMENTS_SCHEMA = (
    "statement_id bigint, user_name string, submitted_at timestamp_ntz, "
    "finished_at timestamp_ntz, status string, sql_text string, arrived_at timestamp_ntz"
)

SCHEMAS = {
    "book_lines": "book_id bigint, line_no bigint, value string",
    "region_rows": "region_id string, region_name string, load_no int",
    "employees": "employee_id bigint, name string, department string, age int, region_id string",
    "employee_changes": (
        "change_id bigint, employee_id bigint, op string, name string, department string, "
        "age int, region_id string, job_title string, changed_at timestamp_ntz, "
        "arrived_at timestamp_ntz"
    ),
    "employee_lines": "file_path string, line_no bigint, line string",
    "event_log_lines": (
        "app_id string, file_path string, line_no bigint, line string, arrived_at timestamp_ntz"
    ),
    "service_log_lines": (
        "file_path string, host string, layout string, app_id string, line_no bigint, "
        "line string, arrived_at timestamp_ntz"
    ),
    "audit_log_lines": _LOG_LINES_SCHEMA,
    "aggregated_log_lines": _LOG_LINES_SCHEMA,
    "file_listing": _LISTING_SCHEMA,
    "mirror_listing": _LISTING_SCHEMA,
    "sql_statements": _STATEMENTS_SCHEMA,
    "transform_statements": _STATEMENTS_SCHEMA,
    "table_columns": "table_name string, position int, column_name string, data_type string",
}

# Deduplication key for log lines, which are collected with at-least-once delivery.
LINE_KEY = ("file_path", "line_no")

REPARTITION_SETTING = "spark.tarnhouse.spreadBeforeParsing"


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset ``name``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(dataset_path(data_dir, name))


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset whose rows are much more expensive to parse than to shuffle.

    By default, rows are parsed in the scan stage and only the extracted fields are shuffled. Spark
    splits scans by on-disk size and row group, so a few highly compressed files limit parallelism.
    For such data, set ``REPARTITION_SETTING`` to true to repartition before parsing.
    """
    df = load(spark, data_dir, name)
    if spark.conf.get(REPARTITION_SETTING, "false").lower() != "true":
        return df
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_place", row_position_hash())
        .repartition(num_partitions, "_place")
        .drop("_place")
    )
