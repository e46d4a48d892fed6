"""Parse HDFS audit logs: a timestamp, then tab-separated ``key=value`` fields in a fixed order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import evaluate_once
from tarnhouse.sources.datasets import LINE_KEY, load_for_parsing
from tarnhouse.sources.service_logs import TIME_OF_DAY_PATTERN, parse_leading_timestamp

_KEYS = ("allowed", "ugi", "ip", "cmd", "src", "dst", "perm")
_RECORD_PATTERN = (
    rf"^\d\d\d\d-\d\d-\d\d {TIME_OF_DAY_PATTERN},\d\d\d INFO FSNamesystem\.audit: allowed=(?:true|false)"
    r"\tugi=[^\t]*\tip=[^\t]*\tcmd=[^\t]*\tsrc=[^\t]*\tdst=[^\t]*\tperm="
)
_NULL_PATH = "null"


def load_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw audit log lines from ``data_dir``."""
    return load_for_parsing(spark, data_dir, "audit_log_lines")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into an audit record with its user, command and paths, keeping duplicates.

    Truncated lines and lines with an invalid date have ``parsed`` set to false and null fields.
    """
    line = F.col("line")
    is_parsed = F.col("ts").isNotNull()
    ip = _extract_value("ip")
    return (
        lines.withColumn(
            "ts",
            evaluate_once(
                F.when(line.rlike(_RECORD_PATTERN), parse_leading_timestamp(line))
            ),
        )
        .withColumn(
            "fields", evaluate_once(F.when(is_parsed, F.split(line, "\t", len(_KEYS))))
        )
        .select(
            *LINE_KEY,
            is_parsed.alias("parsed"),
            "ts",
            F.get("fields", 0).endswith("true").alias("allowed"),
            F.substring_index(_extract_value("ugi"), " ", 1).alias("user_name"),
            F.when(ip.startswith("/"), F.substr(ip, F.lit(2)))
            .otherwise(ip)
            .alias("ip"),
            _extract_value("cmd").alias("cmd"),
            F.nullif(_extract_value("src"), F.lit(_NULL_PATH)).alias("src"),
            F.nullif(_extract_value("dst"), F.lit(_NULL_PATH)).alias("dst"),
        )
    )


def parse_read_events(lines: DataFrame) -> DataFrame:
    """Return the audit records of allowed file opens, keeping duplicates."""
    candidate_lines = lines.filter(F.col("line").contains("\tcmd=open\t"))
    return parse_lines(candidate_lines).filter(
        "allowed AND cmd = 'open' AND src IS NOT NULL"
    )


def _extract_value(key: str) -> Column:
    return F.substr(F.get("fields", _KEYS.index(key)), F.lit(len(f"{key}=") + 1))
