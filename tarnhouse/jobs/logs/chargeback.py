"""Memory and vcore usage per user and queue, from ResourceManager application summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import evaluate_once, sum_or_zero
from tarnhouse.operators.ranking import first_per_group
from tarnhouse.sources.service_logs import parse_entries_by_level, load_service_lines

SUMMARY_LOGGER = "$ApplicationSummary"

# Maps each output column to its key in the application summary.
SUMMARY_KEYS = {
    "app_id": "appId",
    "user_name": "user",
    "queue": "queue",
    "final_status": "finalStatus",
    "memory_mb_seconds": "memorySeconds",
    "vcore_seconds": "vcoreSeconds",
}

# Patterns for a comma-separated item and its key. A backslash escapes the next character.
_ITEM = r"(?s)(?:[^,\\]++|\\.?)++"
_KEY = r"(?s)^(?:[^=\\]++|\\.)*+="
_ESCAPE = r"(?s)\\(.?)"
_AMOUNT = r"^[0-9]{1,15}\z"


def application_summaries(lines: DataFrame) -> DataFrame:
    """Return the latest summary logged for each application, as string columns."""
    candidate_lines = lines.filter(F.col("line").contains(f"{SUMMARY_LOGGER}: "))
    summaries = (
        parse_entries_by_level(candidate_lines)
        .filter(F.col("logger").endswith(SUMMARY_LOGGER))
        .withColumn("pairs", evaluate_once(_parse_key_value_pairs(F.col("message"))))
        .withColumns(
            {name: _first_value("pairs", key) for name, key in SUMMARY_KEYS.items()}
        )
        .filter("app_id IS NOT NULL")
    )
    latest_first = [F.desc("ts"), F.desc("file_path"), F.desc("line_no")]
    return first_per_group(summaries, ["app_id"], latest_first).select(*SUMMARY_KEYS)


def charge_usage(lines: DataFrame) -> DataFrame:
    """Total applications, successes and usage per user and queue. Values like ``N/A`` add 0."""
    usage_totals = (
        sum_or_zero(
            F.when(F.col(name).rlike(_AMOUNT), F.col(name).cast("bigint"))
        ).alias(name)
        for name in ("memory_mb_seconds", "vcore_seconds")
    )
    return (
        application_summaries(lines)
        .groupBy("user_name", "queue")
        .agg(
            F.count("*").alias("applications"),
            F.count_if(F.col("final_status") == "SUCCEEDED").alias("succeeded"),
            *usage_totals,
        )
    )


def user_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chargeback report from the collected service logs."""
    return charge_usage(load_service_lines(spark, data_dir))


def _parse_key_value_pairs(message: Column) -> Column:
    """Parse key-value pairs. ``key`` includes the ``=``, and is empty for items without one."""

    def parse_pair(item: Column) -> Column:
        parts = {
            "key": F.regexp_extract(item, _KEY, 0),
            "value": F.regexp_replace(item, _KEY, ""),
        }
        return F.struct(
            *(F.regexp_replace(p, _ESCAPE, "$1").alias(n) for n, p in parts.items())
        )

    return F.transform(F.regexp_extract_all(message, F.lit(_ITEM), 0), parse_pair)


def _first_value(pairs_col: str, key: str) -> Column:
    return F.get(F.filter(pairs_col, lambda pair: pair["key"] == f"{key}="), 0)["value"]
