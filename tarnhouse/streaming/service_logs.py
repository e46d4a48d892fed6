"""Streaming service log jobs: hourly counts per host and spike detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    hour_start,
    millis,
    to_epoch_ms,
)
from tarnhouse.operators.joins import any_of, key_ranges
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.service_logs import (
    ERROR_LEVELS,
    LEVELS,
    PROBLEM_LEVELS,
    parse_entries_by_level,
)
from tarnhouse.streaming.feeds import StreamJob, replay
from tarnhouse.streaming.ledger import Arrivals, FolderLedger
from tarnhouse.tables import Delivery, Merge, VersionedTable
from tarnhouse.workspace import new_folder_path

LATE_AFTER_MS = 10 * MINUTE_MS

# An hour is a spike if it has at least SPIKE_MIN_ENTRIES entries and more than SPIKE_FACTOR times
# the hourly mean of the preceding BASELINE_HOURS.
SPIKE_MIN_ENTRIES = 5
SPIKE_FACTOR = 4
BASELINE_HOURS = 24

SEEN_SCHEMA = (
    "file_path string, line_no bigint, host string, ts timestamp_ntz, level string, "
    "arrived_at timestamp_ntz"
)
COUNTS_SCHEMA = (
    "host string, hour_start timestamp_ntz, entries bigint, warnings bigint, errors bigint, "
    "late_entries bigint, day date"
)
SPIKES_SCHEMA = (
    "host string, hour_start timestamp_ntz, entries bigint, baseline double, day date"
)

_HOUR_KEY = ["host", "hour_start", "day"]
_ADD_COUNTS = Merge.adding(_HOUR_KEY, ["entries", "warnings", "errors", "late_entries"])
_MERGE_SPIKES = Merge(on=_HOUR_KEY, delete_when="NOT is_spike", insert_when="is_spike")


class LevelCounts(StreamJob):
    """Maintains entry counts per host and hour in ``folder`` for the given log ``levels``.

    A late entry updates the count for its event-time hour, no matter how late it arrives.
    """

    dataset = "service_log_lines"

    def __init__(
        self, spark: SparkSession, folder: str, levels: tuple[str, ...] = LEVELS
    ):
        self.levels = levels
        self.seen = FolderLedger(spark, f"{folder}/seen", SEEN_SCHEMA, LINE_KEY)
        self.counts = VersionedTable.create(
            spark, f"{folder}/counts", COUNTS_SCHEMA, if_missing=True
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.count(batch_df, delivery)

    def count(self, batch_df: DataFrame, delivery: Delivery) -> DataFrame:
        """Add a batch to the stored counts and return the increments per host and hour."""
        new_df = self.seen.admit(
            parse_entries_by_level(batch_df, self.levels),
            Arrivals.of(batch_df),
            delivery,
        )
        is_late = F.col("arrived_at") > F.col("ts") + millis(LATE_AFTER_MS)
        keyed_df = new_df.withColumns(
            {"hour_start": hour_start(F.col("ts")), "day": F.to_date("ts")}
        )
        increments_df = keyed_df.groupBy(*_HOUR_KEY).agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("level") == "WARN").alias("warnings"),
            F.count_if(F.col("level").isin(*ERROR_LEVELS)).alias("errors"),
            F.count_if(is_late).alias("late_entries"),
        )
        self.counts.merge(increments_df, _ADD_COUNTS, delivery)
        return increments_df

    def read(self) -> DataFrame:
        return self.counts.read().drop("day")

    def compact(self) -> None:
        self.counts.compact_recent(["hour_start", "host"])


class LogSpikes(StreamJob):
    """Tracks, in ``folder``, hours when a host's warnings and errors spike above its baseline.

    A late entry can flag its own hour and clear flags in the following 24 hours, so each batch
    recomputes the hours it covers plus the next 24, for the hosts it contains.
    """

    dataset = "service_log_lines"

    def __init__(self, spark: SparkSession, folder: str):
        self.trouble = LevelCounts(spark, folder, PROBLEM_LEVELS)
        self.flags = VersionedTable.create(
            spark, f"{folder}/flags", SPIKES_SCHEMA, if_missing=True
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        hour = F.col("hour_start")
        day = F.col("day")
        window_ms = BASELINE_HOURS * HOUR_MS
        increments_df = self.trouble.count(batch_df, delivery)
        host_bounds_df = increments_df.groupBy("host").agg(
            F.min(hour).alias("since"), (F.max(hour) + millis(window_ms)).alias("until")
        )
        day_ranges = key_ranges(increments_df, "day")
        baseline_window = (
            Window.partitionBy("host")
            .orderBy(to_epoch_ms(hour))
            .rangeBetween(-window_ms, -1)
        )
        baseline = (
            F.coalesce(F.sum("entries").over(baseline_window), F.lit(0))
            / BASELINE_HOURS
        )
        is_spike = (
            f"entries >= {SPIKE_MIN_ENTRIES} AND entries > {SPIKE_FACTOR} * baseline"
        )
        updates_df = (
            self.trouble.counts.read()
            .filter(
                any_of(day.between(first - 1, last + 1) for first, last in day_ranges)
            )
            .join(host_bounds_df, "host")
            .filter(hour.between(F.col("since") - millis(window_ms), F.col("until")))
            .withColumn("baseline", baseline)
            .filter(hour >= F.col("since"))
            .filter(any_of(day.between(first, last + 1) for first, last in day_ranges))
            .selectExpr(*_HOUR_KEY, "entries", "baseline", f"{is_spike} AS is_spike")
        )
        self.flags.merge(updates_df, _MERGE_SPIKES, delivery)

    def read(self) -> DataFrame:
        return self.flags.read().drop("day")

    def compact(self) -> None:
        self.trouble.compact()
        self.flags.compact_recent(["hour_start", "host"])


def stream_log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all collected service logs and return the hourly counts per host."""
    job = LevelCounts(spark, new_folder_path(spark, "level-counts"))
    replay(spark, data_dir, job)
    return job.read()


def stream_log_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all collected service logs and return the hours still flagged as spikes."""
    job = LogSpikes(spark, new_folder_path(spark, "log-spikes"))
    replay(spark, data_dir, job)
    return job.read()
