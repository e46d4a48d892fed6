"""SQL statement archive: late-arriving data backfill, retention and concurrency metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.times import HOUR_MS, millis, to_epoch_ms, utc
from tarnhouse.operators.timelines import hourly_concurrency
from tarnhouse.sources.datasets import SCHEMAS, load
from tarnhouse.sources.parquet import read_folder, overwrite_partitions
from tarnhouse.tables import Version, VersionedTable
from tarnhouse.workspace import materialize, new_folder_path

LATE_THRESHOLD_MS = 24 * HOUR_MS
RETENTION_CUTOFF = "2024-03-08 00:00:00"


@dataclass(frozen=True)
class DailyArchive:
    """An archive of statements stored in ``folder``, partitioned by submission date."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the archived statements, including the ``day`` partition column."""
        return read_folder(
            self.spark, self.folder, f"{SCHEMAS['sql_statements']}, day date"
        )

    def load_punctual(self, statements: DataFrame) -> None:
        """Write the statements the nightly load sees: those that arrived within 24 hours."""
        self._replace_days(_with_day_and_late_flag(statements).filter("NOT is_late"))

    def backfill(self, statements: DataFrame) -> DataFrame:
        """Rebuild only the partitions that have late-arriving statements.

        Returns each stored ``day`` with ``rows_before``, ``rows_after`` and ``rebuilt``.
        """
        flagged = _with_day_and_late_flag(statements)
        stale_days = (
            flagged.filter("is_late")
            .select("day", F.lit(True).alias("rebuilt"))
            .distinct()
        )
        plan = materialize(
            self._day_counts("rows_before").join(stale_days, "day", "full")
        )
        self._replace_days(flagged.join(plan.filter("rebuilt"), "day", "left_semi"))
        report = plan.join(self._day_counts("rows_after"), "day")
        return report.fillna({"rows_before": 0, "rebuilt": False}).select(
            "day", "rows_before", "rows_after", "rebuilt"
        )

    def _replace_days(self, df: DataFrame) -> None:
        overwrite_partitions(df.drop("is_late").distinct(), self.folder, "day")

    def _day_counts(self, count_col: str) -> DataFrame:
        return self.read().groupBy("day").agg(F.count("*").alias(count_col))


def apply_retention(archive: VersionedTable, retain_from: str) -> Version:
    """Delete statements that finished before ``retain_from``. Running statements are always kept."""
    return archive.delete(F.col("finished_at") < utc(retain_from))


def compute_hourly_concurrency(statements: DataFrame) -> DataFrame:
    """Compute peak statement concurrency and total run time per hour.

    Running statements are treated as ending at the latest submit or finish time in the data.
    """
    max_timestamp = statements.agg(
        F.max(F.greatest("submitted_at", "finished_at"))
    ).scalar()
    intervals = statements.select(
        "statement_id",
        to_epoch_ms(F.col("submitted_at")).alias("submitted"),
        to_epoch_ms(F.coalesce("finished_at", max_timestamp)).alias("finished"),
    )
    hourly_stats = hourly_concurrency(intervals.distinct(), "submitted", "finished")
    return hourly_stats.toDF("hour_start", "peak_statements", "statement_ms")


def late_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive on-time statements by day, then backfill the partitions with late-arriving data."""
    statements = load(spark, data_dir, "sql_statements")
    archive = DailyArchive(spark, new_folder_path(spark, "statements"))
    archive.load_punctual(statements)
    return archive.backfill(statements)


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention cutoff to the archive and return the remaining statements."""
    statements = load(spark, data_dir, "sql_statements")
    archive = VersionedTable.from_rows(statements, new_folder_path(spark, "statements"))
    apply_retention(archive, RETENTION_CUTOFF)
    return archive.read().select("statement_id", "user_name", "finished_at", "status")


def statement_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly statement concurrency for the SQL endpoint."""
    return compute_hourly_concurrency(load(spark, data_dir, "sql_statements"))


def _with_day_and_late_flag(statements: DataFrame) -> DataFrame:
    submitted = F.col("submitted_at")
    is_late = F.col("arrived_at") > submitted + millis(LATE_THRESHOLD_MS)
    return statements.withColumns({"day": submitted.cast("date"), "is_late": is_late})
