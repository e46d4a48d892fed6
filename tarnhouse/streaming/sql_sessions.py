"""Incremental sessionization of each user's statements at the SQL endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.times import MINUTE_MS, millis
from tarnhouse.operators.joins import any_of, key_ranges
from tarnhouse.operators.sessions import merge_session_spans
from tarnhouse.streaming.feeds import StreamJob, replay
from tarnhouse.streaming.ledger import Arrivals, FolderLedger
from tarnhouse.tables import Delivery, Merge, VersionedTable
from tarnhouse.workspace import new_folder_path

SESSION_GAP_MS = 30 * MINUTE_MS

SEEN_SCHEMA = (
    "statement_id bigint, user_name string, submitted_at timestamp_ntz, status string, "
    "arrived_at timestamp_ntz"
)
SESSIONS_SCHEMA = (
    "user_name string, started_at timestamp_ntz, last_at timestamp_ntz, statements bigint, "
    "errors bigint, first_day date, last_day date"
)

_SESSION_KEY = ["user_name", "started_at"]
_REPLACE_SESSIONS = Merge(
    on=["first_day", *_SESSION_KEY], delete_when="source.statements IS NULL"
)


class SqlSessions(StreamJob):
    """Maintains user sessions in ``folder``.

    A statement can extend a session or merge two, no matter how late it arrives. New statements
    are merged with stored sessions within the session gap; old statements are never reprocessed.
    """

    dataset = "sql_statements"

    def __init__(self, spark: SparkSession, folder: str):
        self.seen = FolderLedger(spark, f"{folder}/seen", SEEN_SCHEMA, ["statement_id"])
        self.sessions = VersionedTable.create(
            spark, f"{folder}/sessions", SESSIONS_SCHEMA, if_missing=True
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        statements_df = batch_df.filter("user_name IS NOT NULL")
        new_df = self.seen.admit(
            statements_df, Arrivals.of(batch_df), delivery
        ).selectExpr(
            "user_name",
            "submitted_at AS started_at",
            "submitted_at AS last_at",
            "1L AS statements",
            "IF(status = 'ERROR', 1L, 0L) AS errors",
        )
        gap = millis(SESSION_GAP_MS)
        user_bounds_df = new_df.groupBy("user_name").agg(
            (F.min("started_at") - gap).alias("since"),
            (F.max("last_at") + gap).alias("until"),
        )
        day_filter = any_of(
            (F.col("last_day") >= first - 1) & (F.col("first_day") <= last + 1)
            for first, last in key_ranges(
                new_df.selectExpr("date(started_at) AS day"), "day"
            )
        )
        candidates_df = (
            self.sessions.read()
            .filter(day_filter)
            .join(user_bounds_df, "user_name")
            .filter("last_at >= since AND started_at <= until")
            .select(*new_df.columns)
        )
        spans_df = new_df.union(candidates_df)
        merged_df = merge_session_spans(
            spans_df, ["user_name"], SESSION_GAP_MS, ["statements", "errors"]
        )
        # A stored session merged into an earlier one is unmatched in this join, so it is deleted.
        updates_df = merged_df.join(
            candidates_df.select(*_SESSION_KEY), _SESSION_KEY, "full"
        )
        day_columns = {
            "first_day": F.to_date("started_at"),
            "last_day": F.to_date("last_at"),
        }
        self.sessions.merge(
            updates_df.withColumns(day_columns), _REPLACE_SESSIONS, delivery
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("first_day", "last_day")

    def compact(self) -> None:
        self.sessions.compact_recent(["started_at", "user_name"])


def stream_sql_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all SQL statements and return the resulting sessions."""
    job = SqlSessions(spark, new_folder_path(spark, "sql-sessions"))
    replay(spark, data_dir, job)
    return job.read()
