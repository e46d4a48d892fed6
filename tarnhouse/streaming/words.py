"""Incremental word counts over a stream of text."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.jobs.text.frequency import count_words
from tarnhouse.streaming.feeds import StreamJob, replay
from tarnhouse.tables import Delivery, Merge, VersionedTable
from tarnhouse.workspace import new_folder_path

COUNTS_SCHEMA = "word string, count bigint"


class WordCounts(StreamJob):
    """Maintains word counts in the versioned table in ``folder``.

    Each batch is aggregated separately and added to the table. A streaming aggregation would keep
    a second copy of the entire vocabulary in the executors' state store.
    """

    dataset = "book_lines"

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = VersionedTable.create(
            spark, folder, COUNTS_SCHEMA, if_missing=True
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.counts.merge(
            count_words(batch_df), Merge.adding(["word"], ["count"]), delivery
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    def compact(self) -> None:
        self.counts.compact_recent(["word"])


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all books in line order and return the word counts."""
    job = WordCounts(spark, new_folder_path(spark, "word-counts"))
    replay(spark, data_dir, job, order="line_no")
    return job.read()
