"""Streaming from an inbox: a landing folder for complete Parquet files of one dataset."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions.expressions import quote_name
from tarnhouse.functions.paths import decoded_uri
from tarnhouse.sources import filesystem
from tarnhouse.sources.datasets import SCHEMAS, load
from tarnhouse.tables import Delivery
from tarnhouse.workspace import new_scratch_path, generate_unique_name

POLL_INTERVAL = "10 seconds"
BATCHES_PER_COMPACTION = 16

FILE_SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    # Split a backlog into batches of this size, so a failure reprocesses at most one batch.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
}


class StreamJob(ABC):
    """Base class for streaming jobs that apply each micro-batch to stored tables.

    Spark retries a batch that was interrupted, so ``apply`` must be idempotent.
    """

    dataset: str

    @abstractmethod
    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current stored result."""

    def compact(self) -> None:
        """Compact the small files that batches wrote to the job's versioned tables."""

    def follow(
        self, stream_df: DataFrame, checkpoint_dir: str, keep_running: bool = False
    ) -> StreamingQuery:
        """Run the job on ``stream_df``, resuming from ``checkpoint_dir``.

        By default, block until all available data is processed. With ``keep_running``, return
        immediately while the query polls for new files every ten seconds.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stable across restarts, but changes if the checkpoint is lost.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(batch_df, Delivery(query_id, batch_id))
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                self.compact()

        trigger = (
            {"processingTime": POLL_INTERVAL}
            if keep_running
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        if not keep_running:
            query.awaitTermination()
        return query


def read_inbox(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Stream the ``dataset`` files that arrive under ``folder``, reading each file once."""
    return (
        spark.readStream.schema(SCHEMAS[dataset])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the ``path`` of each input file in batch ``batch_id`` of a single-source stream.

    The batch itself has no rows for files that are still empty, but the source log in
    ``checkpoint_dir`` lists every file.
    """
    source_log_glob = f"{filesystem.escape_glob(checkpoint_dir)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries_df = spark.read.json(source_log_glob, "path string, batchId bigint")
    return entries_df.filter(F.col("batchId") == batch_id).select(
        decoded_uri("path").alias("path")
    )


@dataclass(frozen=True)
class Replay:
    """Backfills a job's tables by replaying a stored dataset in arrival order."""

    spark: SparkSession
    job: StreamJob
    folder: str

    def deliver(self, df: DataFrame, order: str, num_batches: int = 3) -> None:
        """Split ``df`` by ``order`` into roughly equal batches and run the job on each in turn."""
        percentiles = [i / num_batches for i in range(1, num_batches + 1)]
        boundaries = df.agg(F.percentile_approx(order, percentiles, 1000)).scalar()
        batch_index = F.expr(f"size(filter(_cuts, cut -> {quote_name(order)} > cut))")
        batched_df = (
            df.withColumn("_cuts", boundaries)
            .withColumn("part", batch_index)
            .drop("_cuts")
        )
        staging_name = generate_unique_name()
        batched_df.write.partitionBy("part").parquet(f"{self.folder}/{staging_name}")
        filesystem.make_folder(self.spark, f"{self.folder}/inbox")
        for i in range(num_batches):
            partition_path = f"{self.folder}/{staging_name}/part={i}"
            if filesystem.exists(self.spark, partition_path):
                filesystem.move(
                    self.spark,
                    partition_path,
                    f"{self.folder}/inbox/{staging_name}-{i}",
                )
                self.catch_up()

    def catch_up(self) -> None:
        """Run the job until it has processed all new files."""
        stream_df = read_inbox(self.spark, f"{self.folder}/inbox", self.job.dataset)
        self.job.follow(stream_df, f"{self.folder}/progress")


def replay(
    spark: SparkSession, data_dir: str, job: StreamJob, order: str = "arrived_at"
) -> Replay:
    """Replay the job's entire dataset from ``data_dir``."""
    runner = Replay(spark, job, new_scratch_path(spark, "replay"))
    runner.deliver(load(spark, data_dir, job.dataset), order)
    return runner
