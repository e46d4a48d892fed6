"""Train/holdout splitting and metrics storage shared by the task models."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.sources import filesystem

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def with_holdout(tasks: DataFrame) -> DataFrame:
    """Flag every fifth task as ``held_out``, to be scored but excluded from training."""
    return tasks.withColumn("held_out", F.col("task_id") % HOLDOUT_MODULUS == 0)


def save_metrics(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Log the holdout metrics and save them alongside the model."""
    log.info("held-out quality of the model in %s: %s", folder, metrics)
    filesystem.create_small_file(spark, f"{folder}/quality.json", json.dumps(metrics))


def read_metrics(spark: SparkSession, folder: str) -> dict:
    """Read the holdout metrics of the model saved in ``folder``."""
    return json.loads(filesystem.read_small_file(spark, f"{folder}/quality.json"))
