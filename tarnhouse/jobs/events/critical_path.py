"""Critical path analysis of the stage DAG. The longest path is a lower bound on job duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.operators.graphs import longest_paths
from tarnhouse.operators.joins import as_lookup
from tarnhouse.sources import event_logs as log
from tarnhouse.sources.event_logs import load_event_lines
from tarnhouse.workspace import materialize


def compute_critical_paths(lines: DataFrame) -> DataFrame:
    """Compute each completed stage's duration and the maximum duration and depth of paths to it.

    ``critical_parent`` is the parent with the longest path. Parents that never ran are ignored.
    """
    fields = ["stage", "stage_parents", "stage_submitted", "stage_completed"]
    attempts = materialize(
        log.events(lines, [log.STAGE_COMPLETED], fields)
        .filter("stage IS NOT NULL")
        .selectExpr(
            "struct(app_id, stage AS stage_id) AS node",
            "filter(stage_parents, parent -> parent < stage) AS parents",
            "greatest(stage_completed - stage_submitted, 0) AS own_ms",
        )
    )
    stages = attempts.groupBy("node").agg(sum_or_zero("own_ms").alias("own_ms"))
    edges = (
        attempts.selectExpr("node AS target", "explode(parents) AS stage_id")
        .selectExpr("struct(target.app_id, stage_id) AS source", "target")
        .distinct()
        .join(as_lookup(stages.selectExpr("node AS source")), "source", "left_semi")
    )
    weighted_nodes = stages.selectExpr("node", "own_ms AS path_ms", "1 AS depth")
    paths = longest_paths(weighted_nodes, edges, ["path_ms", "depth"])
    critical_parents = (
        edges.join(paths.withColumnRenamed("node", "source"), "source")
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("min(struct(-path_ms, source.stage_id)).stage_id AS critical_parent")
        )
    )
    return (
        stages.join(paths, "node")
        .join(critical_parents, "node", "left")
        .select(
            "node.*", "own_ms", "path_ms", F.col("depth").cast("int"), "critical_parent"
        )
    )


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path of each stage in the collected event logs."""
    return compute_critical_paths(load_event_lines(spark, data_dir))
