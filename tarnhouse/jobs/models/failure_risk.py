"""Estimate task failure probability from launch-time features to identify unhealthy hosts.

Each task context (locality and attempt numbers, stored as ``setting``) has a base failure rate.
Each host adds a log-odds offset based on its observed versus expected failures. Both estimates are
smoothed to avoid overfitting small samples, and are stored as lookup tables joined at scoring time.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.models.holdout import save_metrics, with_holdout
from tarnhouse.sources import event_logs as log
from tarnhouse.sources import filesystem
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.workspace import materialize, new_folder_path

CONTEXT_FEATURES = ["locality", "task_attempt", "attempt"]
FEATURE_COLUMNS = ["host", *CONTEXT_FEATURES]

# Smoothing pseudo-counts: tasks at the overall rate per context, and each outcome per host.
_PRIOR_TASKS = 200
_PRIOR_OUTCOMES = 1


def get_finished_tasks(lines: DataFrame) -> DataFrame:
    """Return tasks with a known outcome, with their features, ``failed`` and ``held_out``."""
    tasks = log.events(lines, [log.TASK_END], ["task_id", "failed", *FEATURE_COLUMNS])
    return with_holdout(tasks.dropna(subset=["task_id", "failed"])).drop(
        "app_id", "task_id"
    )


def count_outcomes(tasks: DataFrame) -> DataFrame:
    """Count ``tasks`` per combination of features, label and ``held_out``."""
    label = F.col("failed").cast("double").alias("label")
    return tasks.groupBy(*FEATURE_COLUMNS, "held_out", label).agg(
        F.count("*").alias("tasks")
    )


def train(outcomes: DataFrame, folder: str) -> None:
    """Fit the model on aggregated ``outcomes`` and save it to a new ``folder``."""
    tasks = F.sum("tasks")
    failures = F.sum(F.col("label") * F.col("tasks"))
    (overall_rate,) = outcomes.agg(failures / tasks).first()
    outcomes = _with_context_struct(outcomes)
    rate = (failures + _PRIOR_TASKS * overall_rate) / (tasks + _PRIOR_TASKS)
    rates = materialize(
        outcomes.groupBy("setting").agg(rate.alias("rate")), f"{folder}/settings"
    )

    expected = F.sum(F.col("rate") * F.col("tasks"))
    failure_ratio = (failures + _PRIOR_OUTCOMES) / (expected + _PRIOR_OUTCOMES)
    success_ratio = (tasks - failures + _PRIOR_OUTCOMES) / (
        tasks - expected + _PRIOR_OUTCOMES
    )
    log_odds = F.log(failure_ratio / success_ratio).alias("log_odds")
    outcomes.join(rates, "setting").groupBy("host").agg(log_odds).write.parquet(
        f"{folder}/hosts"
    )
    filesystem.create_small_file(
        outcomes.sparkSession, f"{folder}/overall-rate", str(overall_rate)
    )


def score(tasks: DataFrame, folder: str) -> DataFrame:
    """Add ``risk`` using the model in ``folder``, treating unseen hosts and contexts as average."""
    spark = tasks.sparkSession
    overall_rate = float(filesystem.read_small_file(spark, f"{folder}/overall-rate"))
    escaped_path = filesystem.escape_glob(folder)
    rate = F.coalesce("rate", F.lit(overall_rate))
    scaled_rate = rate * F.exp(F.zeroifnull("log_odds"))
    return (
        _with_context_struct(tasks)
        .join(spark.read.parquet(f"{escaped_path}/settings"), "setting", "left")
        .join(spark.read.parquet(f"{escaped_path}/hosts"), "host", "left")
        .select(*tasks.columns, (scaled_rate / (1 - rate + scaled_rate)).alias("risk"))
    )


def model_failure_risk(lines: DataFrame, folder: str) -> DataFrame:
    """Fit on the training set, score all tasks and save the holdout metrics."""
    tasks = materialize(get_finished_tasks(lines))
    outcomes = materialize(count_outcomes(tasks))
    train_df = outcomes.filter("NOT held_out")
    if train_df.isEmpty():
        scored = tasks.withColumn("risk", F.lit(None).cast("double"))
    else:
        train(train_df, folder)
        holdout_scores = score(outcomes.filter("held_out"), folder)
        save_metrics(lines.sparkSession, folder, _compute_metrics(holdout_scores))
        scored = score(tasks, folder)
    return scored.select(*LINE_KEY, "held_out", "failed", "risk")


def apply_model(lines: DataFrame, folder: str) -> DataFrame:
    """Score the finished tasks in ``lines`` using the model saved in ``folder``."""
    return score(get_finished_tasks(lines), folder).drop("held_out")


def task_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and estimated failure risk of each task in the collected event logs."""
    lines = log.load_event_lines(spark, data_dir)
    return model_failure_risk(lines, new_folder_path(spark, "failure-risk"))


def _with_context_struct(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("setting", F.struct(*CONTEXT_FEATURES))


def _compute_metrics(outcomes: DataFrame) -> dict:
    metrics = outcomes.selectExpr(
        "sum(tasks) AS tasks",
        "sum(label * tasks) / sum(tasks) AS failure_rate",
        "sum(risk * tasks) / sum(tasks) AS mean_risk",
    ).first()
    has_both_classes = metrics.failure_rate not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="tasks"
    )
    auc = evaluator.evaluate(outcomes) if has_both_classes else None
    return metrics.asDict() | {"roc_area": auc}
