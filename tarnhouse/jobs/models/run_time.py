"""Predict task run times to identify unexpectedly slow tasks.

A linear regression fits a fixed overhead plus a cost per megabyte read, shuffled and spilled. Its
prediction is then scaled by a per-host factor. The factors are stored in a lookup table and joined
at prediction time, so the model scales to any number of hosts.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.events.stages import VOLUME_FIELDS
from tarnhouse.jobs.models.holdout import save_metrics, with_holdout
from tarnhouse.sources import event_logs as log
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.parquet import read_folder
from tarnhouse.workspace import materialize, new_folder_path

_MEGABYTE = 1024 * 1024

# Pseudo-count that shrinks each host's factor toward 1, so a few outliers do not skew it.
_PRIOR_TASKS = 20


def get_successful_tasks(lines: DataFrame) -> DataFrame:
    """Return successful tasks with their host, data volumes, ``run_ms`` and ``held_out``."""
    fields = ["task_id", "reason", "host", "run_ms", *VOLUME_FIELDS]
    tasks = log.events(lines, [log.TASK_END], fields).filter("reason = 'Success'")
    return with_holdout(tasks.dropna(subset=["task_id", "run_ms"])).drop(
        "app_id", "reason"
    )


def train(tasks: DataFrame, folder: str) -> None:
    """Fit the model on ``tasks`` and save it to a new ``folder``."""
    volumes = _volume_features_mb()
    # Run time noise grows with task size; without weights, a few huge tasks would dominate the fit.
    train_df = tasks.select(
        array_to_vector(F.array(*volumes)).alias("features"),
        F.greatest("run_ms", F.lit(0)).alias("label"),
        F.pow(sum(volumes, F.lit(1.0)), -2).alias("weight"),
    )
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6).fit(
        train_df
    )
    model.save(f"{folder}/rates")
    log_residual = F.log1p(F.greatest("run_ms", F.lit(0))) - F.log1p(
        _baseline_prediction(model)
    )
    host_factor = F.exp(F.sum(log_residual) / (F.count("*") + _PRIOR_TASKS))
    tasks.groupBy("host").agg(host_factor.alias("factor")).write.parquet(
        f"{folder}/hosts"
    )


def predict(tasks: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_ms`` using the model in ``folder``. Unseen hosts get a factor of 1."""
    model = LinearRegressionModel.load(f"{folder}/rates")
    hosts = read_folder(
        tasks.sparkSession, f"{folder}/hosts", "host string, factor double"
    )
    prediction = _baseline_prediction(model) * F.coalesce("factor", F.lit(1.0))
    return (
        tasks.join(hosts, "host", "left")
        .withColumn("predicted_ms", prediction)
        .drop("factor")
    )


def model_run_times(lines: DataFrame, folder: str) -> DataFrame:
    """Fit on the training set, predict run times for all tasks and save the holdout metrics."""
    tasks = materialize(get_successful_tasks(lines))
    train_df = tasks.filter("NOT held_out")
    (median_ms,) = train_df.agg(F.percentile_approx("run_ms", 0.5)).first()
    if median_ms is None:
        predictions = tasks.withColumn("predicted_ms", F.lit(None).cast("double"))
    else:
        train(train_df, folder)
        predictions = predict(tasks, folder)
        metrics = predictions.filter("held_out").agg(
            F.count("*").alias("tasks"),
            F.avg(F.abs(F.col("run_ms") - F.col("predicted_ms"))).alias(
                "mean_error_ms"
            ),
            F.avg(F.abs(F.col("run_ms") - median_ms)).alias("baseline_error_ms"),
        )
        save_metrics(lines.sparkSession, folder, metrics.first().asDict())
    return predictions.select(*LINE_KEY, "held_out", "run_ms", "predicted_ms")


def apply_model(lines: DataFrame, folder: str) -> DataFrame:
    """Predict run times for the successful tasks in ``lines`` using the model in ``folder``."""
    return predict(get_successful_tasks(lines), folder).drop("held_out")


def task_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted run times for successful tasks in the collected event logs."""
    return model_run_times(
        log.load_event_lines(spark, data_dir), new_folder_path(spark, "run-time")
    )


def _volume_features_mb() -> list[Column]:
    size_mb = {name: F.greatest(name, F.lit(0)) / _MEGABYTE for name in VOLUME_FIELDS}
    shuffle_read = size_mb["remote_bytes"] + size_mb["local_bytes"]
    return [
        size_mb["input_bytes"],
        shuffle_read,
        size_mb["written_bytes"],
        size_mb["spill_bytes"],
    ]


def _baseline_prediction(model: LinearRegressionModel) -> Column:
    terms = (
        x * float(coef)
        for x, coef in zip(_volume_features_mb(), model.coefficients, strict=True)
    )
    return F.greatest(sum(terms, F.lit(model.intercept)), F.lit(0.0))
