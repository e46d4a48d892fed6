"""Tests that evaluate the models on held-out tasks. Hand-written events are synthetic."""

import json

import numpy as np
import pytest

from tarnhouse.jobs.events.stages import STAGE_KEY, stage_metrics
from tarnhouse.jobs.models.failure_risk import model_failure_risk
from tarnhouse.jobs.models.holdout import read_metrics
from tarnhouse.jobs.models.run_time import model_run_times
from tarnhouse.jobs.models.stage_profiles import FEATURE_COLUMNS, cluster_stages
from tarnhouse.sources.event_logs import load_event_lines


@pytest.fixture
def lines(spark, data_root):
    return load_event_lines(spark, f"{data_root}/sf0.1")


def make_task_lines_df(frame, tasks):
    def make_event(task_id, host, failed, run_ms):
        return {
            "Event": "SparkListenerTaskEnd",
            "Task End Reason": {"Reason": "Success"},
            "Task Info": {"Task ID": task_id, "Host": host, "Failed": failed},
            "Task Metrics": {"Executor Run Time": run_ms},
        }

    schema = "app_id string, file_path string, line_no bigint, line string"
    return frame(
        schema,
        *(("app", "log", task[0], json.dumps(make_event(*task))) for task in tasks),
    )


def test_run_time_model_outperforms_median_baseline(spark, lines, tmp_path):
    tasks = model_run_times(lines, str(tmp_path)).toPandas()
    held_out = tasks[tasks.held_out]
    mae = (held_out.run_ms - held_out.predicted_ms).abs().mean()
    baseline_mae = (
        (held_out.run_ms - tasks[~tasks.held_out].run_ms.median()).abs().mean()
    )
    assert mae < 0.3 * baseline_mae
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(
        {
            "tasks": len(held_out),
            "mean_error_ms": mae,
            "baseline_error_ms": baseline_mae,
        },
        rel=1e-3,
    )


def test_risk_scores_rank_failures_higher_and_are_calibrated(spark, lines, tmp_path):
    tasks = model_failure_risk(lines, str(tmp_path)).where("held_out").toPandas()
    risk_diffs = np.subtract.outer(
        *(tasks[tasks.failed == f].risk.values for f in (True, False))
    )
    roc_auc = (np.sign(risk_diffs).mean() + 1) / 2
    assert roc_auc > 0.7
    assert tasks.risk.mean() == pytest.approx(tasks.failed.mean(), abs=0.01)
    assert read_metrics(spark, str(tmp_path))["roc_area"] == pytest.approx(roc_auc)


@pytest.mark.parametrize("model", [model_run_times, model_failure_risk])
class TestEitherModel:
    def scores(self, model, frame, output_dir, tasks):
        rows = (
            model(make_task_lines_df(frame, tasks), str(output_dir))
            .orderBy("line_no")
            .collect()
        )
        return [row[-1] for row in rows]

    def test_held_out_labels_do_not_leak_into_scores(self, model, frame, tmp_path):
        train_tasks = [
            (n, f"h{n % 2}", n % 3 == 0, n * 10) for n in range(1, 30) if n % 5
        ]
        first_scores, second_scores = (
            self.scores(
                model,
                frame,
                tmp_path / str(labels[1]),
                [
                    *train_tasks,
                    (5, "h1", *labels),
                    (10, "unseen", *labels),
                    (15, None, *labels),
                ],
            )
            for labels in ((True, 10**9), (False, 0))
        )
        assert first_scores == pytest.approx(second_scores)
        assert all(0 <= score < 1000 for score in first_scores)

    def test_trains_on_single_task(self, model, frame, tmp_path):
        scores = self.scores(
            model, frame, tmp_path, [(1, "h", False, 0), (5, "h", True, 9)]
        )
        assert scores == pytest.approx([0, 0])

    def test_score_is_null_without_training_data(self, model, frame, tmp_path):
        assert self.scores(model, frame, tmp_path, [(5, "h", True, 9)]) == [None]


def test_risk_scores_separate_healthy_and_failing_hosts(frame, tmp_path):
    tasks = [(5 * n + 1, f"host-{n % 3000}", n % 2 == 0, 1) for n in range(9000)]
    scored_df = model_failure_risk(make_task_lines_df(frame, tasks), str(tmp_path))
    (_, healthy_risk), (_, failing_risk) = sorted(
        scored_df.select("failed", "risk").distinct().collect()
    )
    assert healthy_risk < 0.25 and failing_risk > 0.75


def test_stages_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    stages_df = stage_metrics(spark, data_dir)
    clustered = (
        cluster_stages(stages_df, str(tmp_path)).join(stages_df, STAGE_KEY).toPandas()
    )
    features = np.log1p(clustered[list(FEATURE_COLUMNS)].div(clustered.tasks, axis=0))
    centroids = features.groupby(clustered.cluster).mean()
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)

    assert len(clustered) == stages_df.count()
    assert np.allclose(
        clustered.distance, distances[range(len(clustered)), clustered.cluster]
    )
    assert np.isclose(clustered.distance, distances.min(axis=1)).mean() >= 0.98
    assert (clustered.distance**2).sum() <= 0.2 * (
        (features - features.mean()) ** 2
    ).values.sum()
    saved_clusters = spark.read.parquet(str(tmp_path)).orderBy("cluster").toPandas()
    assert list(saved_clusters.stages) == list(clustered.groupby("cluster").size())
    assert np.allclose(saved_clusters.filter(like="mean_"), centroids)
