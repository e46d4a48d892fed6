"""Models trained on event logs."""

from tarnhouse.jobs.models.failure_risk import task_failure_risk
from tarnhouse.jobs.models.run_time import task_runtime_model
from tarnhouse.jobs.models.stage_profiles import stage_profile_clusters

__all__ = ["stage_profile_clusters", "task_failure_risk", "task_runtime_model"]
