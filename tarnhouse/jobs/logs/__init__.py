"""Reports on daemon and container logs."""

from tarnhouse.jobs.logs.chargeback import user_resource_usage
from tarnhouse.jobs.logs.containers import container_log_landing
from tarnhouse.jobs.logs.entries import (
    exception_root_causes,
    log_entries_with_traces,
    service_log_scan,
)
from tarnhouse.jobs.logs.incidents import (
    error_bursts,
    failed_task_log_context,
    warning_message_digest,
)
from tarnhouse.jobs.logs.templates import log_template_mining

__all__ = [
    "container_log_landing",
    "error_bursts",
    "exception_root_causes",
    "failed_task_log_context",
    "log_entries_with_traces",
    "log_template_mining",
    "service_log_scan",
    "user_resource_usage",
    "warning_message_digest",
]
