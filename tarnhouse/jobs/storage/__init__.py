"""Storage reports: file inventory, access patterns and mirror consistency."""

from tarnhouse.jobs.storage.access import (
    approx_working_set,
    audit_log_scan,
    denied_access,
    unread_data,
)
from tarnhouse.jobs.storage.inventory import (
    directory_usage,
    file_inventory,
    replication_gaps,
    small_file_report,
)
from tarnhouse.jobs.storage.mirrors import mirror_drift, mirror_sync_plan

__all__ = [
    "approx_working_set",
    "audit_log_scan",
    "denied_access",
    "directory_usage",
    "file_inventory",
    "mirror_drift",
    "mirror_sync_plan",
    "replication_gaps",
    "small_file_report",
    "unread_data",
]
