"""Staff table jobs: aggregations, change feed processing and history tracking."""

from tarnhouse.jobs.staff.ages import (
    column_statistics,
    department_age_cube,
    department_age_export,
    literal_band_lookup,
    table_preview,
)
from tarnhouse.jobs.staff.feed import (
    delete_by_keys,
    merge_conflicts,
    merge_upsert,
    update_where,
    version_diff,
)
from tarnhouse.jobs.staff.periods import employee_validity_history
from tarnhouse.jobs.staff.replica import incremental_department_ages

__all__ = [
    "column_statistics",
    "delete_by_keys",
    "department_age_cube",
    "department_age_export",
    "employee_validity_history",
    "incremental_department_ages",
    "literal_band_lookup",
    "merge_conflicts",
    "merge_upsert",
    "table_preview",
    "update_where",
    "version_diff",
]
