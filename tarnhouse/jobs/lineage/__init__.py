"""Table-level and column-level lineage derived from executed SQL statements."""

from tarnhouse.jobs.lineage.columns import column_lineage
from tarnhouse.jobs.lineage.tables import (
    stale_tables,
    table_downstream,
    table_lineage,
    table_refresh_order,
)

__all__ = [
    "column_lineage",
    "stale_tables",
    "table_downstream",
    "table_lineage",
    "table_refresh_order",
]
