"""Loading, converting and maintaining tables."""

from tarnhouse.jobs.warehouse.lifecycle import database_lifecycle
from tarnhouse.jobs.warehouse.regions import (
    describe_tables,
    merge_insert_only,
    multi_format_union,
)
from tarnhouse.jobs.warehouse.statements import (
    delete_where,
    late_day_backfill,
    statement_concurrency,
)
from tarnhouse.jobs.warehouse.text_tables import (
    delimited_table_read,
    delimited_table_write,
    strict_load_quarantine,
    text_table_reconcile,
)

__all__ = [
    "database_lifecycle",
    "delete_where",
    "delimited_table_read",
    "delimited_table_write",
    "describe_tables",
    "late_day_backfill",
    "merge_insert_only",
    "multi_format_union",
    "statement_concurrency",
    "strict_load_quarantine",
    "text_table_reconcile",
]
