"""Named tables in three formats: Parquet, delimited text, and versioned with history."""

from tarnhouse.operators.changes import Merge
from tarnhouse.tables.delimited import DelimitedTable
from tarnhouse.tables.history import Delivery, Version
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.parquet import ParquetTable
from tarnhouse.tables.versioned import VersionedTable

__all__ = [
    "DelimitedTable",
    "Delivery",
    "Lakehouse",
    "Merge",
    "ParquetTable",
    "Version",
    "VersionedTable",
]
