"""A copy-on-write table that supports row-level changes and time travel.

The table consists of plain Parquet folders and a commit history. Each change writes one new folder
and then commits a record listing the folders and files that make up the table. Existing files are
never modified or deleted, so an interrupted write leaves the table unchanged.

An append writes only the new rows. A delete, update or merge first finds the files that contain
matching rows and rewrites only those. A restore is a metadata-only operation.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.errors import AmbiguousMergeError, CatalogError
from tarnhouse.functions.expressions import Expression, as_column
from tarnhouse.operators import changes, conform
from tarnhouse.operators.changes import Assignments, Merge
from tarnhouse.operators.compare import diff_by_key
from tarnhouse.operators.joins import as_lookup, filter_by_key_ranges
from tarnhouse.sources import filesystem
from tarnhouse.sources.literals import as_schema
from tarnhouse.sources.parquet import row_position_hash
from tarnhouse.tables.data_folders import (
    DataFolders,
    FileSet,
    files_only_in,
    files_to_rewrite,
)
from tarnhouse.tables.history import Delivery, History, Version
from tarnhouse.workspace import materialize, temporary_folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024

_COMPACTION_SIZE_RATIO = 4


class VersionedTable:
    """A versioned table stored at ``location``. Supports a single writer and concurrent readers.

    ``on_commit`` is called after each commit; the catalog uses it to keep a view up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_commit: Callable[["VersionedTable"], None] | None = None,
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self._on_commit = on_commit
        self._data = DataFolders(spark, f"{self.location}/data")
        self._history = History(spark, f"{self.location}/history")
        num_versions = len(self._history)
        if not num_versions:
            raise CatalogError(f"there is no versioned table in {location}")
        self._latest = self._history.get(num_versions - 1)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        if_missing: bool = False,
    ) -> "VersionedTable":
        """Create an empty table. Version 0 has the schema and no rows."""
        history = History(spark, f"{location}/history")
        if not history.has(0):
            history.add(
                Version(
                    0, _now(), "create", {}, 0, as_schema(schema).toNullable(), [], {}
                )
            )
        elif not if_missing:
            raise CatalogError(f"there already is a versioned table in {location}")
        return cls(spark, location)

    @classmethod
    def from_rows(cls, df: DataFrame, location: str) -> "VersionedTable":
        """Create a table and insert ``df`` as version 1."""
        table = cls.create(df.sparkSession, location, df.schema)
        table.insert(df)
        return table

    def latest(self) -> Version:
        """Return the latest version, including commits from other writers."""
        while self._history.has(self._latest.version + 1):
            self._latest = self._history.get(self._latest.version + 1)
        return self._latest

    def version(self, number: int) -> Version:
        """Return the commit record for a version number."""
        return self._history.get(number)

    def history(self) -> DataFrame:
        """Return each version's commit time, operation, parameters and size, newest first."""
        return self._history.to_frame()

    def read(
        self, version: int | None = None, timestamp: datetime | None = None
    ) -> DataFrame:
        """Read an immutable snapshot: the latest, or as of ``version`` or ``timestamp``."""
        if version is not None and timestamp is not None:
            raise ValueError("give a version or a timestamp, not both")
        if timestamp is not None:
            return self._data.read(self._history.at(timestamp))
        return self._data.read(
            self.latest() if version is None else self.version(version)
        )

    def diff(
        self, from_version: int, to_version: int, keys: Sequence[str]
    ) -> DataFrame:
        """Return the inserts, deletes and updates between two versions.

        ``keys`` must be unique in each version. Files that both versions share are not read.
        """
        old = self.version(from_version)
        new = self.version(to_version)
        dropped_fields = [
            field for field in old.schema if field.name not in new.schema.names
        ]
        schema = StructType([*new.schema, *dropped_fields])
        old_df = conform.by_name(self._data.read(old, files_only_in(old, new)), schema)
        new_df = conform.by_name(self._data.read(new, files_only_in(new, old)), schema)
        return diff_by_key(old_df, new_df, keys)

    def written_in(self, version: int) -> DataFrame:
        """Read the files added by ``version``. For an append, these hold only the appended rows."""
        snapshot = self.version(version)
        return self._data.read(
            snapshot, files_only_in(snapshot, self.version(version - 1))
        )

    def select_sql(self) -> str:
        """Return a SQL query that reads the latest snapshot from any Spark session."""
        return self._data.select_sql(self.latest())

    def insert(self, df: DataFrame) -> Version:
        """Append ``df``, resolving columns by position."""
        base = self.latest()
        return self._write(
            base, "insert", {}, conform.conform_by_position(df, base.schema)
        )

    def append(
        self,
        df: DataFrame,
        allow_new_columns: bool = False,
        delivery: Delivery | None = None,
    ) -> Version:
        """Append ``df``, resolving columns by name.

        Unknown columns are rejected unless ``allow_new_columns`` is set, which adds them to the
        schema with nulls for existing rows. Replaying a committed ``delivery`` is a no-op.
        """
        base = self.latest()
        if base.has_taken(delivery):
            return base
        base = base.taking(delivery)
        new_fields = (
            conform.find_new_fields(df, base.schema) if allow_new_columns else []
        )
        evolved = replace(base, schema=StructType([*base.schema, *new_fields]))
        parameters = (
            {"new_columns": ", ".join(field.name for field in new_fields)}
            if new_fields
            else {}
        )
        return self._write(
            evolved, "insert", parameters, conform.by_name(df, evolved.schema)
        )

    def overwrite(self, df: DataFrame) -> Version:
        """Overwrite the data and the schema. ``df`` may be derived from the table itself."""
        base = replace(
            self.latest(), schema=df.schema.toNullable(), parts=[], num_rows=0
        )
        return self._write(base, "overwrite", {}, df)

    def delete(self, condition: Expression) -> Version:
        """Delete the rows for which ``condition`` is true."""
        base = self.latest()
        files = _find_affected_files(
            base, self._data.read_with_file(base).filter(as_column(condition))
        )
        remaining_df = changes.delete_where(self._data.read(base, files), condition)
        return self._rewrite(
            base, "delete", {"condition": _text(condition)}, remaining_df, files
        )

    def delete_keys(self, keys_df: DataFrame) -> Version:
        """Delete rows that match ``keys_df`` on all its columns. ``keys_df`` can be any size."""
        base = self.latest()
        with temporary_folder(self.spark, "keys") as folder:
            keys_df = materialize(keys_df.distinct(), folder)
            matched_df = self._candidates(base, keys_df, keys_df.columns).join(
                keys_df, keys_df.columns, "semi"
            )
            files = _find_affected_files(base, matched_df)
            remaining_df = changes.delete_keys(self._data.read(base, files), keys_df)
            return self._rewrite(
                base,
                "delete",
                {"keys": ", ".join(keys_df.columns)},
                remaining_df,
                files,
            )

    def update(self, condition: Expression, assignments: Assignments) -> Version:
        """Update rows where ``condition`` is true. All expressions use the pre-update values."""
        base = self.latest()
        files = _find_affected_files(
            base, self._data.read_with_file(base).filter(as_column(condition))
        )
        updated_df = changes.update_where(
            self._data.read(base, files), condition, assignments
        )
        parameters = {
            "condition": _text(condition),
            **{f"set {name}": _text(value) for name, value in assignments.items()},
        }
        return self._rewrite(base, "update", parameters, updated_df, files)

    def merge(
        self, source_df: DataFrame, spec: Merge, delivery: Delivery | None = None
    ) -> Version:
        """Apply all inserts, updates and deletes defined by ``spec`` in a single commit.

        Raise ``AmbiguousMergeError`` if the merge can modify matched rows and multiple source rows
        match the same target row. Replaying a committed ``delivery`` is a no-op.
        """
        base = self.latest()
        if base.has_taken(delivery):
            return base
        base = base.taking(delivery)
        parameters = {
            name: _text(value)
            for name, value in vars(spec).items()
            if value is not None
        }
        if not (spec.changes_matches and base.parts):
            inserts_df = changes.get_merge_inserts(
                self._data.read(base), source_df, spec
            )
            return self._write(base, "merge", parameters, inserts_df)
        with temporary_folder(self.spark, "merge") as folder:
            # Materialize the source: it is read three times and must return the same rows each time.
            source_df = materialize(source_df, folder)
            files = self._matched_files(base, source_df, spec)
            merged_df = changes.merge(self._data.read(base, files), source_df, spec)
            return self._write(base, "merge", parameters, merged_df, files)

    def restore(self, version: int) -> Version:
        """Restore an earlier snapshot by committing it as a new version."""
        return self._commit(
            self.latest(), self.version(version), "restore", {"version": version}
        )

    def compact(self, files: int | None = None, sort_by: Sequence[str] = ()) -> Version:
        """Compact the table into at most ``files`` files, by default based on its size.

        With ``sort_by`` the data is range-partitioned and sorted on those columns, nulls first, so
        that filters on them skip most files, and changes to adjacent keys rewrite few files.
        """
        base = self.latest()
        df = self._data.read(base)
        if files is None:
            files = self._data.estimate_bytes(base) // TARGET_FILE_BYTES + 1
        if sort_by:
            # Salt with the row position hash, so that a skewed value can span multiple files.
            salted_df = df.withColumn("_place", row_position_hash())
            partitioned_df = salted_df.repartitionByRange(files, *sort_by, "_place")
            df = partitioned_df.drop("_place").sortWithinPartitions(*sort_by)
        else:
            df = df.repartition(files)
        parameters = {"sort_by": ", ".join(sort_by), "files_before": base.num_files}
        return self._write(
            replace(base, parts=[], num_rows=0), "compact", parameters, df
        )

    def compact_recent(self, sort_by: Sequence[str]) -> Version:
        """Compact the newest folders into one, stopping at a folder far larger than their total.

        This size-tiered compaction limits both small files and write amplification: a row is only
        rewritten once enough newer rows have accumulated.
        """
        base = self.latest()
        recent_folders, row_count = [], 0
        for part in reversed(base.parts):
            if (
                len(recent_folders) > 1
                and part.rows > _COMPACTION_SIZE_RATIO * row_count
            ):
                break
            recent_folders.append(part.folder)
            row_count += part.rows
        if len(recent_folders) < 2:
            return base
        files = dict.fromkeys(recent_folders)
        partitioned_df = self._data.read(base, files).repartitionByRange(*sort_by)
        parameters = {"sort_by": ", ".join(sort_by), "folders": len(recent_folders)}
        compacted_df = partitioned_df.sortWithinPartitions(*sort_by)
        return self._write(base, "compact", parameters, compacted_df, files)

    def obsolete_folders(self, keep_from: int) -> list[str]:
        """Return the data folders referenced only by versions before ``keep_from``.

        Deleting them frees storage but disables time travel to those versions, so deletion is left
        to the caller.
        """
        min_retained_version = self.version(keep_from).version
        obsolete_df = self._history.last_uses().filter(
            F.col("version") < min_retained_version
        )
        return sorted(self._data.path(row.folder) for row in obsolete_df.collect())

    def _candidates(
        self, base: Version, source_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the rows within the key ranges of ``source_df``, with their ``_file`` column."""
        return filter_by_key_ranges(self._data.read_with_file(base), source_df, keys)

    def _matched_files(
        self, base: Version, source_df: DataFrame, spec: Merge
    ) -> FileSet:
        """Find the files containing matched rows, and detect ambiguous matches in the same pass."""
        key_counts_df = as_lookup(
            changes.count_source_rows_by_key(source_df, spec)
        ).alias("source")
        matched_df = (
            self._candidates(base, source_df, spec.on)
            .alias("target")
            .join(key_counts_df, spec.matches())
        )
        file_matches = (
            matched_df.groupBy("_file").agg(F.max("source.source_rows")).collect()
        )
        if any(max_matches > 1 for _, max_matches in file_matches):
            raise AmbiguousMergeError(
                f"several source rows match one row on {', '.join(spec.on)}"
            )
        return files_to_rewrite(base, (path for path, _ in file_matches))

    def _rewrite(
        self,
        base: Version,
        operation: str,
        parameters: dict,
        df: DataFrame,
        files: FileSet,
    ) -> Version:
        """Replace ``files`` with ``df``. A new version is committed even if ``files`` is empty."""
        if not files:
            return self._commit(base, base, operation, parameters)
        return self._write(base, operation, parameters, df, files)

    def _write(
        self,
        base: Version,
        operation: str,
        parameters: dict,
        df: DataFrame,
        replaced_files: FileSet | None = None,
    ) -> Version:
        """Commit a version on top of ``base`` that adds ``df`` and excludes ``replaced_files``."""
        snapshot = self._data.write(base, df, replaced_files or {})
        return self._commit(base, snapshot, operation, parameters)

    def _commit(
        self, base: Version, snapshot: Version, operation: str, parameters: dict
    ) -> Version:
        version = replace(
            snapshot,
            version=base.version + 1,
            committed_at=max(_now(), base.committed_at + timedelta(microseconds=1)),
            operation=operation,
            parameters={name: str(value) for name, value in parameters.items()},
        )
        self._history.add(version)
        self._latest = version
        log.info("%s: %s", self.location, version.summary())
        if self._on_commit:
            self._on_commit(self)
        return version


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _text(value: object) -> str:
    """Format an operation parameter for the commit history."""
    if isinstance(value, Column):
        return str(value).removeprefix("Column<'").removesuffix("'>")
    return str(value)


def _find_affected_files(snapshot: Version, df: DataFrame) -> FileSet:
    """Find the files to rewrite to change the rows in ``df``. Only distinct paths are collected."""
    return files_to_rewrite(
        snapshot, (path for (path,) in df.select("_file").distinct().collect())
    )
