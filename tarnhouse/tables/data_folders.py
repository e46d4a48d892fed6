"""Data storage for versioned tables: one immutable Parquet folder per write."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.expressions import quote_name, quote_sql_string
from tarnhouse.sources import filesystem
from tarnhouse.tables.history import Part, Version
from tarnhouse.workspace import generate_unique_name

# A subset of a table's files. Maps each folder to file names, or to None for all its live files.
FileSet = dict[str, list[str] | None]

_MAX_EXPLICIT_FOLDER_PATHS = 4


@dataclass(frozen=True)
class DataFolders:
    """The data folders under ``root``. Each ``Version`` defines which of their files are live."""

    spark: SparkSession
    root: str

    def path(self, folder: str) -> str:
        """Return the full path of a ``Part`` folder."""
        return f"{self.root}/{folder}"

    def read(self, snapshot: Version, files: FileSet | None = None) -> DataFrame:
        """Read ``snapshot``, or only the given ``files``. Spark does not open the other files."""
        if files is None:
            files = dict.fromkeys(part.folder for part in snapshot.parts)
        paths = [
            filesystem.escape_glob(f"{self.path(folder)}/{name}")
            for folder, names in files.items()
            for name in names or [""]
        ]
        df = self.spark.read.schema(snapshot.schema).parquet(*paths)
        parts = [part for part in snapshot.parts if part.folder in files]
        return df.filter(_live_file_filter_sql(parts) if paths else "false")

    def read_with_file(self, snapshot: Version) -> DataFrame:
        """Read ``snapshot`` with each row's source file path in a ``_file`` column."""
        return self.read(snapshot).withColumn("_file", F.col("_metadata.file_path"))

    def select_sql(self, snapshot: Version) -> str:
        """Build a SQL query that selects the rows of ``snapshot``."""
        # List folders explicitly when there are few. Otherwise use one glob per set of columns,
        # which keeps the query short but makes Spark log a spurious warning.
        use_glob = len(snapshot.parts) > _MAX_EXPLICIT_FOLDER_PATHS
        groups = defaultdict(list)
        for part in snapshot.parts:
            groups[tuple(part.columns) if use_glob else part.folder].append(part)
        selects = [
            self._select_parts_sql(snapshot.schema, parts) for parts in groups.values()
        ]
        return (
            " UNION ALL ".join(selects)
            or f"SELECT {_columns_sql(snapshot.schema, [])} WHERE false"
        )

    def estimate_bytes(self, snapshot: Version) -> int:
        """Estimate the size of ``snapshot``, assuming equal file sizes within each folder."""
        sizes = (
            filesystem.total_bytes(self.spark, self.path(part.folder))
            for part in snapshot.parts
        )
        return sum(
            size * part.live_files // part.files
            for size, part in zip(sizes, snapshot.parts, strict=True)
        )

    def write(self, base: Version, rows: DataFrame, replaced_files: FileSet) -> Version:
        """Write ``rows`` and return ``base`` with the new files in place of ``replaced_files``."""
        folder = generate_unique_name()
        rows.write.parquet(self.path(folder))
        # Counting reads only Parquet footers and, unlike an accumulator, is exact after retries.
        new_df = self.read(base, {folder: None}).selectExpr("true AS is_new")
        changed_df = new_df.union(self.read(base, replaced_files).selectExpr("false"))
        num_added, num_removed = changed_df.selectExpr(
            "count_if(is_new)", "count_if(NOT is_new)"
        ).first()
        parts = _exclude_files(base.parts, replaced_files)
        if num_added:
            num_files = filesystem.count_files(
                self.spark, self.path(folder), "*.parquet"
            )
            parts.append(
                Part(folder, base.schema.names, num_added, num_files, replaced=[])
            )
        return replace(
            base, parts=parts, num_rows=base.num_rows + num_added - num_removed
        )

    def _select_parts_sql(self, schema: StructType, parts: list[Part]) -> str:
        folders = ",".join(part.folder for part in parts)
        pattern = f"{{{folders}}}" if len(parts) > 1 else folders
        path = f"{filesystem.escape_glob(self.root)}/{pattern}"
        columns = _columns_sql(schema, parts[0].columns)
        return f"SELECT {columns} FROM parquet.{quote_name(path)} WHERE {_live_file_filter_sql(parts)}"


def files_to_rewrite(snapshot: Version, paths: Iterable[str]) -> FileSet:
    """Group ``paths`` by folder. A folder maps to None if all its live files are included."""
    names_by_folder = defaultdict(list)
    for path in paths:
        *_, folder, name = path.split("/")
        names_by_folder[folder].append(name)
    return {
        part.folder: names if len(names) < part.live_files else None
        for part in snapshot.parts
        if (names := names_by_folder.get(part.folder))
    }


def files_only_in(snapshot: Version, other: Version) -> FileSet:
    """Return the files that are in ``snapshot`` but not in ``other``."""
    other_parts = {part.folder: part for part in other.parts}
    files: FileSet = {}
    for part in snapshot.parts:
        if part.folder not in other_parts:
            files[part.folder] = None
        elif names := set(other_parts[part.folder].replaced) - set(part.replaced):
            files[part.folder] = sorted(names)
    return files


def _exclude_files(parts: list[Part], files: FileSet) -> list[Part]:
    return [
        replace(part, replaced=part.replaced + names)
        for part in parts
        if (names := files.get(part.folder, [])) is not None
    ]


def _live_file_filter_sql(parts: list[Part]) -> str:
    replaced = ", ".join(
        quote_sql_string(name) for part in parts for name in part.replaced
    )
    return f"_metadata.file_name NOT IN ({replaced})" if replaced else "true"


def _columns_sql(schema: StructType, stored_columns: list[str]) -> str:
    """Build the select list for ``schema``, with typed nulls for columns missing from the files."""
    return ", ".join(
        (
            quote_name(field.name)
            if field.name in stored_columns
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_name(field.name)}"
        )
        for field in schema
    )
