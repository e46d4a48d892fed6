"""Manage databases and Parquet, delimited and versioned tables in the Spark session catalog.

A Parquet table is a regular catalog table. A delimited or versioned table is registered as a view,
so that any SQL query can read it by name, with its format and location in the view's properties.
Its folder belongs to a managed backing table, ``<name>__files``: dropping that table makes Spark
delete the data. External tables have no backing table.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.errors import CatalogError
from tarnhouse.functions.expressions import quote_name, quote_sql_string
from tarnhouse.sources import filesystem
from tarnhouse.sources.delimited import DelimitedFormat
from tarnhouse.sources.literals import as_schema
from tarnhouse.tables.delimited import DelimitedTable
from tarnhouse.tables.parquet import ParquetTable
from tarnhouse.tables.versioned import VersionedTable
from tarnhouse.workspace import new_folder_path, generate_unique_name

# Raw ingested data, combined and cleaned data, and curated results.
LAYERS = ("raw", "com", "cur")

Table = ParquetTable | DelimitedTable | VersionedTable

_PROPERTY_PREFIX = "tarnhouse."
_FILES_SUFFIX = "__files"
_PREVIOUS_SUFFIX = "__previous"

_CATALOG_ERROR_CONDITIONS = {
    "SCHEMA_ALREADY_EXISTS",
    "SCHEMA_NOT_EMPTY",
    "SCHEMA_NOT_FOUND",
    "TABLE_OR_VIEW_ALREADY_EXISTS",
    "TABLE_OR_VIEW_NOT_FOUND",
    "LOCATION_ALREADY_EXISTS",
}


@dataclass(frozen=True)
class Lakehouse:
    """Catalog interface for tables named ``database.table``.

    New databases are created under ``root``, or in the session's warehouse directory. ``prefix`` is
    prepended to every database name, so that several lakehouses can share one catalog.
    """

    spark: SparkSession
    root: str | None = None
    prefix: str = ""

    @classmethod
    def isolated(cls, spark: SparkSession) -> "Lakehouse":
        """Create a lakehouse for a single run, with a unique root folder and database prefix."""
        return cls(
            spark, new_folder_path(spark, "lakehouse"), f"run_{generate_unique_name()}_"
        )

    def catalog_name(self, name: str) -> str:
        """Return the prefixed, quoted SQL identifier for a database or table."""
        return ".".join(map(quote_name, (self.prefix + name).split(".")))

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL with ``:name`` parameters.

        Layer placeholders such as ``${raw}`` expand to database names, ``${prefix}`` to the prefix.
        """
        query = query.replace("${prefix}", self.prefix)
        for layer in LAYERS:
            query = query.replace(f"${{{layer}}}", self.catalog_name(layer))
        return self.spark.sql(query, dict(parameters or {}))

    def create_database(self, name: str, if_missing: bool = False) -> None:
        """Create a database. Raise ``CatalogError`` if it exists, unless ``if_missing`` is set."""
        root = self.root or self.spark.conf.get("spark.sql.warehouse.dir")
        folder = filesystem.qualify_path(self.spark, f"{root}/{self.prefix}{name}.db")
        if filesystem.count_files(self.spark, folder, "*"):
            # An in-memory catalog can leave orphaned files behind. Do not reuse or delete them.
            folder += f"-{generate_unique_name()}"
        exists_clause = "IF NOT EXISTS" if if_missing else ""
        self._run(
            f"CREATE DATABASE {exists_clause} {self.catalog_name(name)} LOCATION {quote_sql_string(folder)}"
        )

    def create_layers(self) -> None:
        """Create the ``raw``, ``com`` and ``cur`` databases if they do not exist."""
        for layer in LAYERS:
            self.create_database(layer, if_missing=True)

    def databases(self) -> list[str]:
        """Return the sorted names of this lakehouse's databases."""
        databases_df = self._run(
            f"SHOW DATABASES LIKE {quote_sql_string(self.prefix + '*')}"
        )
        return sorted(name[len(self.prefix) :] for (name,) in databases_df.collect())

    def drop_database(self, name: str) -> None:
        """Drop an empty database. Raise ``CatalogError`` if it is missing or still has tables."""
        self._run(f"DROP DATABASE {self.catalog_name(name)} RESTRICT")

    def tables(self, database: str) -> list[str]:
        """Return the sorted names of a database's tables."""
        tables_df = self._run(f"SHOW TABLES IN {self.catalog_name(database)}").filter(
            "NOT isTemporary"
        )
        names = (row.tableName for row in tables_df.collect())
        return sorted(name for name in names if not name.endswith(_FILES_SUFFIX))

    def has_table(self, name: str) -> bool:
        """Return whether a table with this name exists, in any format."""
        return self.spark.catalog.tableExists(self.catalog_name(name))

    def create_parquet_table(
        self,
        name: str,
        schema: StructType | str,
        comment: str | None = None,
        location: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Create an empty managed table, or an external table over the files in ``location``."""
        location = location and filesystem.qualify_path(self.spark, location)
        partition_cols = ", ".join(map(quote_name, partition_by))
        self._run(
            f"CREATE TABLE {self.catalog_name(name)} ({as_schema(schema).toNullable().toDDL()}) "
            f"USING parquet {partition_cols and f'PARTITIONED BY ({partition_cols})'} "
            f"{_optional_clause('COMMENT', comment)} {_optional_clause('LOCATION', location)}"
        )
        return ParquetTable(self.spark, self.catalog_name(name))

    def create_delimited_table(
        self,
        name: str,
        schema: StructType | str,
        comment: str | None = None,
        location: str | None = None,
        delimiter: str = ",",
    ) -> DelimitedTable:
        """Create an empty managed text table, or an external one over the files in ``location``."""
        file_format = DelimitedFormat(as_schema(schema), delimiter)
        self._refuse_taken(name)
        location = filesystem.qualify_path(
            self.spark, location or self._managed_folder(name)
        )
        table = DelimitedTable(self.spark, location, file_format)
        properties = {
            "format": "delimited",
            "location": location,
            "delimiter": delimiter,
        }
        self._publish(name, table.select_sql(), comment, properties)
        return table

    def create_versioned_table(
        self,
        name: str,
        schema: StructType | str,
        comment: str | None = None,
        if_missing: bool = False,
    ) -> VersionedTable:
        """Create an empty managed versioned table. With ``if_missing``, open it if it exists."""
        if if_missing and self.has_table(name):
            return self.versioned_table(name)
        schema = as_schema(schema)
        self._refuse_taken(name)
        table = VersionedTable.create(self.spark, self._managed_folder(name), schema)
        self._publish_version(name, comment, table)
        return self._open_versioned(name, comment, table.location)

    def table(self, name: str) -> Table:
        """Open a table of any format."""
        metadata = self._details(name)
        if metadata["format"] == "delimited":
            file_format = DelimitedFormat(self.read(name).schema, metadata["delimiter"])
            return DelimitedTable(self.spark, metadata["location"], file_format)
        if metadata["format"] == "versioned":
            table = self._open_versioned(
                name, metadata["comment"], metadata["location"]
            )
            # A writer that failed right after committing leaves the view one version behind.
            if metadata["version"] != str(table.latest().version):
                self._publish_version(name, metadata["comment"], table)
            return table
        return ParquetTable(self.spark, self.catalog_name(name))

    def versioned_table(self, name: str) -> VersionedTable:
        """Open a versioned table. Raise ``CatalogError`` if the table has another format."""
        table = self.table(name)
        if not isinstance(table, VersionedTable):
            raise CatalogError(f"{name} is not a versioned table")
        return table

    def read(self, name: str) -> DataFrame:
        """Read a table of any format as a DataFrame."""
        with _translate_catalog_errors():
            return self.spark.table(self.catalog_name(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with ``df`` and return the saved data.

        ``df`` may be derived from the same table. It is written to a staging table first, so the
        old data stays intact until the write completes. The table keeps its partitioning and its
        comment, and a versioned table gets a new version.
        """
        self.recover(name)
        existing = self.table(name) if self.has_table(name) else None
        if isinstance(existing, DelimitedTable):
            raise CatalogError(
                f"{name} is a delimited table; drop it before saving under its name"
            )
        if isinstance(existing, VersionedTable):
            existing.overwrite(df)
            return self.read(name)
        staging_name = f"{name}__{generate_unique_name()}"
        metadata = self._details(name) if existing else {}
        with _translate_catalog_errors():
            df.write.saveAsTable(
                self.catalog_name(staging_name),
                format="parquet",
                partitionBy=metadata.get("partition_by"),
            )
        if comment := metadata.get("comment"):
            self._run(
                f"COMMENT ON TABLE {self.catalog_name(staging_name)} IS {quote_sql_string(comment)}"
            )
        if existing:
            self._rename(name, name + _PREVIOUS_SUFFIX)
        self._rename(staging_name, name)
        if existing:
            self.drop_table(name + _PREVIOUS_SUFFIX)
        return self.read(name)

    def recover(self, name: str) -> None:
        """Complete or roll back a ``save`` that was interrupted during the table swap."""
        if not self.has_table(name + _PREVIOUS_SUFFIX):
            return
        if self.has_table(name):
            self._locate_partitions(name)
            self.drop_table(name + _PREVIOUS_SUFFIX)
        else:
            self._rename(name + _PREVIOUS_SUFFIX, name)

    def drop_table(self, name: str) -> None:
        """Drop a table if it exists. For a managed table of any format, also delete its data."""
        if self.has_table(name):
            object_type = "VIEW" if self._details(name)["is_view"] else "TABLE"
            self._run(f"DROP {object_type} {self.catalog_name(name)}")
        if self.has_table(name + _FILES_SUFFIX):
            self._run(f"DROP TABLE {self.catalog_name(name + _FILES_SUFFIX)}")

    def describe(self, name: str) -> DataFrame:
        """Return one row per column, with the table's format, comment, row count and location."""
        metadata = self._details(name)
        df = self.read(name)
        columns = (
            F.struct(
                F.lit(position).alias("position"),
                F.lit(field.name).alias("col_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
            )
            for position, field in enumerate(df.schema, start=1)
        )
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(name.rpartition(".")[2]).alias("table_name"),
            F.inline(F.array(*columns)),
            F.lit(metadata["format"]).alias("format"),
            F.lit(metadata["comment"]).cast("string").alias("comment"),
            "row_count",
            F.lit(metadata["location"]).cast("string").alias("location"),
        )

    def _run(self, statement: str) -> DataFrame:
        with _translate_catalog_errors():
            return self.spark.sql(statement)

    def _refuse_taken(self, name: str) -> None:
        if self.has_table(name):
            raise CatalogError(f"there already is a table {name}")

    def _rename(self, old_name: str, new_name: str) -> None:
        self._run(
            f"ALTER TABLE {self.catalog_name(old_name)} RENAME TO {self.catalog_name(new_name)}"
        )
        self._locate_partitions(new_name)

    def _locate_partitions(self, name: str) -> None:
        """Sync partition paths, which the in-memory catalog leaves stale after a table rename."""
        if self._details(name)["partition_by"]:
            self._run(f"REPAIR TABLE {self.catalog_name(name)} SYNC PARTITIONS")

    def _details(self, name: str) -> dict:
        (metadata_json,) = self._run(
            f"DESCRIBE TABLE EXTENDED {self.catalog_name(name)} AS JSON"
        ).first()
        metadata = json.loads(metadata_json)
        tarnhouse_properties = {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in metadata.get("table_properties", {}).items()
            if key.startswith(_PROPERTY_PREFIX)
        }
        return {
            "is_view": metadata["type"] == "VIEW",
            "format": metadata.get("provider", "view").lower(),
            "location": metadata.get("location"),
            "comment": metadata.get("comment"),
            "partition_by": metadata.get("partition_columns"),
            **tarnhouse_properties,
        }

    def _managed_folder(self, name: str) -> str:
        self._run(
            f"CREATE TABLE {self.catalog_name(name + _FILES_SUFFIX)} (value string) USING text"
        )
        return self._details(name + _FILES_SUFFIX)["location"]

    def _open_versioned(
        self, name: str, comment: str | None, location: str
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, location, partial(self._publish_version, name, comment)
        )

    def _publish_version(
        self, name: str, comment: str | None, table: VersionedTable
    ) -> None:
        version = str(table.latest().version)
        properties = {
            "format": "versioned",
            "location": table.location,
            "version": version,
        }
        self._publish(name, table.select_sql(), comment, properties)

    def _publish(
        self, name: str, query: str, comment: str | None, properties: dict
    ) -> None:
        properties_sql = ", ".join(
            f"{quote_sql_string(_PROPERTY_PREFIX + key)} = {quote_sql_string(value)}"
            for key, value in properties.items()
        )
        self._run(
            f"CREATE OR REPLACE VIEW {self.catalog_name(name)} {_optional_clause('COMMENT', comment)} "
            f"TBLPROPERTIES ({properties_sql}) AS {query}"
        )


def _optional_clause(keyword: str, value: str | None) -> str:
    return f"{keyword} {quote_sql_string(value)}" if value else ""


@contextmanager
def _translate_catalog_errors() -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in _CATALOG_ERROR_CONDITIONS:
            raise CatalogError(error.getMessage()) from error
        raise
