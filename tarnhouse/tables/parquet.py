"""A plain Parquet table in the catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators import conform


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table registered in the catalog as ``catalog_name``."""

    spark: SparkSession
    catalog_name: str

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.catalog_name)

    def insert(self, df: DataFrame) -> None:
        """Append ``df``, resolving columns by position."""
        conform.conform_by_position(df, self.read().schema).write.insertInto(
            self.catalog_name
        )
        # Streaming writes use a separate session, which leaves this session's cached metadata stale.
        self.spark.catalog.refreshTable(self.catalog_name)
