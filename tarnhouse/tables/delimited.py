"""A typed table over a folder of delimited text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnhouse.functions.expressions import quote_name
from tarnhouse.operators import conform
from tarnhouse.sources import filesystem
from tarnhouse.sources.delimited import DelimitedFormat
from tarnhouse.sources.text import write_lines
from tarnhouse.tables.parquet import ParquetTable


@dataclass(frozen=True)
class DelimitedTable:
    """A table over the files in ``location``, read with the schema and delimiter of ``layout``."""

    spark: SparkSession
    location: str
    layout: DelimitedFormat

    @property
    def quarantine_schema(self) -> StructType:
        """The schema for quarantined rows: this table's columns plus ``reason``."""
        return StructType([*self.layout.schema, StructField("reason", StringType())])

    def read(self) -> DataFrame:
        """Read one row per line. Extra fields are ignored; missing or malformed ones are null."""
        return self.spark.sql(self.select_sql())

    def select_sql(self) -> str:
        """Build the query for ``read``. It scans the folder, so it picks up files added later."""
        source = f"text.{quote_name(filesystem.escape_glob(self.location))}"
        return (
            f"SELECT {', '.join(self.layout.columns_sql('_fields'))} "
            f"FROM (SELECT {self.layout.split_sql('value')} AS _fields FROM {source})"
        )

    def lines(self) -> DataFrame:
        """Return the raw lines in a ``value`` column."""
        return self.spark.read.text(filesystem.escape_glob(self.location))

    def insert(self, df: DataFrame, quarantine: ParquetTable | None = None) -> None:
        """Append ``df``, matching its columns by position.

        The format has no escaping, so it cannot store a line break, the delimiter or the null
        marker as data. Such rows are written to ``quarantine`` with the rejection reason. Without
        a quarantine table, they fail the insert and no rows are added.
        """
        typed_df = conform.conform_by_position(df, self.layout.schema)
        reason = self.layout.rejection()
        if quarantine is None:
            error_expr = F.raise_error(
                F.concat(F.lit("a value cannot be stored as text: "), reason)
            )
            lines_df = typed_df.select(
                F.when(reason.isNull(), self.layout.line()).otherwise(error_expr)
            )
        else:
            quarantine.insert(typed_df.filter(reason.isNotNull()).select("*", reason))
            lines_df = typed_df.filter(reason.isNull()).select(self.layout.line())
        write_lines(lines_df.toDF("line"), "line", self.location)
