"""Append-only tables that store each row of an at-least-once feed exactly once.

Late rows must never be dropped, which rules out a watermark. Without one, Spark's streaming
deduplication would keep every key ever seen in its state store. A ledger deduplicates against the
stored rows instead. Duplicates share the same ``arrived_at`` (the time of first collection), so
rows are partitioned by arrival day and each batch is compared only with the time ranges it covers.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.times import to_epoch_ms
from tarnhouse.sources import filesystem
from tarnhouse.sources.literals import as_schema
from tarnhouse.tables import Delivery, Lakehouse

ARRIVAL_DAY_COLUMN = "arrival_day"

# ``arrived_at`` in epoch milliseconds, because Spark cannot skip row groups on timestamp_ntz.
ARRIVAL_MS_COLUMN = "arrival_ms"


@dataclass(frozen=True)
class Arrivals:
    """The minimum and maximum arrival time for each arrival day in a batch."""

    spans: dict[date, tuple[int, int]]

    @classmethod
    def of(cls, batch_df: DataFrame) -> "Arrivals":
        ranges_df = (
            _with_arrival_columns(batch_df)
            .groupBy(ARRIVAL_DAY_COLUMN)
            .agg(F.min(ARRIVAL_MS_COLUMN), F.max(ARRIVAL_MS_COLUMN))
        )
        return cls(
            {day: (min_ms, max_ms) for day, min_ms, max_ms in ranges_df.collect()}
        )

    def condition(self) -> str:
        """Return a SQL predicate that prunes scans to the stored rows the batch may duplicate.

        Rows stored without ``arrival_ms`` are matched on arrival day alone.
        """
        predicates = (
            f"{ARRIVAL_DAY_COLUMN} = DATE '{day}' "
            f"AND ({ARRIVAL_MS_COLUMN} IS NULL OR {ARRIVAL_MS_COLUMN} >= {min_ms} AND {ARRIVAL_MS_COLUMN} <= {max_ms})"
            for day, (min_ms, max_ms) in self.spans.items()
        )
        return " OR ".join(predicates) or "false"


class Ledger(ABC):
    """An append-only table deduplicated on ``keys``. ``schema`` must include ``arrived_at``."""

    def __init__(self, schema: StructType | str, keys: Sequence[str]):
        self.columns = as_schema(schema).names
        metadata_schema = as_schema(
            f"delivery string, {ARRIVAL_MS_COLUMN} bigint, {ARRIVAL_DAY_COLUMN} date"
        )
        self.schema = StructType([*as_schema(schema), *metadata_schema])
        self.keys = list(keys)

    def admit(
        self,
        df: DataFrame,
        arrivals: Arrivals,
        delivery: Delivery,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append the rows of ``df`` that are not already stored, and return them.

        ``enrich`` runs after deduplication and adds the columns missing from ``df``. Retrying a
        delivery returns the same rows, regardless of where the previous attempt stopped.
        """
        delivery_id = f"{delivery.feed}/{delivery.number}"
        input_df = df.select(*(name for name in self.columns if name in df.columns))
        new_df = enrich(
            input_df.distinct().join(self._near(arrivals), self.keys, "anti")
        )
        output_df = _with_arrival_columns(
            new_df.select(*self.columns, F.lit(delivery_id).alias("delivery"))
        )
        self._append(output_df.hint("rebalance", ARRIVAL_DAY_COLUMN))
        return (
            self._near(arrivals)
            .filter(F.col("delivery") == delivery_id)
            .select(*self.columns)
        )

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._stored(None).select(*self.columns)

    def _near(self, arrivals: Arrivals) -> DataFrame:
        return self._stored(list(arrivals.spans)).filter(arrivals.condition())

    @abstractmethod
    def _stored(self, days: list[date] | None) -> DataFrame:
        """Read the stored rows. If ``days`` is given, other partitions may be pruned."""

    @abstractmethod
    def _append(self, df: DataFrame) -> None:
        """Append ``df`` to the underlying storage."""


class FolderLedger(Ledger):
    """A ledger backed by a Parquet folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(schema, keys)
        self.spark, self.folder = spark, folder
        filesystem.make_folder(spark, folder)

    def _stored(self, days: list[date] | None) -> DataFrame:
        candidate_paths = (
            [self.folder]
            if days is None
            else [f"{self.folder}/{ARRIVAL_DAY_COLUMN}={day}" for day in days]
        )
        paths = [
            filesystem.escape_glob(p)
            for p in candidate_paths
            if filesystem.exists(self.spark, p)
        ]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(ARRIVAL_DAY_COLUMN).parquet(self.folder)


class TableLedger(Ledger):
    """A ledger backed by a named Parquet table, which is created if it does not exist."""

    def __init__(
        self, lake: Lakehouse, name: str, schema: StructType | str, keys: Sequence[str]
    ):
        super().__init__(schema, keys)
        if not lake.has_table(name):
            lake.create_parquet_table(
                name, self.schema, partition_by=[ARRIVAL_DAY_COLUMN]
            )
        self.table = lake.table(name)

    def _stored(self, days: list[date] | None) -> DataFrame:
        return self.table.read()

    def _append(self, df: DataFrame) -> None:
        self.table.insert(df)


def _with_arrival_columns(df: DataFrame) -> DataFrame:
    arrived_at = F.col("arrived_at")
    return df.withColumns(
        {
            ARRIVAL_MS_COLUMN: to_epoch_ms(arrived_at),
            ARRIVAL_DAY_COLUMN: F.to_date(arrived_at),
        }
    )
