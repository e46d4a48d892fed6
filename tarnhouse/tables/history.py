"""The commit log of a versioned table: one small JSON record per version, next to the data."""

import json
from bisect import bisect_left, bisect_right
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.errors import ConcurrentModificationError, UnknownVersionError
from tarnhouse.sources import filesystem

HISTORY_SCHEMA = (
    "version bigint, committed_at timestamp_ntz, operation string, "
    "parameters map<string, string>, num_rows bigint, num_files bigint"
)


class Delivery(NamedTuple):
    """Identifies one batch of a feed. Tables track the last one applied for idempotent writes."""

    feed: str
    number: int


@dataclass(frozen=True)
class Part:
    """A Parquet folder from one commit. ``replaced`` lists files superseded by later commits."""

    folder: str
    columns: list[str]
    rows: int
    files: int
    replaced: list[str]

    @property
    def live_files(self) -> int:
        return self.files - len(self.replaced)


@dataclass(frozen=True)
class Version:
    """A table snapshot and the operation that produced it. ``committed_at`` is in UTC."""

    version: int
    committed_at: datetime
    operation: str
    parameters: dict[str, str]
    num_rows: int
    schema: StructType
    parts: list[Part]
    deliveries: dict[str, int]

    @property
    def num_files(self) -> int:
        return sum(part.live_files for part in self.parts)

    def has_taken(self, delivery: Delivery | None) -> bool:
        """Return whether ``delivery`` has already been applied to this snapshot."""
        return (
            delivery is not None
            and self.deliveries.get(delivery.feed, -1) >= delivery.number
        )

    def taking(self, delivery: Delivery | None) -> "Version":
        """Return a copy of this snapshot with ``delivery`` marked as applied."""
        applied = {} if delivery is None else {delivery.feed: delivery.number}
        return replace(self, deliveries=self.deliveries | applied)

    def summary(self) -> str:
        """Return a one-line summary of the operation and the resulting row and file counts."""
        return (
            f"version {self.version}: {self.operation} {self.parameters}; "
            f"now {self.num_rows} rows in {self.num_files} files"
        )

    def to_json(self) -> str:
        serialized_fields = {
            "committed_at": self.committed_at.isoformat(timespec="microseconds"),
            "schema": self.schema.jsonValue(),
            "parts": [asdict(part) for part in self.parts],
            "num_files": self.num_files,
        }
        return json.dumps(vars(self) | serialized_fields)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        record = json.loads(text)
        del record["num_files"]
        parsed_fields = {
            "committed_at": datetime.fromisoformat(record["committed_at"]),
            "schema": StructType.fromJson(record["schema"]),
            "parts": [Part(**part) for part in record["parts"]],
        }
        return cls(**record | parsed_fields)


@dataclass(frozen=True)
class History:
    """The commit log in ``folder``. Versions are numbered consecutively from 0."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        # Streams commit thousands of versions a day, so use exponential search instead of listing.
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=lambda n: not self.has(n))

    def has(self, version_number: int) -> bool:
        """Return whether the given version has been committed."""
        return filesystem.exists(self.spark, self._path(version_number))

    def get(self, version_number: int) -> Version:
        """Read the commit record of the given version."""
        if not self.has(version_number):
            raise UnknownVersionError(
                f"there is no version {version_number} in {self.folder}"
            )
        return Version.from_json(
            filesystem.read_small_file(self.spark, self._path(version_number))
        )

    def at(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before ``timestamp`` (UTC if naive)."""
        if timestamp.tzinfo:
            timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
        num_commits = bisect_right(
            range(len(self)), timestamp, key=lambda n: self.get(n).committed_at
        )
        if not num_commits:
            raise UnknownVersionError(
                f"{timestamp} is before the first commit in {self.folder}"
            )
        return self.get(num_commits - 1)

    def add(self, version: Version) -> None:
        """Commit ``version``. Its files are not visible to readers until its record exists."""
        try:
            filesystem.create_small_file(
                self.spark, self._path(version.version), version.to_json()
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"version {version.version} in {self.folder} was committed by another writer"
            ) from error

    def to_frame(self) -> DataFrame:
        """Return all commit records, newest first."""
        return self._read(HISTORY_SCHEMA).orderBy(F.desc("version"))

    def last_uses(self) -> DataFrame:
        """Return each data ``folder`` with the latest ``version`` that references it."""
        commits_df = self._read("version bigint, parts array<struct<folder string>>")
        references_df = commits_df.select("version", F.inline("parts"))
        return references_df.groupBy("folder").agg(F.max("version").alias("version"))

    def _read(self, schema: str) -> DataFrame:
        folder = filesystem.escape_glob(self.folder)
        return self.spark.read.schema(schema).json(folder, pathGlobFilter="*.json")

    def _path(self, version_number: int) -> str:
        return f"{self.folder}/{version_number:010d}.json"
