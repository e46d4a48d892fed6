"""A merge-on-read replica of the staff table and an incrementally maintained summary of it.

Change batches arrive out of order and affect keys across the whole table. Each batch therefore only
appends the latest change per employee, with tombstones for deletes, and reads select the latest row
per key. Late-arriving changes cannot overwrite newer ones or restore deleted employees, replaying a
batch is idempotent, and no batch rewrites existing data. ``compact`` removes superseded rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.functions.times import utc
from tarnhouse.jobs.staff.feed import STAFF_COLUMNS, get_latest_changes
from tarnhouse.operators.joins import filter_by_key_ranges
from tarnhouse.operators.ranking import first_per_group
from tarnhouse.sources.datasets import load
from tarnhouse.tables import Delivery, Lakehouse, Merge, VersionedTable
from tarnhouse.workspace import new_folder_path

SUMMARY_TABLE = "cur.department_ages"
SUMMARY_SCHEMA = (
    "department string, employees bigint, ages bigint, age_sum bigint, avg_age double"
)

SECOND_WEEK_START = "2024-03-08 00:00:00"

_STAFF_FEED = "staff"

_SUMMARY_MERGE = Merge(
    on=["department"],
    match_nulls=True,
    update={
        "employees": "target.employees + source.employees",
        "ages": "target.ages + source.ages",
        "age_sum": "target.age_sum + source.age_sum",
        "avg_age": "try_divide(target.age_sum + source.age_sum, target.ages + source.ages)",
    },
    delete_when="target.employees + source.employees = 0",
    insert_when="employees > 0",
)


@dataclass(frozen=True)
class StaffReplica:
    """A staff replica stored in ``table``, with the metadata needed for out-of-order batches."""

    table: VersionedTable

    @classmethod
    def open(cls, employees: DataFrame, location: str) -> "StaffReplica":
        """Open the replica at ``location``, initializing it from ``employees`` if it is new."""
        snapshot = employees.selectExpr(
            *STAFF_COLUMNS,
            "CAST(NULL AS bigint) AS last_change_id",
            "CAST(NULL AS timestamp_ntz) AS last_changed_at",
            "false AS has_left",
        )
        spark = employees.sparkSession
        table = VersionedTable.create(spark, location, snapshot.schema, if_missing=True)
        if table.latest().version == 0:
            table.insert(_sort_by_key(snapshot))
        return cls(table)

    def read(self) -> DataFrame:
        """Return current employees. ``last_change_id`` is null for rows that have never changed."""
        active_employees = _get_latest_records(self.table.read()).filter("NOT has_left")
        return active_employees.select(*STAFF_COLUMNS, "last_change_id")

    def apply(self, batch: DataFrame, delivery: Delivery | None = None) -> None:
        """Append a change batch as at most one version, without reading existing rows."""
        self.table.append(_to_replica_rows(batch), delivery=delivery)

    def compact(self) -> None:
        """Compact recent batches, then drop superseded rows if only one part remains."""
        if len(self.table.compact_recent(["employee_id"]).parts) == 1:
            self.table.overwrite(_sort_by_key(_get_latest_records(self.table.read())))

    def effect_of(self, version: int) -> DataFrame:
        """Return the delta of ``version`` as added (``weight`` 1) and retracted (-1) rows."""
        batch = self.table.written_in(version)
        candidates = filter_by_key_ranges(
            self.table.read(version - 1), batch, ["employee_id"]
        )
        existing = candidates.join(batch, "employee_id", "left_semi")
        combined = existing.selectExpr("*", "true AS is_old").union(
            batch.selectExpr("*", "false")
        )
        record = F.struct(
            "last_changed_at", "last_change_id", "has_left", *STAFF_COLUMNS
        )
        after_image = F.max(record).withField("weight", F.lit(1))
        before_image = F.max(F.when(F.col("is_old"), record)).withField(
            "weight", F.lit(-1)
        )
        return (
            combined.groupBy("employee_id")
            .agg(F.array(after_image, before_image).alias("rows"))
            .select(F.inline("rows"))
            .filter("NOT has_left")
            .select(*STAFF_COLUMNS, "weight")
        )


@dataclass(frozen=True)
class DepartmentAges:
    """The mean age per department of ``staff``, maintained incrementally in ``summary``."""

    staff: StaffReplica
    summary: VersionedTable

    @classmethod
    def open(cls, lake: Lakehouse, staff: StaffReplica) -> "DepartmentAges":
        """Open ``cur.department_ages``. Only a new one is made from the whole staff."""
        lake.create_database("cur", if_missing=True)
        summary = lake.create_versioned_table(
            SUMMARY_TABLE, SUMMARY_SCHEMA, if_missing=True
        )
        if summary.latest().version == 0:
            initial_df = _weighted_summary(staff.read().withColumn("weight", F.lit(1)))
            summary.append(
                initial_df, delivery=Delivery(_STAFF_FEED, staff.table.latest().version)
            )
        return cls(staff, summary)

    def read(self) -> DataFrame:
        """Return one row per department that has employees."""
        return self.summary.read().drop("age_sum")

    def apply(self, batch: DataFrame) -> None:
        """Apply ``batch`` to the replica, then merge all unprocessed batches into the summary.

        The summary checkpoints the last replica version it processed, so after a failure at any
        point it catches up on the next call, regardless of which batch is passed.
        """
        self.staff.apply(batch)
        last_processed_version = self.summary.latest().deliveries[_STAFF_FEED]
        for version in range(
            last_processed_version + 1, self.staff.table.latest().version + 1
        ):
            if self.staff.table.version(version).operation == "insert":
                delta_df = _weighted_summary(self.staff.effect_of(version))
                self.summary.merge(
                    delta_df, _SUMMARY_MERGE, Delivery(_STAFF_FEED, version)
                )


def incremental_department_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mean age per department in two batches: the feed's first week, then the rest."""
    staff = StaffReplica.open(
        load(spark, data_dir, "employees"), new_folder_path(spark, "staff")
    )
    department_ages = DepartmentAges.open(Lakehouse.isolated(spark), staff)
    feed = load(spark, data_dir, "employee_changes")
    in_first_week = F.col("arrived_at") < utc(SECOND_WEEK_START)
    department_ages.apply(feed.filter(in_first_week))
    department_ages.apply(feed.filter(~in_first_week))
    return department_ages.read()


def _get_latest_records(df: DataFrame) -> DataFrame:
    newest_first = [F.desc("last_changed_at"), F.desc("last_change_id")]
    return first_per_group(df, ["employee_id"], newest_first)


def _sort_by_key(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``employee_id`` so a point lookup reads one page of one file."""
    return df.repartitionByRange("employee_id").sortWithinPartitions("employee_id")


def _to_replica_rows(batch: DataFrame) -> DataFrame:
    return get_latest_changes(batch).selectExpr(
        *STAFF_COLUMNS,
        "change_id AS last_change_id",
        "changed_at AS last_changed_at",
        "op = 'D' AS has_left",
    )


def _weighted_summary(df: DataFrame) -> DataFrame:
    weight = F.col("weight")
    age = F.col("age").cast("bigint")
    return (
        df.groupBy("department")
        .agg(
            F.sum(weight).alias("employees"),
            sum_or_zero(F.when(age.isNotNull(), weight)).alias("ages"),
            sum_or_zero(age * weight).alias("age_sum"),
        )
        .withColumn("avg_age", F.try_divide("age_sum", "ages"))
    )
