"""Change data capture (CDC) processing and updates for the versioned staff table.

The feed has at-least-once delivery and no ordering guarantee. Each change carries the row's full
after-image, so inserts and updates are both upserts and only an employee's latest change matters.
"""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.errors import AmbiguousMergeError
from tarnhouse.operators.changes import find_merge_conflicts
from tarnhouse.operators.ranking import first_per_group
from tarnhouse.sources.datasets import load
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.tables import Merge, Version, VersionedTable
from tarnhouse.workspace import new_folder_path

STAFF_COLUMNS = ("employee_id", "name", "department", "age", "region_id")

CHANGE_FEED_MERGE = Merge(
    on=["employee_id"], delete_when="source.op = 'D'", insert_when="op != 'D'"
)


def change_validation_error() -> Column:
    """Return an expression for a change's validation error, which is null for valid changes."""
    return (
        F.when(F.col("employee_id").isNull(), "no_key")
        .when(F.col("op").isin("I", "U", "D"), None)
        .otherwise("bad_op")
    )


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the valid changes, including duplicates."""
    return feed.filter(change_validation_error().isNull())


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, with the validation error in ``problem``."""
    return (
        feed.withColumn("problem", change_validation_error())
        .filter("problem IS NOT NULL")
        .distinct()
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return each employee's latest valid change by ``changed_at``, then ``change_id``."""
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    return first_per_group(get_valid_changes(feed), ["employee_id"], newest_first)


def merge_feed(staff: VersionedTable, feed: DataFrame, quarantine_path: str) -> Version:
    """Merge ``feed`` as one version, overwriting ``quarantine_path`` with its invalid changes."""
    overwrite_folder(get_invalid_changes(feed), quarantine_path)
    return staff.merge(
        get_latest_changes(feed).select("op", *STAFF_COLUMNS), CHANGE_FEED_MERGE
    )


def merge_without_dedup(staff: VersionedTable, feed: DataFrame) -> DataFrame:
    """Try to merge ``feed`` without deduplicating it, and return the employees with conflicts.

    The result is non-empty if and only if the merge was rejected, leaving the table unchanged.
    """
    snapshot = staff.read()
    changes = get_valid_changes(feed)
    with suppress(AmbiguousMergeError):
        staff.merge(changes.select("op", *STAFF_COLUMNS), CHANGE_FEED_MERGE)
    distinct_changes = F.count_distinct("change_id").alias("distinct_changes")
    return find_merge_conflicts(snapshot, changes, CHANGE_FEED_MERGE, distinct_changes)


def purge_departed_employees(archive: VersionedTable) -> Version:
    """Remove all archived feed rows for employees whose latest change is a delete."""
    departed_employees = get_latest_changes(archive.read()).filter("op = 'D'")
    return archive.delete_keys(departed_employees.select("employee_id"))


def transfer_juniors(staff: VersionedTable, region_id: str) -> Version:
    """Move staff aged 18-29 to a region, increment age and append the old region to department."""
    should_transfer = F.col("age").between(18, 29) & (F.col("region_id") != region_id)
    assignments = {
        "region_id": F.lit(region_id),
        "department": "department || '/' || region_id",
        "age": "age + 1",
    }
    return staff.update(should_transfer, assignments)


def load_versioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable:
    """Load the named dataset as version 1 of a new versioned table."""
    return VersionedTable.from_rows(
        load(spark, data_dir, name), new_folder_path(spark, name)
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff table after merging the full change feed."""
    return _build_merged_staff_table(spark, data_dir).read()


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted, deleted or updated by merging the change feed."""
    return _build_merged_staff_table(spark, data_dir).diff(1, 2, ["employee_id"])


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees matched by more than one valid row in the raw change feed."""
    staff = load_versioned_table(spark, data_dir, "employees")
    return merge_without_dedup(staff, load(spark, data_dir, "employee_changes"))


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived change feed after purging departed employees."""
    archive = load_versioned_table(spark, data_dir, "employee_changes")
    purge_departed_employees(archive)
    return archive.read().select("change_id", "employee_id", "op", "name")


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff table after transferring employees aged 18-29 to region 1."""
    staff = load_versioned_table(spark, data_dir, "employees")
    transfer_juniors(staff, "1")
    return staff.read()


def _build_merged_staff_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    staff = load_versioned_table(spark, data_dir, "employees")
    merge_feed(
        staff,
        load(spark, data_dir, "employee_changes"),
        new_folder_path(spark, "quarantine"),
    )
    return staff
