"""Streaming staff CDC jobs: merge changes into the replica and promote them from raw to com."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.staff.feed import get_invalid_changes, get_valid_changes
from tarnhouse.jobs.staff.replica import StaffReplica
from tarnhouse.operators.ranking import first_per_group
from tarnhouse.sources.datasets import SCHEMAS, load
from tarnhouse.streaming.feeds import StreamJob, replay
from tarnhouse.streaming.ledger import Arrivals, FolderLedger, TableLedger
from tarnhouse.tables import Delivery, Lakehouse
from tarnhouse.workspace import new_folder_path

ACCEPTED_SCHEMA = f"{SCHEMAS['employee_changes']}, region_name string"
QUARANTINE_SCHEMA = f"{SCHEMAS['employee_changes']}, problem string"

_CHANGE_ID_KEY = ["change_id"]


class ChangeMerge(StreamJob):
    """Merges batches into ``replica`` and writes invalid changes to the ``quarantine`` folder."""

    dataset = "employee_changes"

    def __init__(self, replica: StaffReplica, quarantine: str):
        self.staff = replica
        spark = replica.table.spark
        self.quarantine = FolderLedger(
            spark, quarantine, QUARANTINE_SCHEMA, _CHANGE_ID_KEY
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.quarantine.admit(
            get_invalid_changes(batch_df), Arrivals.of(batch_df), delivery
        )
        self.staff.apply(batch_df, delivery)

    def read(self) -> DataFrame:
        return self.staff.read()

    def compact(self) -> None:
        self.staff.compact()


class ChangePromotion(StreamJob):
    """Appends each change exactly once to ``com.staff_changes``, or quarantines it if invalid.

    Valid changes are enriched with the region name from ``com.region_names``.
    """

    dataset = "employee_changes"

    def __init__(self, lake: Lakehouse, regions: DataFrame):
        lake.create_database("com", if_missing=True)
        latest_df = first_per_group(
            regions, ["region_id"], [F.desc("load_no"), F.desc("region_name")]
        )
        self.region_names = lake.save("com.region_names", latest_df.drop("load_no"))
        self.accepted = TableLedger(
            lake, "com.staff_changes", ACCEPTED_SCHEMA, _CHANGE_ID_KEY
        )
        self.quarantine = TableLedger(
            lake, "com.staff_changes_quarantine", QUARANTINE_SCHEMA, _CHANGE_ID_KEY
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        arrivals = Arrivals.of(batch_df)
        self.accepted.admit(
            get_valid_changes(batch_df), arrivals, delivery, self._with_region_name
        )
        self.quarantine.admit(get_invalid_changes(batch_df), arrivals, delivery)

    def _with_region_name(self, changes_df: DataFrame) -> DataFrame:
        """Add ``region_name`` to each change.

        Nothing downstream requires partitioning by region, so Spark can split skewed partitions.
        """
        return changes_df.join(self.region_names, "region_id", "left")

    def read(self) -> DataFrame:
        return self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire change feed and return the resulting staff records."""
    replica = StaffReplica.open(
        load(spark, data_dir, "employees"), new_folder_path(spark, "staff")
    )
    job = ChangeMerge(replica, new_folder_path(spark, "quarantine"))
    replay(spark, data_dir, job)
    return job.read()


def stream_raw_to_com(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire feed and return each change with its region name or validation error."""
    job = ChangePromotion(
        Lakehouse.isolated(spark), load(spark, data_dir, "region_rows")
    )
    replay(spark, data_dir, job)
    columns = ("change_id", "employee_id", "op", "region_id", "region_name", "problem")
    return job.read().select(*columns)
