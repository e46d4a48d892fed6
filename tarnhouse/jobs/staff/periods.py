"""Build an SCD Type 2 history of employee assignments from the staff table and its change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.staff.feed import get_valid_changes
from tarnhouse.operators.ranking import first_per_group
from tarnhouse.operators.windows import Running, split_into_even_blocks
from tarnhouse.sources.datasets import load
from tarnhouse.tables import Lakehouse


def build_validity_periods(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per contiguous period an employee spent in the same department and region.

    ``valid_from`` is null for periods that began before the feed, and ``valid_to`` is null for
    current ones. If an employee's changes share a timestamp, the highest ``change_id`` is kept.
    """
    assignment = F.struct("department", "region_id")
    changes = first_per_group(
        get_valid_changes(feed), ["employee_id", "changed_at"], [F.desc("change_id")]
    ).select(
        "employee_id",
        F.col("changed_at").alias("valid_from"),
        F.when(F.col("op") != "D", assignment).alias("post"),
    )
    initial_state = employees.select("employee_id", assignment.alias("post"))
    history, window = split_into_even_blocks(
        changes.unionByName(initial_state, allowMissingColumns=True),
        ["employee_id"],
        ["valid_from"],
    )

    transitions = window.previous(history, "post", "former_post").filter(
        "NOT post <=> former_post"
    )
    periods = window.following(transitions, "valid_from", "valid_to").filter(
        "post IS NOT NULL"
    )
    return window.accumulate(periods, {"period_no": Running.sum(F.lit(1))}).select(
        "employee_id",
        F.col("period_no").cast("int"),
        "post.*",
        "valid_from",
        "valid_to",
    )


def save_validity_periods(
    lake: Lakehouse, employees: DataFrame, feed: DataFrame
) -> DataFrame:
    """Rebuild ``com.employee_periods`` and return it."""
    lake.create_database("com", if_missing=True)
    return lake.save("com.employee_periods", build_validity_periods(employees, feed))


def employee_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's department and region history."""
    employees = load(spark, data_dir, "employees")
    feed = load(spark, data_dir, "employee_changes")
    return save_validity_periods(Lakehouse.isolated(spark), employees, feed)
