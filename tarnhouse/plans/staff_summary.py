"""Pipeline that ingests employees and regions and ranks each region's departments by headcount."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.steps import Step, run_steps
from tarnhouse.sources.datasets import load
from tarnhouse.tables import Lakehouse

STAFF_SUMMARY_STEPS = (
    Step("raw.employees", "SELECT * FROM ${employees}"),
    Step("raw.region_rows", "SELECT * FROM ${region_rows}"),
    Step(
        "com.regions",
        """
        SELECT region_id, max(struct(load_no, region_name)).region_name AS region_name
        FROM ${raw}.region_rows
        WHERE region_id IS NOT NULL
        GROUP BY region_id
        """,
    ),
    Step(
        "com.staff",
        """
        SELECT e.*, r.region_name
        FROM ${raw}.employees e
        LEFT JOIN ${com}.regions r ON e.region_id = r.region_id
        """,
    ),
    Step(
        "cur.region_departments",
        """
        SELECT region_id, department, region_name,
               count(*) AS employees,
               avg(age) AS avg_age,
               rank() OVER (PARTITION BY region_id ORDER BY count(*) DESC) AS size_rank
        FROM ${com}.staff
        GROUP BY region_id, department, region_name
        """,
    ),
)


def refresh_staff_summary(
    lake: Lakehouse, employees: DataFrame, regions: DataFrame
) -> DataFrame:
    """Rebuild ``cur.region_departments`` and its upstream tables, and return the summary."""
    inputs = {"employees": employees, "region_rows": regions}
    return run_steps(lake, STAFF_SUMMARY_STEPS, inputs=inputs)


def layered_sql_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount, average age and size rank within its region."""
    employees = load(spark, data_dir, "employees")
    regions = load(spark, data_dir, "region_rows")
    return refresh_staff_summary(Lakehouse.isolated(spark), employees, regions)
