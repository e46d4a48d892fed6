"""A company scorecard built with analyst-style SQL over tables in every supported format."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.steps import Step, run_steps
from tarnhouse.sources.datasets import dataset_path, load
from tarnhouse.tables import Lakehouse

SCORECARD_PARAMETERS = {"senior_age": 50, "deep_discount": 0.05}

SCORECARD_STEPS = (
    Step(
        "com.department_staff",
        """
        WITH per_region AS (
            SELECT department, region_id, count(*) AS staff, count_if(age >= :senior_age) AS seniors
            FROM ${raw}.employees
            GROUP BY department, region_id
        )
        SELECT department, sum(staff) AS employees, sum(seniors) AS seniors,
               sum(IF(r.region_id IS NULL, staff, 0)) AS without_region
        FROM per_region e
        LEFT JOIN (SELECT DISTINCT region_id FROM ${raw}.regions) r ON e.region_id = r.region_id
        GROUP BY department
        """,
    ),
    Step(
        "com.segment_orders",
        """
        WITH per_order AS (
            SELECT l_orderkey, count(*) AS items,
                   count_if(l_discount > :deep_discount) AS discounted
            FROM ${raw}.lineitem
            GROUP BY l_orderkey
        ), per_customer AS (
            SELECT o_custkey, count(*) AS orders, sum(items) AS items, sum(discounted) AS discounted
            FROM ${raw}.orders
            JOIN per_order ON o_orderkey = l_orderkey
            GROUP BY o_custkey
        )
        SELECT c_mktsegment AS segment,
               sum(orders) AS orders, sum(items) AS items, sum(discounted) AS discounted_items
        FROM per_customer
        JOIN ${raw}.customer ON o_custkey = c_custkey
        GROUP BY c_mktsegment
        """,
    ),
    Step(
        "cur.scorecard",
        """
        SELECT 'department' AS dimension, department AS member, measure, value
        FROM ${com}.department_staff
        UNPIVOT (value FOR measure IN (employees, seniors, without_region))
        UNION ALL
        SELECT 'segment', segment, measure, value
        FROM ${com}.segment_orders
        UNPIVOT (value FOR measure IN (orders, items, discounted_items))
        """,
    ),
)


def land_company_data(lake: Lakehouse, data_dir: str) -> None:
    """Populate ``raw`` with versioned employee, delimited region and external Parquet sales tables."""
    spark = lake.spark
    lake.create_layers()
    employees = load(spark, data_dir, "employees")
    lake.create_versioned_table("raw.employees", employees.schema).insert(employees)
    regions = load(spark, data_dir, "region_rows")
    regions_table = lake.create_delimited_table(
        "raw.regions", regions.schema, delimiter="\t"
    )
    quarantine = lake.create_parquet_table(
        "raw.regions_quarantine", regions_table.quarantine_schema
    )
    regions_table.insert(regions, quarantine)
    for name in ("orders", "customer", "lineitem"):
        schema = load(spark, data_dir, name).schema
        lake.create_parquet_table(
            f"raw.{name}", schema, location=dataset_path(data_dir, name)
        )


def user_sql_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff metrics by department and order metrics by market segment, one per row."""
    lake = Lakehouse.isolated(spark)
    land_company_data(lake, data_dir)
    return run_steps(lake, SCORECARD_STEPS, SCORECARD_PARAMETERS)
