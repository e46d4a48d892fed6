"""Pipeline that ingests orders and customers and ranks each nation's top customers by revenue."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.steps import Step, run_steps
from tarnhouse.sources.datasets import load
from tarnhouse.tables import Lakehouse

INPUTS = ("orders", "customer", "nation")

ORDER_RANKING_STEPS = (
    Step("raw.orders", "SELECT * FROM ${orders}"),
    Step("raw.customer", "SELECT * FROM ${customer}"),
    Step("raw.nation", "SELECT * FROM ${nation}"),
    Step(
        "com.orders",
        """
        SELECT o_orderkey, c_custkey, n_nationkey, n_name,
               -- NaN sorts above every number, so this test also catches prices that are not finite
               CAST(IF(abs(o_totalprice) < 1e15, o_totalprice, 0) AS DECIMAL(18, 2)) AS amount
        FROM ${raw}.customer
        JOIN ${raw}.nation ON c_nationkey = n_nationkey
        JOIN ${raw}.orders ON o_custkey = c_custkey
        """,
    ),
    Step(
        "com.orders_quarantine",
        """
        SELECT o.*, IF(c_custkey IS NULL, 'unknown_customer', 'unknown_nation') AS problem
        FROM ${raw}.orders o
        LEFT JOIN (${raw}.customer LEFT JOIN ${raw}.nation ON c_nationkey = n_nationkey)
               ON o_custkey = c_custkey
        WHERE n_nationkey IS NULL
        """,
    ),
    Step(
        "cur.top_customers",
        """
        WITH ranked AS (
            SELECT n_nationkey,
                   row_number() OVER (
                       PARTITION BY n_nationkey ORDER BY sum(amount) DESC, c_custkey
                   ) AS position,
                   n_name, c_custkey, count(*) AS orders, sum(amount) AS revenue
            FROM ${com}.orders
            GROUP BY n_nationkey, n_name, c_custkey
        )
        SELECT * FROM ranked WHERE position <= :customers
        """,
    ),
)


def rank_customers(
    lake: Lakehouse, inputs: Mapping[str, DataFrame], customers: int = 10
) -> DataFrame:
    """Rebuild ``cur.top_customers`` and its upstream tables, and return the ranking.

    Orders with no matching customer or nation are written to ``com.orders_quarantine``.
    """
    return run_steps(lake, ORDER_RANKING_STEPS, {"customers": customers}, inputs)


def layered_order_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each nation."""
    inputs = {name: load(spark, data_dir, name) for name in INPUTS}
    return rank_customers(Lakehouse.isolated(spark), inputs)
