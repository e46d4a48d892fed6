"""A SQL worksheet that creates, populates, queries and drops a regions table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.worksheet import StatementResult, run_worksheet
from tarnhouse.sources.datasets import load
from tarnhouse.tables import Lakehouse

REGION_WORKSHEET = """
DROP DATABASE ${raw}; -- refused: there is none yet
CREATE DATABASE ${raw};
SHOW DATABASES LIKE '${prefix}raw';

CREATE TABLE ${raw}.regions_spark (region_id string, region_name string, table_type string)
USING parquet;
INSERT INTO ${raw}.regions_spark SELECT region_id, region_name, 'spark' FROM ${region_rows};
INSERT INTO ${raw}.regions_spark VALUES ('1', 'Europe; -- west', 'literal');
INSERT INTO ${raw}.regions_spark VALUES ('2', 'Americas' /* refused: one value is missing; */);

DESCRIBE TABLE ${raw}.regions_spark;
SELECT * FROM ${raw}.regions_spark;

DROP TABLE ${raw}.regions_spark;
DROP DATABASE ${raw};
"""

_VALUE_COLUMNS = ("value1", "value2", "value3")


def sql_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the region worksheet and return each statement's status and result rows."""
    lake = Lakehouse.isolated(spark)
    inputs = {"region_rows": load(spark, data_dir, "region_rows")}
    results = run_worksheet(lake, REGION_WORKSHEET, inputs, keep_going=True)
    return reduce(
        DataFrame.union, (_format_outcome(lake, result) for result in results)
    )


def _format_outcome(lake: Lakehouse, result: StatementResult) -> DataFrame:
    """Return a statement's rows as strings, or one row of nulls if it has no result set.

    The lakehouse prefix is stripped from database names.
    """
    df = lake.spark.range(1).select() if result.rows is None else result.rows
    if df.columns == ["namespace"]:
        df = df.select(
            F.substr("namespace", F.lit(len(lake.prefix) + 1)).alias("namespace")
        )
    padded_cols = [
        *(df[name] for name in df.columns),
        *[F.lit(None)] * len(_VALUE_COLUMNS),
    ]
    return df.select(
        F.lit(result.number).alias("statement_no"),
        F.lit(result.error is None).alias("ok"),
        *(
            col.cast("string").alias(name)
            for name, col in zip(_VALUE_COLUMNS, padded_cols)
        ),
    )
