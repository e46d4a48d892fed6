"""Read and write Parquet folders that are not registered in the catalog."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.errors import InputOverwriteError
from tarnhouse.sources import filesystem
from tarnhouse.workspace import materialize, temporary_folder


def read_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read ``folder`` without glob expansion. The explicit schema lets an empty folder return no rows."""
    return spark.read.schema(schema).parquet(filesystem.escape_glob(folder))


def row_position_hash() -> Column:
    """Hash the source file name and row index to distinguish duplicates. Stable across task retries."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def overwrite_folder(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and return a DataFrame that reads the written data.

    Spark clears the target before computing the new rows. If the folder already exists, the rows
    are staged first so that a failure while computing them leaves the existing data intact.
    """
    spark = df.sparkSession
    check_target_not_input(df, folder)
    with temporary_folder(spark, "draft") as staging_dir:
        output_df = (
            materialize(df, staging_dir) if filesystem.exists(spark, folder) else df
        )
        output_df.write.mode("overwrite").parquet(folder)
    return read_folder(spark, folder, df.schema)


def overwrite_partitions(df: DataFrame, folder: str, partition_column: str) -> None:
    """Write ``df`` using dynamic partition overwrite, leaving other partitions untouched.

    Rebalancing produces one file per small partition and splits large ones across tasks.
    """
    check_target_not_input(df, folder)
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(folder)
    )


def check_target_not_input(df: DataFrame, folder: str) -> None:
    """Raise if ``df`` reads from ``folder``, since Spark clears the target before reading the input."""
    for path in _input_paths(df):
        check_no_overlap(df.sparkSession, path, folder)


def check_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if overwriting ``target`` would delete files from ``source`` or add files to it."""
    if filesystem.paths_overlap(spark, source, target):
        raise InputOverwriteError(
            f"replacing {target} would destroy the input in {source}"
        )


def _input_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file sources that ``df`` reads.

    ``DataFrame.inputFiles`` would list every individual file but miss subqueries and cached inputs.
    """
    plan = df._jdf.queryExecution().analyzed()
    for query in (plan, *_items(plan.subqueriesAll())):
        for leaf in _items(query.collectLeaves()):
            relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else None
            if (
                relation is not None
                and relation.getClass().getSimpleName() == "HadoopFsRelation"
            ):
                yield from map(str, _items(relation.location().rootPaths()))


def _items(scala_sequence: JavaObject) -> Iterator[JavaObject]:
    iterator = scala_sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()
