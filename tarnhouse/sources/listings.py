"""Parse file system listings in the ``hdfs dfs -ls -R`` output format::

drwxr-xr-x   - hive hadoop          0 2024-03-05 10:11 /data
-rw-r--r--   3 hive hadoop       1024 2024-03-05 10:12 /data/first file
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.sources.text import read_lines

_FIELDS = ("mode", "replication", "owner", "group", "size", "day", "clock", "path")
_ENTRY_PATTERN = r"^[-d]\S{9,} +(?:-|\d+) +\S+ +\S+ +\d+ \d{4}-\d\d-\d\d \d\d:\d\d \S"
_URI_PREFIX_PATTERN = r"^[a-z][a-z0-9+.-]*://[^/]*"


def read_listing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse saved ``hdfs dfs -ls -R`` output into one row per file or directory entry.

    Other lines, such as ``Found 3 items``, are skipped. The URI scheme and authority are stripped
    from paths so that listings from a cluster and its mirror can be compared.
    """
    fields = F.split("value", " +", len(_FIELDS))
    columns = {name: fields[index] for index, name in enumerate(_FIELDS)}
    entries = read_lines(spark, folder).filter(F.col("value").rlike(_ENTRY_PATTERN))
    return entries.select(
        F.regexp_replace(columns["path"], _URI_PREFIX_PATTERN, "").alias("path"),
        columns["mode"].startswith("d").alias("is_dir"),
        columns["size"].cast("bigint").alias("size_bytes"),
        F.zeroifnull(columns["replication"].try_cast("int")).alias("replication"),
        columns["owner"].alias("owner"),
        F.concat_ws(" ", columns["day"], columns["clock"])
        .cast("timestamp_ntz")
        .alias("modified_at"),
    )
