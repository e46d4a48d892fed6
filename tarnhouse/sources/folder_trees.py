"""Distributed breadth-first traversal of a directory tree.

Spark's built-in file sources collect every file status on the driver. Here, tasks list each
directory using Arrow's file system API and return only its totals and subdirectories.
"""

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tarnhouse.errors import OperationRejectedError
from tarnhouse.sources import filesystem
from tarnhouse.sources.literals import as_schema, create_literal_df
from tarnhouse.workspace import materialize

_LISTING_SCHEMA = "directory string, files bigint, bytes bigint, children array<string>"


def walk_folders(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Return the count and total size of files matching ``pattern`` per directory in the ``root`` tree.

    Ignores empty files, and files and directories whose names start with ``_`` or ``.``.
    """
    if not filesystem.exists(spark, root):
        raise OperationRejectedError(f"there is no folder {root}")
    schema = to_arrow_schema(as_schema(_LISTING_SCHEMA))

    # Nested functions are serialized by value, so executors do not need this package installed.
    def list_directory(directory: str) -> dict:
        scheme, authority, *_ = urlsplit(directory)
        arrow_fs, fs_root = fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}://{authority}/"
        )
        path = directory.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        entries = arrow_fs.get_file_info(
            fs.FileSelector(fs_root.rstrip("/") + path, allow_not_found=True)
        )
        visible_entries = [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]
        sizes = [
            e.size
            for e in visible_entries
            if e.is_file and fnmatchcase(e.base_name, pattern)
        ]
        children = [
            e.base_name for e in visible_entries if e.type == fs.FileType.Directory
        ]
        return {
            "directory": directory,
            "files": sum(size > 0 for size in sizes),
            "bytes": sum(sizes),
            "children": [f"{directory.rstrip('/')}/{name}" for name in children],
        }

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(list_directory, batch[0].to_pylist())), schema
            )

    listings = []
    pending_dirs = create_literal_df(
        spark, [(filesystem.qualify_path(spark, root),)], "directory string"
    )
    while not pending_dirs.isEmpty():
        partitioned_dirs = pending_dirs.repartition(
            spark.sparkContext.defaultParallelism, "directory"
        )
        listings.append(
            materialize(partitioned_dirs.mapInArrow(list_directories, _LISTING_SCHEMA))
        )
        pending_dirs = listings[-1].select(F.explode("children").alias("directory"))
    return reduce(DataFrame.union, listings).drop("children")
