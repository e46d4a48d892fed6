"""Folder and small-file utilities that use Hadoop's FileSystem API to support any Spark-readable path."""

import os
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the direct children of ``folder`` matching ``pattern``; return 0 if it is missing."""
    file_system, glob = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return len(file_system.globStatus(glob) or ())


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` matching ``pattern``. Intended for small result sets."""
    file_system, glob = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder, in bytes."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (_normalize_path(spark, first), _normalize_path(spark, second)), key=len
    )
    return longer.startswith(shorter)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"cannot move {source} to {target}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a metadata file into a string."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a metadata file. Raises ``FileExistsError`` if it already exists."""
    temp_file = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, temp_path = resolve(spark, temp_file)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        move(spark, temp_file, path)
    except FileExistsError:
        file_system.delete(temp_path, False)
        raise


def _normalize_path(spark: SparkSession, path: str) -> str:
    path = qualify_path(spark, path)
    if path.startswith("file:"):
        path = os.path.realpath(path.removeprefix("file:"))
    return path.rstrip("/") + "/"
