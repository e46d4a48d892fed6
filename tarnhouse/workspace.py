"""Working folders on shared storage that all executors can access and that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.errors import TarnhouseError
from tarnhouse.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise TarnhouseError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='tarnhouse-')}")
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return filesystem.qualify_path(
        spark, f"{get_shared_folder(spark)}/{label}-{generate_unique_name()}"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data that is only needed until a job's result is read."""
    folder = new_folder_path(spark, label)
    _scratch_folders.get([]).append(folder)
    return folder


def generate_unique_name() -> str:
    """Generate a random name that is valid both as a folder name and inside a SQL identifier."""
    return uuid.uuid4().hex[-12:]


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner actual sizes instead of estimates.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(folder))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique folder path and recursively delete the folder on exit."""
    folder = new_folder_path(spark, label)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


@contextmanager
def removing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every folder allocated by ``new_scratch_path`` inside the block.

    Read results before the block exits. A job cannot do this cleanup itself, because its result is
    evaluated lazily and still references those folders.
    """
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in scratch_paths:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = filesystem.resolve(spark, folder)
    file_system.delete(path, True)
