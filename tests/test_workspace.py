from types import SimpleNamespace

import pytest

from tarnhouse import workspace
from tarnhouse.errors import TarnhouseError
from tarnhouse.sources import filesystem


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri
        for uri in materialized_df.inputFiles()
    )


def test_temporary_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace.temporary_folder(
        spark, "test"
    ) as folder:
        workspace.materialize(spark.range(1), folder)
        raise ZeroDivisionError
    assert not filesystem.exists(spark, folder)


def test_cleanup_removes_only_scratch_folders_created_in_context(spark):
    existing_df = workspace.materialize(spark.range(1))
    with workspace.removing_scratch(spark):
        scratch_df = workspace.materialize(spark.range(2))
        result_df = workspace.materialize(
            scratch_df, workspace.new_folder_path(spark, "result")
        )
    assert not any(filesystem.exists(spark, uri) for uri in scratch_df.inputFiles())
    assert (existing_df.count(), result_df.count()) == (1, 2)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TarnhouseError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
