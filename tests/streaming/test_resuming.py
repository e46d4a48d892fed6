"""Streaming jobs end in the same state whatever the order, the repeats and the stops."""

import pytest
from pyspark.errors import StreamingQueryException

from tarnhouse.jobs.events.definitions import EVENT_LOG_SCAN
from tarnhouse.jobs.staff.replica import StaffReplica
from tarnhouse.sources.datasets import load
from tarnhouse.streaming import definitions
from tarnhouse.streaming.event_logs import EventIngest, JobStatus
from tarnhouse.streaming.feeds import read_inbox
from tarnhouse.streaming.ledger import Ledger
from tarnhouse.streaming.service_logs import LevelCounts, LogSpikes
from tarnhouse.streaming.sql_sessions import SqlSessions
from tarnhouse.streaming.staff import ChangeMerge, ChangePromotion
from tarnhouse.streaming.words import WordCounts
from tarnhouse.tables import VersionedTable
from tests.awkward_data import write_data_folder
from tests.comparison import assert_same_rows, run_sql

FINAL_STATES = {
    EventIngest: EVENT_LOG_SCAN,
    JobStatus: definitions.STREAM_JOB_STATUS,
    LevelCounts: definitions.STREAM_LOG_LEVEL_COUNTS,
    LogSpikes: definitions.STREAM_LOG_SPIKES,
    SqlSessions: definitions.STREAM_SQL_SESSIONS,
    ChangeMerge: definitions.STREAM_MERGE_CHANGES,
    ChangePromotion: definitions.STREAM_RAW_TO_COM,
    WordCounts: definitions.STREAM_WORD_COUNT,
}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), seed=2)


def inject_failure_after(patch, owner, method):
    """Make a method do its work and then fail, as if the job were killed right there."""
    original = getattr(owner, method)

    def stopping(*arguments, **options):
        original(*arguments, **options)
        raise RuntimeError("stopped on purpose")

    patch.setattr(owner, method, stopping)


@pytest.mark.parametrize(
    "job_type", FINAL_STATES, ids=lambda job_type: job_type.__name__
)
def test_final_state(spark, lake, awkward, tmp_path, monkeypatch, job_type):
    tables, inbox, progress = (
        str(tmp_path / name) for name in ("tables", "inbox", "progress")
    )

    def start():
        if job_type is ChangeMerge:
            staff = StaffReplica.open(load(spark, awkward, "employees"), tables)
            job = ChangeMerge(staff, str(tmp_path / "bad"))
        elif job_type is ChangePromotion:
            job = ChangePromotion(lake, load(spark, awkward, "region_rows"))
        else:
            job = job_type(spark, tables)
        job.follow(read_inbox(spark, inbox, job.dataset), progress)
        return job

    # A random split scatters both the times and the copies of a row over the deliveries.
    deliveries = load(spark, awkward, job_type.dataset).randomSplit(
        [1.0, 1.0, 1.0], seed=3
    )
    stops = [[], [(Ledger, "admit"), (VersionedTable, "merge")], [(job_type, "apply")]]
    for delivery, places in zip(deliveries, stops, strict=True):
        delivery.write.mode("append").parquet(inbox)
        if places:
            with monkeypatch.context() as patch:
                for place in places:
                    inject_failure_after(patch, *place)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    start()
        start()

    expected = run_sql(awkward, FINAL_STATES[job_type])
    assert expected.num_rows > 0
    assert_same_rows(start().read().select(*expected.column_names).toArrow(), expected)
