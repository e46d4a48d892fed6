"""Structured Streaming jobs. All jobs retain late-arriving rows and resume after a restart."""

from tarnhouse.streaming.event_logs import event_log_ingest, stream_job_status
from tarnhouse.streaming.service_logs import stream_log_level_counts, stream_log_spikes
from tarnhouse.streaming.sql_sessions import stream_sql_sessions
from tarnhouse.streaming.staff import stream_merge_changes, stream_raw_to_com
from tarnhouse.streaming.words import stream_word_count

__all__ = [
    "event_log_ingest",
    "stream_job_status",
    "stream_log_level_counts",
    "stream_log_spikes",
    "stream_merge_changes",
    "stream_raw_to_com",
    "stream_sql_sessions",
    "stream_word_count",
]
