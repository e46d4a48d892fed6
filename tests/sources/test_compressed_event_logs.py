"""Tests using synthetic event logs compressed with Spark's built-in codecs."""

import pytest

from tarnhouse.errors import UnreadableFileError
from tarnhouse.sources.event_logs import read_event_log_folder
from tarnhouse.streaming.event_logs import EventFileIngest, ingest_event_logs
from tests.comparison import assert_rows


def write_log(spark, path, codec):
    jvm = spark._jvm
    compressor = jvm.org.apache.spark.io.CompressionCodec.createCodec(
        spark._jsc.getConf(), codec
    )
    path.parent.mkdir(exist_ok=True)
    stream = compressor.compressedOutputStream(jvm.java.io.FileOutputStream(str(path)))
    stream.write(b'{"Event":"SparkListenerJobStart"}\n' * 200)
    stream.close()


@pytest.mark.parametrize("ending", ["lz4", "lzf", "snappy", "zstd.inprogress"])
def test_undecodable_log_raises_error_with_file_name(spark, tmp_path, ending):
    write_log(spark, tmp_path / "app-1.zstd", "zstd")
    assert read_event_log_folder(spark, str(tmp_path)).count() == 200
    write_log(spark, tmp_path / f"app-2.{ending}", ending.split(".")[0])
    with pytest.raises(UnreadableFileError, match=f"app-2.{ending}"):
        read_event_log_folder(spark, str(tmp_path))


def test_ingest_reports_undecodable_log_without_marking_it_processed(
    spark, tmp_path, caplog
):
    log_dir, events_dir, checkpoint_dir = (
        tmp_path / name for name in ("logs", "events", "progress")
    )
    write_log(spark, log_dir / "app-1.zstd", "zstd")
    write_log(spark, log_dir / "app-2.lz4", "lz4")
    ingest_event_logs(spark, str(log_dir), str(events_dir), str(checkpoint_dir))
    assert_rows(
        spark.read.parquet(str(events_dir)).groupBy("app_id").count(), ("app-1", 200)
    )
    job = EventFileIngest(spark, str(log_dir), str(events_dir), str(checkpoint_dir))
    assert_rows(job.unread_after(0), (f"file://{log_dir}/app-2.lz4",))
    assert "app-2.lz4" in caplog.text

    caplog.clear()
    write_log(spark, log_dir / "app-3.zstd", "zstd")
    ingest_event_logs(spark, str(log_dir), str(events_dir), str(checkpoint_dir))
    assert "app-2.lz4" in caplog.text

    write_log(spark, (log_dir / "app-2.lz4").rename(log_dir / "app-2.zstd"), "zstd")
    ingest_event_logs(spark, str(log_dir), str(events_dir), str(checkpoint_dir))
    assert job.unread_after(2).isEmpty()
    assert job.read().count() == 600
