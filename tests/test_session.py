import pytest

from tarnhouse import session

SETTING = session.INITIAL_PARTITIONS_SETTING


@pytest.mark.parametrize(
    ("gigabytes", "chosen", "expected"),
    [(1, None, None), (100, None, "800"), (100_000, None, "200000"), (100, "16", "16")],
)
def test_shuffle_partitions_scale_with_input(
    spark, settings, monkeypatch, gigabytes, chosen, expected
):
    monkeypatch.setattr(
        session.filesystem, "total_bytes", lambda *_: gigabytes * 1024**3
    )
    settings({SETTING: chosen or "1"})
    if chosen is None:
        spark.conf.unset(SETTING)
    session.configure_shuffle_partitions(spark, __file__, "missing")
    assert spark.conf.get(SETTING, None) == expected
