"""Tests for scratch paths on shared storage and for restoring session settings."""

from types import SimpleNamespace

import pytest

from tallyfold.session import make_scratch_path, session_settings


def fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_cluster_checkpoint_dir():
    spark = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = make_scratch_path(spark, "job")
    second = make_scratch_path(spark, "job")
    assert first.startswith("hdfs:///shared/job-")
    assert first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(fake_cluster_session({}), "job")


def test_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.minPartitionNum": 3,
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "3"]
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
