"""Test how the library uses the caller's SparkSession and where it stores intermediate data."""

from pathlib import Path

import pytest

from riskloom.session import (
    SHUFFLE_PARTITIONS,
    run_in_parallel,
    get_unset_defaults,
    temporary_settings,
)
from riskloom.sources import workspace
from riskloom.sources.workspace import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from riskloom.streaming.runner import NO_DATA_MICRO_BATCHES


def test_temporary_settings_restore_session_config(spark):
    settings = {SHUFFLE_PARTITIONS: "99", NO_DATA_MICRO_BATCHES: "false"}
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), temporary_settings(spark, settings):
        assert settings.items() <= spark.conf.getAll.items()
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
    assert list(get_unset_defaults(spark, settings)) == [NO_DATA_MICRO_BATCHES]


def test_parallel_actions_preserve_result_order_and_propagate_exceptions(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        outer = Path(create_scratch_folder(spark, "outer"))
        with scratch_scope():
            [inner] = run_in_parallel(
                spark, lambda: Path(create_scratch_folder(spark, "inner"))
            )
        assert (outer.exists(), inner.exists()) == (True, False)
    assert not outer.exists()
    assert outer.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_does_not_fall_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.riskloom.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_folder(spark)
