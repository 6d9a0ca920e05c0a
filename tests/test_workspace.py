from __future__ import annotations

from types import SimpleNamespace

import pytest

from shopweave import storage
from shopweave.session import session_settings
from shopweave.workspace import SHARED_DIR_CONFIG_KEY, scratch, shared_folder


def make_mock_session(master, shared_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(sparkContext=context, conf={SHARED_DIR_CONFIG_KEY: shared_dir}),
        checkpoint_dirs,
    )


def test_cluster_uses_configured_shared_dir():
    session, checkpoint_dirs = make_mock_session("yarn", "hdfs:///shared")
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_shared_dir_raises():
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        shared_folder(make_mock_session("yarn")[0])


def test_local_mode_falls_back_to_temp_dir():
    session, checkpoint_dirs = make_mock_session("local[2]")
    assert [shared_folder(session)] == checkpoint_dirs


def test_settings_are_restored_after_an_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.ansi.enabled": "false"}
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_truncated_json_metadata_is_treated_as_missing(spark, tmp_path):
    storage.write_json_metadata(spark, str(tmp_path / "whole"), {"name": "Zoë"})
    (tmp_path / "cut").write_text('{"name": "Z')
    metadata = [
        storage.read_json_metadata(spark, str(tmp_path / name))
        for name in ("whole", "cut", "absent")
    ]
    assert metadata == [{"name": "Zoë"}, None, None]


def test_overlapping_settings_contexts_can_exit_in_any_order(spark):
    key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    first_context = session_settings(spark, {key: "3"})
    second_context = session_settings(spark, {key: "5"})
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.getAll == original_conf


def test_scratch_files_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert all(storage.exists(spark, path) for path in files)
    assert files and not any(storage.exists(spark, path) for path in files)
