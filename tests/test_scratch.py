from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forgepulse.scratch import (
    SHARED_FOLDER_SETTING,
    Snapshot,
    Workspace,
    get_shared_folder,
)
from tests.comparing import local_path


def make_stub_session(master, conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_folder_setting():
    assert (
        get_shared_folder(make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:/s"}))
        == "hdfs:/s"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_mode_reuses_one_temporary_folder():
    session = make_stub_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(get_shared_folder(session)).is_dir()


def test_snapshots_are_stored_in_shared_folder_until_superseded(spark):
    first = Snapshot(spark.range(10), rows_left=F.count("*"))
    files = [Path(local_path(uri)) for uri in first.rows.inputFiles()]
    assert all(
        file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING)) for file in files
    )

    second = first.followed_by(first.rows.filter("id < 4"))
    assert (first.measures, second.measures) == ({"rows_left": 10}, {"rows_left": 4})
    assert second.rows.count() == 4
    assert files and not any(file.exists() for file in files)


def test_workspace_cleans_up_tables_on_failure(spark):
    with pytest.raises(ConnectionError), Workspace() as workspace:
        first_df = workspace.store(spark.range(1))
        second_df = workspace.store(spark.range(2))
        files = [Path(local_path(df.inputFiles()[0])) for df in (first_df, second_df)]
        workspace.release(first_df)
        assert [file.exists() for file in files] == [False, True]
        raise ConnectionError
    assert not files[1].exists()
