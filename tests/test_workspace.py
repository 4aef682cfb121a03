from types import SimpleNamespace

import pytest

from sluicebox.execution import run_concurrently, write_and_count
from sluicebox.workspace import Workspace, scratch_path, shared_folder


def make_fake_session(master, checkpoint_dir=None):
    recorded_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    conf = {"spark.checkpoint.dir": checkpoint_dir}
    return SimpleNamespace(sparkContext=sc, conf=conf), recorded_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert [shared_folder(session)] == recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master)[0])


def test_local_session_falls_back_to_temp_dir():
    session, recorded_dirs = make_fake_session("local[2]")
    assert [shared_folder(session)] == recorded_dirs


def test_scratch_space_is_shared_and_never_reused(spark):
    assert shared_folder(spark) in scratch_path(spark)
    first = Workspace.scratch(spark)
    second = Workspace.scratch(spark)
    assert first.root != second.root and first.table("t") != second.table("t")


def test_concurrent_actions_all_finish_and_first_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: [][0], lambda: finished.append(True)
        )
    assert finished


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "sales")
    assert run_concurrently(spark, lambda: sc.getLocalProperty("team")) == ["sales"]


@pytest.mark.parametrize("rows", [0, 1000])
def test_write_and_count_returns_row_count(spark, work, rows):
    sorted_df = spark.range(rows).orderBy("id", ascending=False)
    assert (
        write_and_count(sorted_df, lambda df: df.write.parquet(work.path("out")))
        == rows
    )
