"""Test that intermediate results are written to the session's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from pagekin.scratch import (
    IterationCheckpointer,
    get_checkpoint_folder,
    materialize,
    scratch_scope,
    stage,
)
from tests.support import list_scratch_files


class FakeSparkContext:
    def __init__(self, master: str, folder: str | None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, parent_dir: str) -> None:
        self.folder = f"{parent_dir}/app"


def session(
    master: str, configured_dir: str | None, current_dir: str | None = None
) -> SimpleNamespace:
    conf = {"spark.checkpoint.dir": configured_dir}
    return SimpleNamespace(
        sparkContext=FakeSparkContext(master, current_dir), conf=conf
    )


@pytest.mark.parametrize(
    "current", [None, "file:/elsewhere/app", "hdfs://store/shared/app"]
)
def test_configured_checkpoint_dir_takes_precedence(current):
    folder = get_checkpoint_folder(session("yarn", "hdfs://store/shared", current))
    assert folder == "hdfs://store/shared/app"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    assert "pagekin-" in get_checkpoint_folder(session("local[4]", None))


def test_scope_deletes_only_its_own_files(spark):
    existing_dfs = [materialize(spark.range(2)), stage(spark.range(3))]
    files_before = list_scratch_files(spark)
    with scratch_scope():
        with scratch_scope() as retain:
            retained_df = retain(stage(materialize(spark.range(5))))
        assert (
            retained_df.count() == 5
            and len({path.parent for path in list_scratch_files(spark) - files_before})
            == 1
        )
    assert list_scratch_files(spark) <= files_before and [
        df.count() for df in existing_dfs
    ] == [2, 3]


def test_checkpointer_keeps_only_latest_checkpoint(spark):
    files_before = list_scratch_files(spark)
    checkpointer = IterationCheckpointer()
    state = spark.range(1)
    for _ in range(3):
        state = checkpointer.advance(state.selectExpr("id + 1 AS id"))
    assert (
        state.first().id == 3
        and len({path.parent for path in list_scratch_files(spark) - files_before}) == 1
    )


def test_scope_cleans_up_on_failure(spark):
    files_before = list_scratch_files(spark)
    failing_df = spark.range(0, 64, 1, 64).selectExpr(
        "if(id = 63, raise_error('stop'), id) AS id"
    )
    for write_fn in (stage, materialize):
        with pytest.raises(Exception, match="stop"), scratch_scope():
            write_fn(materialize(spark.range(4)).union(failing_df))
    assert list_scratch_files(spark) <= files_before
