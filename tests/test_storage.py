"""Tests for table commits and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.staging import get_checkpoint_dir, materialize


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_path = HadoopPath(spark, tmp_path / "1.json")
    commit_path.publish_text("first")
    with pytest.raises(FileExistsError):
        commit_path.publish_text("second")
    assert commit_path.read_text() == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
