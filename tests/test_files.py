from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tidemark.files.paths import SharedPath
from tidemark.files.scratch import (
    materialize,
    materialize_with_metrics,
    get_checkpoint_dir,
)


def test_paths_support_commas_and_spaces(spark, tmp_path):
    directory = SharedPath(spark, str(tmp_path / "a, b"))
    directory.make_folder()
    assert directory.names() == []
    for name in ("x,y", "_hidden", "z z"):
        (directory / name).write_text(name)
    assert directory.names() == ["x,y", "z z"]
    assert (directory / "z z").read_text() == "z z"


def test_write_text_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "keep").write_text("mine")
    with pytest.raises(Py4JJavaError):
        SharedPath(spark, str(tmp_path / "folder")).write_text("report")
    assert (tmp_path / "folder" / "keep").read_text() == "mine"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file://") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


@pytest.mark.parametrize(("size", "measured"), [(4, [4, 3]), (0, [0, None])])
def test_materialize_with_metrics_returns_rows_and_aggregates(spark, size, measured):
    df, metrics = materialize_with_metrics(
        spark.range(size), "test", F.count("*"), F.max("id")
    )
    assert (df.count(), metrics) == (size, measured)
