from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from aidlens.sources.files import SharedPath
from aidlens.workspace import materialize, scratch_scope, get_checkpoint_dir


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub of a SparkSession running on a cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))


def test_materialize_writes_to_checkpoint_dir_and_prevents_recomputation(spark):
    df = materialize(
        spark.range(5).selectExpr("reflect('java.lang.System', 'nanoTime') as time")
    )
    assert all(
        urlparse(get_checkpoint_dir(spark)).path in file for file in df.inputFiles()
    )
    assert sorted(df.collect()) == sorted(df.select("*").collect())


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    (unscoped_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert SharedPath(spark, unscoped_file).exists()
    assert not SharedPath(spark, scoped_file).exists()
