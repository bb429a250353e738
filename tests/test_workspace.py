from types import SimpleNamespace

import pytest

from cinderwind.sources.folders import Folder
from cinderwind.workspace import materialize, scratch_path, temporary_scratch


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch_path(
        make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_cluster_session(), "x")


def test_temporary_scratch_removes_only_paths_created_in_context(spark):
    existing_df = materialize(spark.range(3), "before")
    with temporary_scratch(spark):
        temp_path = scratch_path(spark, "inside")
        spark.range(3).write.parquet(temp_path)
    assert not Folder(spark, temp_path).exists("")
    assert existing_df.count() == materialize(spark.range(3), "after").count() == 3
