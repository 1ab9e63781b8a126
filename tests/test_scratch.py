from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from askhouse.sources.scratch import Scratch, new_scratch_path


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_subdirectory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = Scratch(spark, "test").save(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark, "test") as scratch:
        saved_df, total = scratch.save_and_measure(spark.range(5), F.sum("id"))
        assert (saved_df.count(), total) == (5, 10)
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths and retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
