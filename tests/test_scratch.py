"""Tests that intermediate tables use the shared directory and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from logstencil.runtime.scratch import materialize, create_scratch_folder, scratch_scope


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        outer_dir = Path(create_scratch_folder(spark))
        with pytest.raises(KeyError), scratch_scope():
            inner_dir = Path(create_scratch_folder(spark))
            raise KeyError
        assert outer_dir.exists() and not inner_dir.exists()
    assert unscoped_dir.exists() and not outer_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context))
