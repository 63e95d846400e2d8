from pathlib import Path
from unittest.mock import Mock

import pytest

from starsift.concurrency import run_concurrently
from starsift.sources import scratch


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    def create_staged_file() -> Path:
        return Path(
            scratch.stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    unscoped_file = create_staged_file()
    with scratch.scratch_scope():
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, {"in a thread": create_staged_file}).values(),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)
