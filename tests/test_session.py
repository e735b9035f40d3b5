"""Test scratch folder creation and cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from pulsegrid.session import run_concurrently, create_scratch_folder, scratch_scope


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    def create_folder():
        return Path(create_scratch_folder(spark, "test").removeprefix("file:"))

    existing_folder = create_folder()
    with scratch_scope():
        scoped_folders = [
            create_folder(),
            *run_concurrently(spark, create_folder, create_folder),
        ]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert existing_folder.is_dir() and create_folder().is_dir()
    assert not any(folder.exists() for folder in scoped_folders)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")
