"""Tests for scratch directories, checkpointing and saving intermediate results."""

from unittest.mock import Mock

import pytest

from skyledger.workspace import truncate_lineage, save, create_scratch_folder


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir = create_scratch_folder(spark, "job")
    second_dir = create_scratch_folder(spark, "job")
    assert (
        checkpoint_dir in first_dir
        and checkpoint_dir in second_dir
        and first_dir != second_dir
    )
    assert (
        "ReliableCheckpointRDD"
        in truncate_lineage(spark.range(3)).rdd.toDebugString().decode()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = Mock(
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "job")


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        save(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()
