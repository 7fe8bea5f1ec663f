"""Session helpers: checkpoint folder, work folders and table presence."""

from __future__ import annotations

from claimflow.session import checkpoint_dir, read_parquet_if_present, work_dir


def test_checkpoint_folder_is_the_sessions(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_work_folders_are_fresh(spark):
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0]


def test_missing_table_reads_as_none(spark, tmp_path):
    assert read_parquet_if_present(spark, str(tmp_path / "absent")) is None
    spark.range(3).write.parquet(str(tmp_path / "present"))
    assert read_parquet_if_present(spark, str(tmp_path / "present")).count() == 3
