"""Shared folders come from the session's settings."""

from ledgerlake.session import ensure_checkpoint_dir, lake_dir, output_path


def test_checkpoint_dir_is_read_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    # Spark keeps checkpoints in a folder of its own under the configured one
    assert configured in ensure_checkpoint_dir(spark)
    assert configured in spark.sparkContext.getCheckpointDir()


def test_outputs_live_under_the_lake_folder(spark):
    root = lake_dir(spark)
    assert root == spark.conf.get("spark.ledgerlake.lakeDir").rstrip("/")
    assert output_path(spark, "reports", "x") == f"{root}/reports/x"
