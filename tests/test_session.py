"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

from sparkgate.session import checkpoint_root, new_location


def test_locations_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = new_location(spark, "job"), new_location(spark, "job")
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
    assert first != second
