"""Session helpers: the shared checkpoint folder and fresh scratch paths under it."""

from __future__ import annotations

from crashlens.session import checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder_and_never_repeat(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = scratch_path(spark, "stage"), scratch_path(spark, "stage")
    assert first != second
    assert first.startswith(root + "/stage-") and second.startswith(root + "/stage-")
