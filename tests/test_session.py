"""Scratch locations."""

from prepkit.session import scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
