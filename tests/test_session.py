"""Output folders: one per input data folder, stable across runs."""

from __future__ import annotations

from puckframe.session import dataset_dir, shared_dir


def test_outputs_are_kept_apart_per_input(spark):
    a = dataset_dir(spark, "/data/hockey/sf1", "warehouse", "current_scores")
    b = dataset_dir(spark, "/data/other/sf1", "warehouse", "current_scores")
    assert a != b
    assert a == dataset_dir(spark, "/data/hockey/sf1/", "warehouse", "current_scores")
    assert a.startswith(shared_dir(spark)) and a.endswith("warehouse/current_scores")
    assert "sf1-" in a
