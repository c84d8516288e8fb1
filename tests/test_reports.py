"""Histogram reports against NumPy on made-up shots with edge values, ties and nulls."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from puckframe.operators import reports


def _shots(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        d = int(rng.integers(0, 90))
        a = int(rng.integers(-80, 80))
        goal = bool(rng.random() < 0.15)
        empty = bool(goal and rng.random() < 0.2)
        rows.append((i, d, a, goal, empty))
    # Odd rows: missing distance or angle, values on the range ends, repeats.
    rows += [(1000, None, 10, False, False), (1001, 40, None, True, False), (1002, 0, -80, True, True),
             (1003, 89, 79, False, False), (1004, 89, 79, False, False)]
    return spark.createDataFrame(rows, "event_idx int, shot_distance int, shot_angle int, is_goal boolean, empty_net boolean")


def test_joint_histogram_matches_numpy(spark):
    shots = _shots(spark)
    got = {(r["distance_bin"], r["angle_bin"]): r["n"] for r in reports.joint_histogram(shots, 20).collect()}
    pts = [(r["shot_distance"], r["shot_angle"]) for r in shots.collect() if r["shot_distance"] is not None and r["shot_angle"] is not None]
    d, a = np.array(pts, dtype=float).T
    want, _, _ = np.histogram2d(d, a, bins=20)
    assert len(got) == 400
    for (i, j), n in got.items():
        assert n == int(want[i, j])


def test_shot_histogram_matches_numpy(spark):
    shots = _shots(spark)
    out = reports.shot_histogram(shots, 50).collect()
    rows = shots.collect()
    for feature, col in (("distance", "shot_distance"), ("angle", "shot_angle")):
        vals = np.array([r[col] for r in rows if r[col] is not None], dtype=float)
        goals = np.array([r["is_goal"] for r in rows if r[col] is not None])
        edges = np.histogram_bin_edges(vals, bins=50)
        for flag in (True, False):
            want, _ = np.histogram(vals[goals == flag], bins=edges)
            got = sorted((r["bin"], r["n"], r["lower"], r["upper"]) for r in out if r["feature"] == feature and r["is_goal"] == flag)
            assert [n for _, n, _, _ in got] == want.tolist()
            assert np.allclose([lo for _, _, lo, _ in got], edges[:-1])


def test_goal_distance_by_net_separate_edges(spark):
    shots = _shots(spark)
    out = reports.goal_distance_by_net(shots, 50).collect()
    rows = [r for r in shots.collect() if r["is_goal"] and r["shot_distance"] is not None]
    for flag in (True, False):
        vals = np.array([r["shot_distance"] for r in rows if r["empty_net"] == flag], dtype=float)
        want, edges = np.histogram(vals, bins=50)
        got = sorted((r["bin"], r["n"], r["lower"]) for r in out if r["empty_net"] == flag)
        assert [n for _, n, _ in got] == want.tolist()
        assert np.allclose([lo for _, _, lo in got], edges[:-1])


def test_single_value_range_is_widened_like_numpy(spark):
    shots = spark.createDataFrame([(1, 30, 5, True, False), (2, 30, 5, False, False)],
                                  "event_idx int, shot_distance int, shot_angle int, is_goal boolean, empty_net boolean")
    got = {(r["distance_bin"], r["angle_bin"]): r["n"] for r in reports.joint_histogram(shots, 20).collect()}
    want, _, _ = np.histogram2d(np.array([30.0, 30.0]), np.array([5.0, 5.0]), bins=20)
    assert all(got[(i, j)] == int(want[i, j]) for i in range(20) for j in range(20))
    assert reports.joint_histogram(shots, 20).where(F.col("n") > 0).count() == 1
