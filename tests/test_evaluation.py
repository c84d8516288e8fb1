"""Evaluation operators on fixed scores, checked against brute-force values."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from puckframe.operators import evaluation

EXAMPLE = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)]


def _scored(spark, rows, model="m", version="1"):
    return spark.createDataFrame(
        [(model, version, float(s), int(y)) for s, y in rows],
        "model_name string, model_version string, score double, label int",
    )


def test_example_metrics(spark):
    df = _scored(spark, EXAMPLE)
    cm = {(r.label, r.prediction): r.n for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    acc = evaluation.accuracy_f1(evaluation.confusion_matrix(df)).first()
    assert acc.accuracy == pytest.approx(0.75) and acc.f1 == pytest.approx(2 / 3)
    assert evaluation.roc_auc(df).first().auc == pytest.approx(0.75)
    pct = {r.k: r.value for r in evaluation.percentiles(df).collect()}
    assert pct[5] == pytest.approx(0.1375) and pct[50] == pytest.approx(0.375) and pct[95] == pytest.approx(0.74)


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_curves_against_brute_force(spark):
    rng = random.Random(7)
    # Made-up scores with many ties, for two models.
    rows_a = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(400)]
    rows_b = [(round(rng.random(), 1), int(rng.random() < 0.1)) for _ in range(300)]
    df = _scored(spark, rows_a, "a").unionByName(_scored(spark, rows_b, "b"))
    aucs = {r.model_name: r.auc for r in evaluation.roc_auc(df).collect()}
    assert aucs["a"] == pytest.approx(_brute_auc(rows_a))
    assert aucs["b"] == pytest.approx(_brute_auc(rows_b))
    pct = {(r.model_name, r.k): r.value for r in evaluation.percentiles(df).collect()}
    for name, rows in (("a", rows_a), ("b", rows_b)):
        expect = np.percentile([s for s, _ in rows], np.arange(101))
        got = [pct[(name, k)] for k in range(101)]
        assert np.allclose(got, expect)
    roc = evaluation.roc_curve(df).where("model_name = 'a'").orderBy(F.desc("threshold")).collect()
    scores = sorted({s for s, _ in rows_a}, reverse=True)
    assert [r.threshold for r in roc] == scores
    P = sum(y for _, y in rows_a)
    t = roc[10].threshold
    assert roc[10].tpr == pytest.approx(sum(1 for s, y in rows_a if y and s >= t) / P)
    fprs = [r.fpr for r in roc]
    assert fprs == sorted(fprs)


def test_percentile_bands_and_cumulative(spark):
    rng = random.Random(3)
    rows = [(rng.random(), int(rng.random() < 0.2)) for _ in range(500)]
    df = _scored(spark, rows)
    p = np.percentile([s for s, _ in rows], np.arange(101))
    bands = {r.band: r for r in evaluation.goal_rate_by_percentile(df).collect()}
    assert sorted(bands) == list(range(20))
    for i in (0, 7, 19):
        inside = [y for s, y in rows if p[5 * i] < s <= p[5 * i + 5]]
        assert bands[i].n == len(inside)
        assert bands[i].goal_rate == pytest.approx(100.0 * sum(inside) / len(inside) if sum(inside) else 0.0)
    cum = {r.percentile: r.cum_goal_pct for r in evaluation.cumulative_goals(df).collect()}
    goals = [s for s, y in rows if y]
    for i in (0, 40, 98):
        assert cum[i] == pytest.approx(100.0 * sum(1 for s in goals if s >= p[i]) / len(goals))
    assert cum[99] == 0.0


def test_report_and_calibration(spark):
    df = _scored(spark, EXAMPLE)
    rep = {r["class"]: r for r in evaluation.classification_report(evaluation.confusion_matrix(df)).collect()}
    assert rep["1"].precision == pytest.approx(1.0) and rep["1"].recall == pytest.approx(0.5)
    assert rep["0"].support == 2 and rep["macro avg"].support == 4
    cal = {r.bin: r for r in evaluation.calibration_curve(df).collect()}
    assert sorted(cal) == [1, 4, 8]
    assert cal[4].n == 2 and cal[4].goal_share == pytest.approx(0.5)
    ll = evaluation.log_loss(df).first().log_loss
    expect = -np.mean([np.log(1 - 0.1), np.log(1 - 0.4), np.log(0.35), np.log(0.8)])
    assert ll == pytest.approx(expect)
