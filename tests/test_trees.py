"""Tree-ensemble arrays against MLlib and against brute-force Shapley values."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from puckframe.operators import trees


@pytest.fixture(scope="module")
def toy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        a, b, c = (float(v) for v in rng.normal(size=3))
        kind = ["wrist", "slap", "tip"][i % 3]
        if i % 17 == 0:
            kind = None
        label = float((a + (kind == "tip") * 1.5 + rng.normal() * 0.7) > 0.8)
        rows.append((i, a, b, round(c, 1), kind, label))
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, kind string, label double")
    prep = Pipeline(
        stages=[
            StringIndexer(inputCol="kind", outputCol="kind_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["kind_idx"], outputCols=["kind_vec"], dropLast=False),
            VectorAssembler(inputCols=["kind_vec", "a", "b", "c"], outputCol="features"),
        ]
    ).fit(df)
    return prep.transform(df).select("id", "features", "label").cache()


def _fit(data, n, depth=3):
    return GBTClassifier(maxIter=n, maxDepth=depth, stepSize=0.3, subsamplingRate=0.8, seed=11).fit(data)


def _node_value(tree, x, members):
    """Expected tree output given the features in ``members`` take the row's values."""

    def walk(nid):
        node = tree[nid]
        if node["leftChild"] < 0:
            return node["prediction"]
        f = int(node["featureIndex"])
        left, right = int(node["leftChild"]), int(node["rightChild"])
        if f in members:
            cats = list(node["leftCategoriesOrThreshold"])
            goes_left = (x[f] in cats) if node["numCategories"] >= 0 else (x[f] <= cats[0])
            return walk(left if goes_left else right)
        lc, rc = tree[left]["cover"], tree[right]["cover"]
        return (lc * walk(left) + rc * walk(right)) / (lc + rc)

    return walk(0)


def test_margins_match_mllib_and_prefixes(spark, toy):
    full = _fit(toy, 10)
    short = _fit(toy, 4)
    width = len(toy.first()["features"])
    ens = trees.read_ensemble(spark, full, width)
    staged = trees.staged_margins(toy, ens, [4, 10], ["id"])
    raw_full = full.transform(toy).select("id", vector_to_array("rawPrediction")[1].alias("raw"))
    raw_short = short.transform(toy).select("id", vector_to_array("rawPrediction")[1].alias("raw"))
    got = {(r["id"], r["n_trees"]): r["margin"] for r in staged.collect()}
    for r in raw_full.collect():
        assert got[(r["id"], 10)] == pytest.approx(r["raw"], abs=1e-9)
    for r in raw_short.collect():
        assert got[(r["id"], 4)] == pytest.approx(r["raw"], abs=1e-9)


def test_shap_matches_brute_force_and_adds_up(spark, toy):
    model = _fit(toy, 5)
    width = len(toy.first()["features"])
    ens = trees.read_ensemble(spark, model, width)
    names = [f"f{i}" for i in range(width)]
    sample = toy.where(F.col("id") < 6)
    shap = trees.shap_values(sample, ens, names, ["id"]).collect()
    phi = {(r["id"], r["feature"]): r["contribution"] for r in shap}
    raw = {r["id"]: r["raw"] for r in model.transform(sample).select("id", vector_to_array("rawPrediction")[1].alias("raw")).collect()}
    xs = {r["id"]: r["x"] for r in sample.select("id", vector_to_array("features").alias("x")).collect()}

    # Node table read the same way, for the brute force.
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model.write().save(folder + "/m")
    nodes = spark.read.parquet(folder + "/m/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", F.col("nodeData.impurityStats")[0].alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold", "nodeData.split.numCategories",
    ).toPandas()
    weights = list(model.treeWeights)
    tables = {t: {int(r["id"]): r for r in g.to_dict("records")} for t, g in nodes.groupby("treeID")}
    players = list(range(width))
    for rid, x in xs.items():
        total = ens.base_value()
        for j in players:
            exact = 0.0
            others = [k for k in players if k != j]
            for size in range(len(others) + 1):
                w = math.factorial(size) * math.factorial(width - size - 1) / math.factorial(width)
                for subset in itertools.combinations(others, size):
                    s = set(subset)
                    for t, wt in enumerate(weights):
                        exact += w * wt * (_node_value(tables[t], x, s | {j}) - _node_value(tables[t], x, s))
            assert phi[(rid, f"f{j}")] == pytest.approx(exact, abs=1e-9)
            total += phi[(rid, f"f{j}")]
        assert total == pytest.approx(raw[rid], abs=1e-6)


def test_tabled_contributions_are_those_of_the_formula(spark, toy, monkeypatch):
    ens = trees.read_ensemble(spark, _fit(toy, 6, depth=4), len(toy.first()["features"]))
    x = np.array([r["x"] for r in toy.select(vector_to_array("features").alias("x")).collect()])
    x[::7, -1] = np.nan
    tabled, calls = ens.contributions(x), []
    monkeypatch.setattr(trees.Ensemble, "_shapley", lambda self, p, own=trees.Ensemble._shapley: calls.append(len(p)) or own(self, p))
    assert np.array_equal(ens.contributions(x), tabled) and not calls  # more rows only look values up
    monkeypatch.setattr(trees, "TABLE_DEPTH", 0)
    assert ens.contributions(x) == pytest.approx(tabled, abs=1e-12) and calls == [len(x)]
