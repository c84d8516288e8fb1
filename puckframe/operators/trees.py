"""Fitted MLlib tree ensembles as arrays: staged margins and exact TreeSHAP.

A fitted boosted model is read back from MLlib's own saved form (one row per
node with its split, prediction and training cover), and every root-to-leaf
path becomes one row of fixed-width arrays.  The table is bounded by the
model's size (trees x leaves), never by the data, so it is broadcast and
each Spark task scores its own rows with NumPy:

* **Staged margins**: the margin after the first ``k`` trees.  MLlib draws
  tree ``m`` from ``seed + m`` whatever the number of trees, so the first
  ``k`` trees of one fit are exactly the ``k``-tree model; one fit gives
  every ensemble size of a grid.
* **TreeSHAP** (path-dependent; Lundberg et al., 2018): for a leaf, the
  expected output given a feature set ``S`` is the leaf value times, per
  feature on its path, ``p`` (the row follows every split on it) when the
  feature is in ``S``, else ``z`` (the product of the training cover
  fractions of those splits).  That is a product game, whose Shapley
  values have the closed form
  ``phi_j = v (p_j - z_j) sum_s s! (d-1-s)! / d! [t^s] prod_{k != j} (z_k + p_k t)``.
  Summed over leaves and trees it is exact, and the base value plus the
  contributions equals the raw margin.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckframe.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows scored together in one NumPy step; bounds task memory to about
# ROW_CHUNK x leaves x depth doubles.
ROW_CHUNK = 32
#: Deepest trees whose contributions are tabled: a leaf has two to the power of its depth patterns.
TABLE_DEPTH = 6


@dataclass
class Ensemble:
    """Root-to-leaf paths of every tree, padded to the deepest path.

    Per leaf ``l`` and path position ``i``: ``feat`` (slot index), ``is_cat``,
    ``thr`` (go left when ``x <= thr``), ``catmask`` (bit ``c`` set when
    category ``c`` goes left), ``left`` (the path goes left), ``frac`` (cover
    of the child on the path over the node's cover) and ``slot`` (position of
    the feature among the path's distinct features).  Padding positions
    always hold and carry fraction 1.
    """

    n_features: int
    tree_weights: np.ndarray
    tree: np.ndarray
    value: np.ndarray
    feat: np.ndarray
    is_cat: np.ndarray
    thr: np.ndarray
    catmask: np.ndarray
    left: np.ndarray
    valid: np.ndarray
    frac: np.ndarray
    slot: np.ndarray
    slot_feat: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.tree_weights)

    @property
    def depth(self) -> int:
        return self.feat.shape[1]

    def base_value(self, n_trees: int | None = None) -> float:
        """Expected margin over the training cover."""
        keep = self.tree < (self.n_trees if n_trees is None else n_trees)
        w = self.tree_weights[self.tree] * self.value
        return float((w * self.frac.prod(axis=1))[keep].sum())

    # ---- row evaluation -----------------------------------------------------

    def _conditions(self, x: np.ndarray) -> np.ndarray:
        """Whether each row satisfies each path position: shape (rows, leaves, depth)."""
        xv = x[:, self.feat]
        le = xv <= self.thr[None, :, :]
        cat_idx = np.clip(np.nan_to_num(xv, nan=0.0), 0, 62).astype(np.int64)
        in_left = ((self.catmask[None, :, :] >> cat_idx) & 1).astype(bool)
        goes_left = np.where(self.is_cat[None, :, :], in_left, le)
        return np.where(self.valid[None, :, :], goes_left == self.left[None, :, :], True)

    def tree_outputs(self, x: np.ndarray) -> np.ndarray:
        """Weighted output of each tree for each row: shape (rows, trees)."""
        reach = self._conditions(x).all(axis=2)
        out = np.zeros((x.shape[0], self.n_trees))
        contrib = reach * (self.value * self.tree_weights[self.tree])[None, :]
        for t_idx in range(x.shape[0]):
            out[t_idx] = np.bincount(self.tree, weights=contrib[t_idx], minlength=self.n_trees)
        return out

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Exact path-dependent Shapley values: shape (rows, n_features)."""
        out = np.zeros((len(x), self.n_features + 1))
        flat_feat = self.slot_feat.ravel()
        if self.depth <= TABLE_DEPTH:
            table, splits, groups, places = self._tables
            goes_left = np.where(self.is_cat.ravel()[splits], self._in_left(x, splits), x[:, self.feat.ravel()[splits]] <= self.thr.ravel()[splits])
            holds = np.concatenate([goes_left, ~goes_left, np.ones((len(x), 1), bool)], axis=1)
            holds = holds[:, groups].all(axis=2).astype(np.uint8)
            for r, own in enumerate(holds):
                pattern = np.arange(len(self.value)) << self.depth
                for u in range(self.depth):
                    pattern += own[places[:, u]].astype(np.int64) << u
                out[r] = np.bincount(flat_feat, weights=table[pattern].ravel(), minlength=self.n_features + 1)
            return out[:, : self.n_features]
        cond = self._conditions(x).astype(float)
        # p: the row follows every split on the slot's feature.
        p, leaves = np.ones(cond.shape), np.arange(len(self.value))
        for i in range(self.depth):
            p[:, leaves, self.slot[:, i]] *= cond[:, :, i]
        for r, phi in enumerate(self._shapley(p)):
            out[r] = np.bincount(flat_feat, weights=phi.ravel(), minlength=self.n_features + 1)
        return out[:, : self.n_features]

    def _in_left(self, x: np.ndarray, splits: np.ndarray) -> np.ndarray:
        category = np.clip(np.nan_to_num(x[:, self.feat.ravel()[splits]], nan=0.0), 0, 62).astype(np.int64)
        return ((self.catmask.ravel()[splits] >> category) & 1).astype(bool)

    def _shapley(self, p: np.ndarray) -> np.ndarray:
        """Contribution of each leaf's slots when the row follows (1) or leaves (0) their splits."""
        n, n_leaves, d = p.shape
        z, rows = np.ones((n_leaves, d)), np.arange(n_leaves)  # cover share by slot
        for i in range(d):
            z[rows, self.slot[:, i]] *= self.frac[:, i]
        weights = np.array([math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d) for s in range(d)])
        v = (self.value * self.tree_weights[self.tree])[None, :]
        phi = np.zeros((n, n_leaves, d))
        for u in range(d):
            coef = np.zeros((d, n, n_leaves))
            coef[0] = 1.0
            for k in range(d):
                if k == u:
                    continue
                pk, zk = p[:, :, k], z[None, :, k]
                shifted = np.concatenate([np.zeros((1, n, n_leaves)), coef[:-1] * pk[None]], axis=0)
                coef = coef * zk[None] + shifted
            total = np.tensordot(weights, coef, axes=1)
            phi[:, :, u] = v * (p[:, :, u] - z[None, :, u]) * total
        return phi

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What rows need to look their contributions up, since a leaf gives rows that follow the same slots the same.

        The contributions by leaf and pattern of followed slots; one position of each
        different split; the different groups of splits that a slot asks for; and each
        slot's group. Groups count splits going left, then right, then one that always holds.
        """
        n_leaves, d = self.feat.shape
        patterns = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1
        table = np.empty((n_leaves, 1 << d, d))
        for i, pattern in enumerate(patterns.astype(float)):
            table[:, i] = self._shapley(np.broadcast_to(pattern, (1, n_leaves, d)))[0]
        kinds = np.stack([self.feat.ravel(), self.is_cat.ravel(), self.thr.ravel().view(np.int64), self.catmask.ravel()], axis=1)
        _, splits, which = np.unique(kinds, axis=0, return_index=True, return_inverse=True)
        always = 2 * len(splits)
        asked = np.where(self.valid, which.reshape(n_leaves, d) + np.where(self.left, 0, len(splits)), always)
        by_slot, leaves = np.full((n_leaves, d, d), always), np.arange(n_leaves)
        for i in range(d):
            by_slot[leaves, self.slot[:, i], i] = asked[:, i]
        groups, places = np.unique(np.sort(by_slot.reshape(-1, d), axis=1), axis=0, return_inverse=True)
        return table.reshape(-1, d), splits, groups, places.reshape(n_leaves, d)


def _paths(nodes: pd.DataFrame) -> list[list[tuple]]:
    """Root-to-leaf paths of one tree as lists of (node, went_left, child) plus the leaf."""
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}
    out = []
    stack = [(0, [])]
    while stack:
        nid, path = stack.pop()
        node = by_id[nid]
        if int(node.leftChild) < 0:
            out.append((path, node))
            continue
        stack.append((int(node.rightChild), path + [(node, False, by_id[int(node.rightChild)])]))
        stack.append((int(node.leftChild), path + [(node, True, by_id[int(node.leftChild)])]))
    return out


def ensemble_from_nodes(nodes: pd.DataFrame, tree_weights: list[float], n_features: int) -> Ensemble:
    """Build the path arrays from a node table (``treeID`` plus MLlib node fields)."""
    leaves = []
    for tree_id, group in nodes.groupby("treeID", sort=True):
        for path, leaf in _paths(group):
            leaves.append((int(tree_id), path, leaf))
    depth = max(1, max(len(p) for _, p, _ in leaves))
    n_leaves = len(leaves)
    feat = np.zeros((n_leaves, depth), dtype=np.int64)
    is_cat = np.zeros((n_leaves, depth), dtype=bool)
    thr = np.zeros((n_leaves, depth))
    catmask = np.zeros((n_leaves, depth), dtype=np.int64)
    left = np.zeros((n_leaves, depth), dtype=bool)
    valid = np.zeros((n_leaves, depth), dtype=bool)
    frac = np.ones((n_leaves, depth))
    slot = np.zeros((n_leaves, depth), dtype=np.int64)
    slot_feat = np.full((n_leaves, depth), n_features, dtype=np.int64)
    tree = np.zeros(n_leaves, dtype=np.int64)
    value = np.zeros(n_leaves)
    for li, (tree_id, path, leaf) in enumerate(leaves):
        tree[li] = tree_id
        value[li] = float(leaf.prediction)
        seen: dict[int, int] = {}
        for i, (node, went_left, child) in enumerate(path):
            f = int(node.featureIndex)
            feat[li, i] = f
            valid[li, i] = True
            left[li, i] = went_left
            cats = list(node.leftCategoriesOrThreshold)
            if int(node.numCategories) >= 0:
                if int(node.numCategories) > 62:
                    raise ValueError("categorical splits with more than 62 categories are not supported")
                is_cat[li, i] = True
                catmask[li, i] = sum(1 << int(c) for c in cats)
            else:
                thr[li, i] = float(cats[0])
            parent_cover = float(node.cover)
            frac[li, i] = float(child.cover) / parent_cover if parent_cover > 0 else 0.0
            if f not in seen:
                seen[f] = len(seen)
            slot[li, i] = seen[f]
            slot_feat[li, seen[f]] = f
        # Padding positions become their own feature-less slots (null players).
        nxt = len(seen)
        for i in range(len(path), depth):
            slot[li, i] = nxt
            nxt += 1
    return Ensemble(
        n_features=n_features, tree_weights=np.asarray(tree_weights, dtype=float), tree=tree, value=value,
        feat=feat, is_cat=is_cat, thr=thr, catmask=catmask, left=left, valid=valid, frac=frac, slot=slot,
        slot_feat=slot_feat,
    )


def read_ensemble(spark, model, n_features: int) -> Ensemble:
    """Read a fitted tree-ensemble model's nodes from its saved form.

    The model is written to a fresh folder under the shared folder and its
    node table read back; the table has one row per tree node, so it is
    bounded by the model's size.
    """
    target = scratch_dir(spark, "ensemble")
    model.write().save(target)
    nodes = (
        spark.read.parquet(f"{target}/data")
        .select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("prediction"),
            F.col("nodeData.impurityStats").getItem(0).alias("cover"),
            F.col("nodeData.leftChild").alias("leftChild"),
            F.col("nodeData.rightChild").alias("rightChild"),
            F.col("nodeData.split.featureIndex").alias("featureIndex"),
            F.col("nodeData.split.leftCategoriesOrThreshold").alias("leftCategoriesOrThreshold"),
            F.col("nodeData.split.numCategories").alias("numCategories"),
        )
        .toPandas()
    )
    return ensemble_from_nodes(nodes, list(model.treeWeights), n_features)


def _share(rows: DataFrame, ensemble: Ensemble):
    """Broadcast the ensemble as plain arrays, so executors need no copy of this package."""
    return rows.sparkSession.sparkContext.broadcast({f.name: getattr(ensemble, f.name) for f in fields(ensemble)})


def _chunks(pdf: pd.DataFrame, size: int = ROW_CHUNK):
    for start in range(0, len(pdf), size):
        yield pdf.iloc[start : start + size]


def staged_margins(rows: DataFrame, ensemble: Ensemble, stages: list[int], keep: list[str]) -> DataFrame:
    """Margin after the first ``k`` trees for each ``k`` in ``stages``: long rows ``(keep, n_trees, margin)``."""
    shared = _share(rows, ensemble)
    key_fields = [f for f in rows.select(*keep).schema.fields]
    schema = T.StructType(key_fields + [T.StructField("n_trees", T.IntegerType()), T.StructField("margin", T.DoubleType())])
    wanted = sorted(set(stages))

    def run(batches):
        ens = Ensemble(**shared.value)
        for pdf in batches:
            for part in _chunks(pdf):
                x = np.stack(part["_x"].to_numpy()).astype(float)
                cum = np.cumsum(ens.tree_outputs(x), axis=1)
                for k in wanted:
                    out = part[keep].copy()
                    out["n_trees"] = k
                    out["margin"] = cum[:, k - 1]
                    yield out

    return rows.select(*keep, vector_to_array("features").alias("_x")).mapInPandas(run, schema)


def shap_values(rows: DataFrame, ensemble: Ensemble, names: list[str], keep: list[str]) -> DataFrame:
    """Long rows ``(keep, feature, contribution)``: one per row and design slot."""
    shared = _share(rows, ensemble)
    key_fields = [f for f in rows.select(*keep).schema.fields]
    schema = T.StructType(
        key_fields + [T.StructField("feature", T.StringType()), T.StructField("contribution", T.DoubleType())]
    )
    labels = np.asarray(names, dtype=object)

    def run(batches):
        ens = Ensemble(**shared.value)
        for pdf in batches:
            for part in _chunks(pdf):
                x = np.stack(part["_x"].to_numpy()).astype(float)
                phi = ens.contributions(x)
                n, f = phi.shape
                out = part[keep].loc[part.index.repeat(f)].reset_index(drop=True)
                out["feature"] = np.tile(labels, n)
                out["contribution"] = phi.reshape(-1)
                yield out

    return rows.select(*keep, vector_to_array("features").alias("_x")).mapInPandas(run, schema)


def probability(margin: F.Column) -> F.Column:
    """Goal probability of a boosted-tree margin under MLlib's logistic loss."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))
