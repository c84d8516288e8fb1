"""Classifier evaluation over ``(group..., label, score)`` rows.

Each function takes scored rows with a 0/1 ``label`` and a ``score`` and
groups by ``group_cols`` (the model name and version by default), so the
same code evaluates logged predictions, fresh MLlib scores or fixed scores
in tests.

Curves and percentiles are exact.  They need positions in score order,
which come from :func:`puckframe.operators.ranking.running_totals` over the
distinct scores of each model, never from a window holding a whole model in
one task; the built-in exact ``percentile`` aggregate is avoided for the
same reason (it keeps every value of a group in one buffer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckframe.operators.ranking import running_totals

MODEL_KEY = ["model_name", "model_version"]
THRESHOLD = 0.5
CLIP = 1e-7


def with_prediction(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return scored.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def confusion_matrix(scored: DataFrame, group_cols: list[str] = MODEL_KEY, threshold: float = THRESHOLD) -> DataFrame:
    """Counts of (label, prediction) per group; all four pairs appear, empty ones with 0."""
    rows = with_prediction(scored.where(F.col("score").isNotNull()), threshold)
    counts = rows.groupBy(*group_cols, "label", "prediction").agg(F.count("*").alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction")) for a in (0, 1) for b in (0, 1)])
    groups = rows.select(*group_cols).distinct()
    dense = groups.select(*group_cols, F.explode(pairs).alias("p")).select(
        *group_cols, "p.label", "p.prediction"
    )
    return dense.join(counts, [*group_cols, "label", "prediction"], "left").select(
        *group_cols,
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def confusion_wide(cm: DataFrame, group_cols: list[str] = MODEL_KEY) -> DataFrame:
    """One row per group with tn, fp, fn, tp."""

    def cell(label: int, pred: int) -> Column:
        return F.sum(F.when((F.col("label") == label) & (F.col("prediction") == pred), F.col("n")).otherwise(0))

    return cm.groupBy(*group_cols).agg(
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def accuracy_f1(cm: DataFrame, group_cols: list[str] = MODEL_KEY) -> DataFrame:
    """Accuracy and goal-class F1 (0 when nothing is predicted or labelled positive)."""
    w = confusion_wide(cm, group_cols)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return w.select(
        *group_cols,
        n.cast("bigint").alias("n"),
        _ratio(F.col("tn") + F.col("tp"), n).alias("accuracy"),
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def classification_report(cm: DataFrame, group_cols: list[str] = MODEL_KEY) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted means."""
    w = confusion_wide(cm, group_cols)

    def metrics(correct: str, predicted: Column, actual: Column) -> tuple[Column, Column, Column]:
        p = _ratio(F.col(correct), predicted)
        r = _ratio(F.col(correct), actual)
        return p, r, _ratio(2 * p * r, p + r)

    p0, r0, f0 = metrics("tn", F.col("tn") + F.col("fn"), F.col("tn") + F.col("fp"))
    p1, r1, f1 = metrics("tp", F.col("tp") + F.col("fp"), F.col("tp") + F.col("fn"))
    s0 = F.col("tn") + F.col("fp")
    s1 = F.col("tp") + F.col("fn")
    total = s0 + s1

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    )
    return w.select(*group_cols, F.explode(rows).alias("r")).select(*group_cols, "r.*")


def _score_counts(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        scored.where(F.col("score").isNotNull())
        .groupBy(*group_cols, "score")
        .agg(F.sum("label").cast("double").alias("pos"), F.sum(1 - F.col("label")).cast("double").alias("neg"))
    )


def _class_totals(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        scored.where(F.col("score").isNotNull())
        .groupBy(*group_cols)
        .agg(F.sum("label").cast("double").alias("P"), F.sum(1 - F.col("label")).cast("double").alias("N"))
    )


def _descending_counts(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    counts = _score_counts(scored, group_cols)
    return running_totals(counts, group_cols, [F.col("score").desc()], ["score"], ["pos", "neg"])


def roc_curve(scored: DataFrame, group_cols: list[str] = MODEL_KEY) -> DataFrame:
    """False and true positive rates at every distinct score (groups with both labels)."""
    cum = _descending_counts(scored, group_cols)
    totals = _class_totals(scored, group_cols).where((F.col("P") > 0) & (F.col("N") > 0))
    # One row per model: a table bounded by the number of models.
    return cum.join(F.broadcast(totals), group_cols, "inner").select(
        *group_cols,
        F.col("score").alias("threshold"),
        (F.col("neg_cum") / F.col("N")).alias("fpr"),
        (F.col("pos_cum") / F.col("P")).alias("tpr"),
    )


def roc_auc(scored: DataFrame, group_cols: list[str] = MODEL_KEY) -> DataFrame:
    """Area under the ROC curve with ties counting half; NULL when a label is absent."""
    cum = _descending_counts(scored, group_cols)
    part = cum.groupBy(*group_cols).agg(
        F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") + 0.5 * F.col("pos"))).alias("area")
    )
    totals = _class_totals(scored, group_cols)
    return totals.join(part, group_cols, "left").select(
        *group_cols,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("area") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation as NumPy computes it (stable near both ends)."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (1 - t)).otherwise(a + diff * t)


def percentiles(scored: DataFrame, group_cols: list[str] = MODEL_KEY, ks: int = 100) -> DataFrame:
    """Exact percentiles P[0..ks] of ``score`` per group, linearly interpolated.

    Each distinct score knows the positions it covers in sorted order; it
    emits the values needed for the percentiles whose interpolation points
    fall in that span.  Returns ``(group..., k, value)``.
    """
    counts = (
        scored.where(F.col("score").isNotNull())
        .groupBy(*group_cols, "score")
        .agg(F.count("*").cast("double").alias("m"))
    )
    cum = running_totals(counts, group_cols, [F.col("score").asc()], ["score"], ["m"])
    sizes = counts.groupBy(*group_cols).agg(F.sum("m").cast("long").alias("n"))
    spans = cum.join(F.broadcast(sizes), group_cols, "inner").select(
        *group_cols,
        "score",
        "n",
        (F.col("m_cum") - F.col("m")).cast("long").alias("first"),
        (F.col("m_cum") - 1).cast("long").alias("last"),
    )
    n1 = F.col("n") - 1

    def lo_of(k: Column) -> Column:
        return F.floor(n1 * k / ks)

    def hi_of(k: Column) -> Column:
        return F.least(lo_of(k) + 1, n1)

    k_from = F.when(n1 == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.floor(F.lit(ks) * (F.col("first") - 1) / n1).cast("int"))
    )
    k_to = F.when(n1 == 0, F.lit(ks)).otherwise(
        F.least(F.lit(ks), F.ceil(F.lit(ks) * (F.col("last") + 1) / n1).cast("int"))
    )

    def covers(pos):
        return (pos >= F.col("first")) & (pos <= F.col("last"))

    needed = F.filter(
        F.sequence(k_from.cast("int"), k_to.cast("int")),
        lambda k: covers(lo_of(k)) | covers(hi_of(k)),
    )
    parts = spans.select(*group_cols, "score", "n", "first", "last", F.explode(needed).alias("k"))
    parts = parts.select(
        *group_cols,
        "k",
        "n",
        F.when(covers(lo_of(F.col("k"))), F.col("score")).alias("v_lo"),
        F.when(covers(hi_of(F.col("k"))), F.col("score")).alias("v_hi"),
    )
    per_k = parts.groupBy(*group_cols, "k", "n").agg(F.max("v_lo").alias("a"), F.max("v_hi").alias("b"))
    t = (F.pmod(n1 * F.col("k"), F.lit(ks)) / F.lit(float(ks))).cast("double")
    return per_k.select(*group_cols, F.col("k").cast("int").alias("k"), _lerp(F.col("a"), F.col("b"), t).alias("value"))


def _edge_arrays(pct: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group with ``edges``: the percentile values ordered by k."""
    return pct.groupBy(*group_cols).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "value"))), lambda x: x.getField("value")).alias(
            "edges"
        )
    )


def goal_rate_by_percentile(scored: DataFrame, group_cols: list[str] = MODEL_KEY, bands: int = 20) -> DataFrame:
    """Goal rate per band ``(P[5i], P[5i + 5]]`` of scores; the minimum is in no band."""
    step = 100 // bands
    edges = _edge_arrays(percentiles(scored, group_cols), group_cols)
    band_edges = edges.select(
        *group_cols,
        F.transform(F.sequence(F.lit(0), F.lit(bands)), lambda i: F.element_at("edges", i * step + 1)).alias("b"),
    )
    rows = scored.where(F.col("score").isNotNull()).join(F.broadcast(band_edges), group_cols, "inner")
    below = F.size(F.filter("b", lambda e: e < F.col("score")))
    counts = (
        rows.select(*group_cols, (below - 1).alias("band"), "label")
        .where(F.col("band") >= 0)
        .groupBy(*group_cols, "band")
        .agg(F.count("*").alias("n"), F.sum("label").alias("goals"))
    )
    dense = band_edges.select(*group_cols, "b", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    out = dense.join(counts, [*group_cols, "band"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    goals = F.coalesce(F.col("goals"), F.lit(0))
    return out.select(
        *group_cols,
        F.col("band").cast("int").alias("band"),
        F.element_at("b", F.col("band") + 1).alias("lower"),
        F.element_at("b", F.col("band") + 2).alias("upper"),
        n.alias("n"),
        F.when((n > 0) & (goals > 0), 100.0 * goals / n).otherwise(F.lit(0.0)).alias("goal_rate"),
    )


def cumulative_goals(scored: DataFrame, group_cols: list[str] = MODEL_KEY, points: int = 100) -> DataFrame:
    """Percent of all goals with score at or above each percentile P[i]; the last point is 0."""
    edges = _edge_arrays(percentiles(scored, group_cols), group_cols)
    goal_rows = scored.where(F.col("score").isNotNull() & (F.col("label") == 1))
    # m = number of the first ``points - 1`` percentile edges at or below the score.
    first_edges = edges.select(*group_cols, F.slice("edges", 1, points - 1).alias("e"))
    depth = F.size(F.filter("e", lambda e: e <= F.col("score")))
    hist = (
        goal_rows.join(F.broadcast(first_edges), group_cols, "inner")
        .groupBy(*group_cols, depth.alias("m"))
        .agg(F.count("*").alias("c"))
        .groupBy(*group_cols)
        .agg(F.collect_list(F.struct("m", "c")).alias("h"), F.sum("c").alias("total"))
    )
    per_model = edges.select(*group_cols).join(hist, group_cols, "left")
    i = F.col("percentile")
    captured = F.aggregate(
        F.filter(F.coalesce(F.col("h"), F.array().cast("array<struct<m:int,c:bigint>>")), lambda x: x.getField("m") > i),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x.getField("c"),
    )
    total = F.coalesce(F.col("total"), F.lit(0))
    return per_model.select(*group_cols, "h", "total", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("percentile")).select(
        *group_cols,
        F.col("percentile").cast("int").alias("percentile"),
        F.when((i < points - 1) & (total > 0), 100.0 * captured / total).otherwise(F.lit(0.0)).alias("cum_goal_pct"),
    )


def calibration_curve(scored: DataFrame, group_cols: list[str] = MODEL_KEY, n_bins: int = 10) -> DataFrame:
    """Mean score and goal share per uniform score bin; empty bins are omitted."""
    b = F.greatest(F.ceil(F.col("score") * n_bins), F.lit(1)).cast("int")
    return (
        scored.where(F.col("score").isNotNull())
        .groupBy(*group_cols, b.alias("bin"))
        .agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("goal_share"))
    )


def log_loss(scored: DataFrame, group_cols: list[str] = MODEL_KEY) -> DataFrame:
    """Binary cross-entropy with scores clipped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(F.col("score"), F.lit(CLIP)), F.lit(1 - CLIP))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return (
        scored.where(F.col("score").isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), F.avg(loss).alias("log_loss"))
    )


def metrics_long(scored: DataFrame, run: str, group_cols: list[str] = MODEL_KEY) -> DataFrame:
    """auc, accuracy, f1, log_loss and the four confusion counts as long rows."""
    cm = confusion_matrix(scored, group_cols)
    wide = (
        accuracy_f1(cm, group_cols)
        .join(roc_auc(scored, group_cols), group_cols, "left")
        .join(log_loss(scored, group_cols).drop("n"), group_cols, "left")
        .join(confusion_wide(cm, group_cols), group_cols, "left")
    )
    names = ["auc", "accuracy", "f1", "log_loss", "tn", "fp", "fn", "tp"]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])
    return wide.select(F.lit(run).alias("run"), *group_cols, F.explode(pairs).alias("p")).select(
        "run", *group_cols, "p.metric", "p.value"
    )


def write_run_metrics(metrics: DataFrame, table_dir: str) -> None:
    """Append a run's metric rows to the metrics table; rewriting a run replaces its rows."""
    (
        metrics.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .parquet(table_dir)
    )
