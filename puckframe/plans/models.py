"""Model jobs: design rows, splits, expected-goal models, scores and importances.

Design rows are materialized once per job to the shared checkpoint folder
(``cut_lineage``), because every learner scans them many times and a lost
executor must not recompute the whole feature pipeline.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.operators import design as D
from puckframe.operators import evaluation, features, models
from puckframe.operators import plays as plays_ops
from puckframe.operators.boosting import Settings, grow_models
from puckframe.plans import common
from puckframe.session import cut_lineage, dataset_dir
from puckframe.sources import feeds

LOGISTIC_SETS = {
    "distance": ["shot_distance"],
    "angle": ["shot_angle"],
    "distance_angle": ["shot_distance", "shot_angle"],
}


def design_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 15-feature design rows with the goal label, materialized."""
    return cut_lineage(D.feature_table(common.shot_features(spark, data_dir)))


def encoded_rows(spark: SparkSession, data_dir: str):
    rows = design_rows(spark, data_dir)
    fitted = D.encoder().fit(rows)
    return D.encode(rows, fitted), fitted


def feature_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the design rows as CSV with a header and return them read back."""
    out = dataset_dir(spark, data_dir, "exports", "feature_set")
    D.export_csv(D.feature_table(common.shot_features(spark, data_dir)), out)
    return D.read_export(spark, out)


def one_hot_design(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, fitted = encoded_rows(spark, data_dir)
    store = models.ModelStore(dataset_dir(spark, data_dir, "models"))
    store.save(fitted, "design-encoder", "1")
    return D.as_array(encoded)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.holdout_split(design_rows(spark, data_dir)).select(*D.KEY, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stratified_split(design_rows(spark, data_dir)).select(*D.KEY, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stratified_folds(design_rows(spark, data_dir)).select(*D.KEY, "fold")


def season_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.season_holdout(design_rows(spark, data_dir)).select(*D.KEY, "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.standardize(D.stratified_split(design_rows(spark, data_dir)))


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    test = D.holdout_split(design_rows(spark, data_dir)).where(F.col("split") == "test")
    return D.baseline_scores(test)


def logistic_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three logistic models (distance, angle, both) scored on the holdout test rows."""
    split = cut_lineage(D.holdout_split(design_rows(spark, data_dir), test_fraction=0.25))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    parts = []
    for name, feats in LOGISTIC_SETS.items():
        model = models.fit_logistic(train, feats)
        parts.append(models.score(model, test).select(F.lit(name).alias("model"), *D.KEY, "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def boosted_split(spark: SparkSession, data_dir: str):
    encoded, fitted = encoded_rows(spark, data_dir)
    split = cut_lineage(D.holdout_split(encoded, test_fraction=0.2))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test"), fitted


def boosted_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default and tuned boosted trees, scored on the 80/20 holdout test rows."""
    train, test, _ = boosted_split(spark, data_dir)
    variants = {"default": models.BOOSTED_DEFAULT, "tuned": models.BOOSTED_TUNED}
    with ThreadPoolExecutor(len(variants)) as pool:
        fits = dict(zip(variants, pool.map(lambda params: models.fit_boosted(train, params), variants.values())))
    default, tuned = (models.score(fitted, test).select(F.lit(variant).alias("variant"), *D.KEY, "score") for variant, fitted in fits.items())
    return default.unionByName(tuned)


def _stratified_encoded(spark: SparkSession, data_dir: str):
    encoded, fitted = encoded_rows(spark, data_dir)
    split = cut_lineage(D.stratified_split(encoded))
    return split, fitted


def weighted_boosted_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _stratified_encoded(spark, data_dir)
    train = models.with_class_weights(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    return models.score(models.weighted_boosted().fit(train), test)


def forest_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _stratified_encoded(spark, data_dir)
    fitted = models.forest().fit(split.where(F.col("split") == "train"))
    return models.score(fitted, split.where(F.col("split") == "test"))


def tree_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _stratified_encoded(spark, data_dir)
    fitted = models.tree().fit(split.where(F.col("split") == "train"))
    return models.score(fitted, split.where(F.col("split") == "test"))


def _network(spark: SparkSession, data_dir: str):
    split, _ = _stratified_encoded(spark, data_dir)
    rows, n_in = models.standardized_inputs(split)
    rows = cut_lineage(rows.select(*D.KEY, "x", "label", "split"))
    weights, history = models.train_network(rows, n_in)
    return rows, weights, history, n_in


def neural_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, weights, _, n_in = _network(spark, data_dir)
    test = rows.where(F.col("split") == "test")
    return models.network_scores(test, weights, n_in, D.KEY)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history, _ = _network(spark, data_dir)
    return spark.createDataFrame(
        [(h["epoch"], h["train_loss"], h["val_loss"], h["train_accuracy"], h["val_accuracy"]) for h in history],
        "epoch int, train_loss double, val_loss double, train_accuracy double, val_accuracy double",
    )


def model_roundtrip(spark: SparkSession, data_dir: str, name: str = "xg-boosted-tuned", version: str = "local-1") -> DataFrame:
    """Fit the tuned boosted pipeline (encoder included) on the holdout's train rows, store it, reload it and score every row."""
    rows = design_rows(spark, data_dir)
    train = D.holdout_split(rows, test_fraction=0.2).where(F.col("split") == "train").drop("split")
    encoder = D.encoder().fit(train)
    fitted = PipelineModel([*encoder.stages, models.fit_boosted(D.encode(train, encoder))])
    store = models.ModelStore(dataset_dir(spark, data_dir, "models"))
    store.save(fitted, name, version)
    reloaded = store.load(name, version)
    before = models.score(fitted, rows).withColumnRenamed("score", "score_before")
    after = models.score(reloaded, rows).withColumnRenamed("score", "score_after")
    return before.join(after, D.KEY, "inner")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance per design slot for the boosted, weighted boosted, forest and tree models."""
    split, fitted = _stratified_encoded(spark, data_dir)
    names = D.slot_names(fitted)
    train = split.where(F.col("split") == "train")
    holdout_train = D.holdout_split(split.drop("split"), test_fraction=0.2).where(F.col("split") == "train")
    fits = {
        "boosted": lambda: models.fit_boosted(holdout_train),
        "weighted_boosted": lambda: models.weighted_boosted().fit(models.with_class_weights(train)),
        "forest": lambda: models.forest().fit(train),
        "tree": lambda: models.tree().fit(train),
    }
    with ThreadPoolExecutor(len(fits)) as pool:
        fitted_models = dict(zip(fits, pool.map(lambda fit: fit(), fits.values())))
    rows = [(m, n, v) for m, fit in fitted_models.items() for n, v in models.feature_importances(fit, names)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def score_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every located shot with each registered, ready logistic model."""
    from puckframe.sources import registry

    shots = common.shots_with_geometry(spark, data_dir, "all")
    reg = common.table(spark, data_dir, "model_versions")
    return registry.score_with_logistic_models(shots, reg)


#: The tuned boosted model for ``grow_models``, scored on the rows of fold 1.
UNSEEN_TUNED = Settings(held_out=1, trees=600, depth=5, rate=0.02, row_share=0.6, column_share=0.8)


def compare_on_unseen_season(rows: DataFrame, boosted: Settings = UNSEEN_TUNED, epochs: int = models.NETWORK["epochs"]) -> DataFrame:
    """Fit every expected-goal model on the 'train' rows and measure it on each test split.

    Encoders, scalers and models see train rows only; a category that they never
    saw has a slot of its own. A split without rows has no metrics.
    """
    train, test = rows.where("split = 'train'"), rows.where("split LIKE 'test%'")
    fitted = D.encoder().fit(train)
    encoded = cut_lineage(D.encode(rows.where("split = 'train' OR split LIKE 'test%'"), fitted))
    keep = [*D.KEY, "split", D.LABEL]
    scores = {f"logistic_{name}": models.score(models.fit_logistic(train, columns), test, keep) for name, columns in LOGISTIC_SETS.items()}
    folds = encoded.withColumn("fold", F.when(F.col("split") == "train", 0).otherwise(1))
    grown = grow_models(folds, [boosted]).where("feature IS NULL").select(*D.KEY, "score")
    scores["boosted_tuned"] = encoded.select(*keep).join(grown, D.KEY)
    inputs, size = models.standardized_inputs(encoded)
    inputs = cut_lineage(inputs.select(*keep, "x", "label"))
    weights, _ = models.train_network(inputs.where("split = 'train'"), size, epochs=epochs)
    scores["neural"] = models.network_scores(inputs.where("split <> 'train'"), weights, size, keep)

    scored = None
    for name, part in scores.items():
        part = part.select(F.lit(name).alias("model"), "split", F.col(D.LABEL).alias("label"), "score")
        scored = part if scored is None else scored.unionByName(part)
    scored, by = cut_lineage(scored), ["model", "split"]
    correct = (F.col("score") > 0.5).cast("int") == F.col("label")
    counts = scored.groupBy(*by).agg(F.count("*").alias("n"), F.sum("label").cast("bigint").alias("goals"), F.avg(correct.cast("double")).alias("accuracy"))
    wanted = rows.sparkSession.createDataFrame([(m, s) for m in scores for s in ("test_regular", "test_playoff")], "model string, split string")
    joined = wanted.join(counts, by, "left").join(evaluation.roc_auc(scored, by), by, "left").join(evaluation.log_loss(scored, by).drop("n"), by, "left")
    return joined.select(*by, F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), F.coalesce("goals", F.lit(0).cast("bigint")).alias("goals"), "accuracy", "auc", "log_loss")


def unseen_season_rows(spark: SparkSession, data_dir: str, test_season: int = 2020) -> DataFrame:
    """Design rows of regular season and playoffs, split by season."""
    plays = cut_lineage(plays_ops.flatten_plays(feeds.kept_games(common.all_game_documents(spark, data_dir))))
    shots = features.shot_features(features.tidy_shots(plays))
    return cut_lineage(D.season_holdout(D.feature_table(shots), test_season))


def unseen_season_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final test of the expected-goal models on a season that they never saw."""
    return compare_on_unseen_season(unseen_season_rows(spark, data_dir))
