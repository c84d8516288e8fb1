"""Design rows for expected-goal models: features, encoding, splits and folds.

Every random choice is a hash of a seed and the row key
``(game_id, event_idx)``, so a split never depends on partitioning or on
the order rows arrive in, and a rerun reproduces it exactly.  Stratified
splits need exact per-label counts; their ranks come from the distributed
running totals in :mod:`puckframe.operators.ranking`, so no label's rows
are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckframe.operators.ranking import dense_rank_within

KEY = ["game_id", "event_idx"]
LABEL = "is_goal"
CATEGORICAL = ["shot_type", "last_event_type"]
BASE_FEATURES = ["shot_distance", "shot_angle"]
# The 15 extended features, in the order of the exported table.
EXTENDED_FEATURES = [
    "shot_distance",
    "shot_angle",
    "game_seconds",
    "period",
    "x_shot",
    "y_shot",
    "shot_type",
    "last_event_type",
    "x_last_event",
    "y_last_event",
    "time_from_last_event",
    "distance_from_last_event",
    "is_rebound",
    "change_in_shot_angle",
    "speed",
]
NUMERIC_FEATURES = [f for f in EXTENDED_FEATURES if f not in CATEGORICAL]
EXPORT_SCHEMA = (
    "game_id BIGINT, event_idx INT, shot_distance INT, shot_angle INT, game_seconds INT, period INT, "
    "x_shot DOUBLE, y_shot DOUBLE, shot_type STRING, last_event_type STRING, x_last_event DOUBLE, "
    "y_last_event DOUBLE, time_from_last_event INT, distance_from_last_event INT, is_rebound INT, "
    "change_in_shot_angle INT, speed INT, is_goal INT"
)
# Wide design: every numeric or boolean shot-feature column except the label.
WIDE_NUMERIC = [
    "season",
    "period",
    "x_shot",
    "y_shot",
    "empty_net",
    "home_goal",
    "away_goal",
    "is_rebound",
    "game_seconds",
    "x_last_event",
    "y_last_event",
    "time_from_last_event",
    "num_player_home",
    "num_player_away",
    "time_power_play",
    "shot_distance",
    "shot_angle",
    "change_in_shot_angle",
    "distance_from_last_event",
    "speed",
]

TWO_53 = float(2**53)


def uniform(seed: int, *cols: str) -> Column:
    """A value uniform on [0, 1) determined by ``seed`` and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(2**53)) / F.lit(TWO_53)).cast("double")


def feature_table(shot_features: DataFrame, features: list[str] = EXTENDED_FEATURES, required: list[str] | None = None) -> DataFrame:
    """Complete design rows: booleans as 0/1, rows with a missing numeric dropped.

    A missing category is kept; the encoder gives it its own slot. ``required``
    names the numerics that must be there, by default all of ``features``.
    """
    cols = [F.col(c).cast("int").alias(c) if c in ("is_rebound", "empty_net") else F.col(c) for c in features]
    out = shot_features.select(*KEY, *cols, F.col(LABEL).cast("int").alias(LABEL))
    numeric = [c for c in features if c not in CATEGORICAL]
    return out.na.drop(subset=numeric if required is None else required)


def export_csv(design: DataFrame, path: str) -> None:
    """Write design rows as CSV with a header row."""
    design.write.mode("overwrite").option("header", "true").csv(path)


def read_export(spark, path: str) -> DataFrame:
    """Read the exported CSV back with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMA).option("header", "true").csv(path)


def encoder(categorical: list[str] = CATEGORICAL, numeric: list[str] = NUMERIC_FEATURES) -> Pipeline:
    """Indicator slots per category (sorted by text) plus one for null or unseen, then numerics."""
    stages = []
    vecs = []
    for c in categorical:
        stages.append(
            StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
        )
        vecs.append(f"{c}_vec")
    if categorical:
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}_idx" for c in categorical], outputCols=vecs, dropLast=False, handleInvalid="error"
            )
        )
    stages.append(VectorAssembler(inputCols=vecs + numeric, outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)


def slot_names(model: PipelineModel, categorical: list[str] = CATEGORICAL, numeric: list[str] = NUMERIC_FEATURES) -> list[str]:
    """Names of the vector slots: ``column=value`` for categories, ``column=<other>`` for the extra slot."""
    names: list[str] = []
    indexers = [s for s in model.stages if hasattr(s, "labels")]
    for c, idx in zip(categorical, indexers):
        names += [f"{c}={v}" for v in idx.labels] + [f"{c}=<other>"]
    return names + list(numeric)


def encode(design: DataFrame, fitted: PipelineModel) -> DataFrame:
    """Apply a fitted encoder: ``features`` vector and a double ``label``."""
    return fitted.transform(design).select(
        *KEY, "features", F.col(LABEL).cast("double").alias("label"), *[c for c in design.columns if c not in KEY]
    )


def one_hot_design(design: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Fit the encoder on the design rows and return the encoded rows and the encoder."""
    fitted = encoder().fit(design)
    return encode(design, fitted), fitted


def holdout_split(design: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """'train' or 'test' per row, test with probability ``test_fraction``."""
    return design.withColumn(
        "split", F.when(uniform(seed, *KEY) < test_fraction, F.lit("test")).otherwise(F.lit("train"))
    )


def _label_ranks(design: DataFrame, seed: int) -> DataFrame:
    """Position of each row within its label in hash order (ties broken by key)."""
    keyed = design.withColumn("_u", uniform(seed, *KEY))
    ranked = dense_rank_within(
        keyed, [LABEL], [F.col("_u"), F.col("game_id"), F.col("event_idx")], ["_u", "game_id", "event_idx"]
    )
    sizes = design.groupBy(LABEL).agg(F.count("*").alias("_n"))
    # One row per label value: a two-row table.
    return ranked.join(F.broadcast(sizes), LABEL).drop("_u")


def stratified_split(
    design: DataFrame, seed: int = 42, test_share: float = 0.2, validation_share: float = 0.1
) -> DataFrame:
    """Within each label: ``test_share`` of rows to 'test', then ``validation_share`` of the rest to 'validation'."""
    ranked = _label_ranks(design, seed)
    n_test = F.bround(F.col("_n") * test_share)
    n_val = F.bround((F.col("_n") - n_test) * validation_share)
    split = (
        F.when(F.col("_rank") <= n_test, F.lit("test"))
        .when(F.col("_rank") <= n_test + n_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn("split", split).drop("_rank", "_n")


def stratified_folds(design: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 per row; within each label fold sizes differ by at most one."""
    ranked = _label_ranks(design, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_n")


def season_holdout(design: DataFrame, test_season: int = 2020) -> DataFrame:
    """Train on earlier seasons; test on the test season's regular season and playoffs separately."""
    season = F.floor(F.col("game_id") / 1000000)
    game_type = F.pmod(F.floor(F.col("game_id") / 10000), F.lit(100))
    split = (
        F.when(season < test_season, F.lit("train"))
        .when((season == test_season) & (game_type == 2), F.lit("test_regular"))
        .when((season == test_season) & (game_type == 3), F.lit("test_playoff"))
        .otherwise(F.lit("unused"))
    )
    return design.withColumn("split", split)


def standardize(split_design: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Long-form z-scores with the training rows' mean and population deviation."""
    long = split_design.select(
        *KEY,
        "split",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
        ).alias("p"),
    ).select(*KEY, "split", "p.feature", "p.v")
    stats = (
        long.where(F.col("split") == "train")
        .groupBy("feature")
        .agg(F.avg("v").alias("mu"), F.stddev_pop("v").alias("sd"))
    )
    # One row per feature.
    out = long.join(F.broadcast(stats), "feature", "left")
    z = F.when(F.col("sd") > 0, (F.col("v") - F.col("mu")) / F.col("sd")).otherwise(F.col("v") - F.col("mu"))
    return out.select(*KEY, "feature", z.alias("z"))


def baseline_scores(test_rows: DataFrame, seed: int = 7) -> DataFrame:
    """Uniform random and constant-zero reference scores for test rows."""
    return test_rows.select(
        *KEY, uniform(seed, *KEY).alias("random_score"), F.lit(0.0).alias("constant_score")
    )


def as_array(encoded: DataFrame) -> DataFrame:
    """The encoded features as ``array<double>`` for export."""
    return encoded.select(*KEY, vector_to_array("features").alias("features"), "label")
