"""The model registry: ready models, logistic coefficients and model switches.

The registry holds one row per registered model version; logistic versions
carry their feature names, coefficients and intercept.  Scoring with them
is a Column expression per model, so shots are scored in one pass over the
shot table without any join.  The registry itself is small (one row per
registered version); reading its ready logistic rows on the driver to build
those expressions is the same as reading a configuration file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckframe.operators.ranking import last_so_far

READY = "READY"


def ready_logistic_models(registry: DataFrame) -> list[dict]:
    """Ready versions with features, coefficients and an intercept, as dicts."""
    rows = (
        registry.where(
            (F.col("status") == READY)
            & F.col("features").isNotNull()
            & F.col("coefficients").isNotNull()
            & F.col("intercept").isNotNull()
        )
        .select("workspace", "model_name", "version", "features", "coefficients", "intercept")
        .orderBy("model_name", "version")
        .collect()
    )
    return [r.asDict() for r in rows]


def logistic_score(model: dict) -> Column:
    """``1 / (1 + exp(-(b + sum w_i x_i)))``; NULL when a used feature is NULL."""
    margin = F.lit(float(model["intercept"]))
    for name, coef in zip(model["features"], model["coefficients"]):
        margin = margin + F.lit(float(coef)) * F.col(name).cast("double")
    return 1.0 / (1.0 + F.exp(-margin))


def score_with_logistic_models(shots: DataFrame, registry: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per shot and ready logistic model with its score and 0/1 prediction."""
    chosen = ready_logistic_models(registry)
    if not chosen:
        schema = "game_id bigint, event_idx int, model_name string, model_version string, score double, prediction int"
        return shots.sparkSession.createDataFrame([], schema)
    per_model = F.array(
        *[
            F.struct(
                F.lit(m["model_name"]).alias("model_name"),
                F.lit(m["version"]).alias("model_version"),
                logistic_score(m).alias("score"),
            )
            for m in chosen
        ]
    )
    out = shots.select("game_id", "event_idx", F.explode(per_model).alias("m")).select(
        "game_id", "event_idx", "m.model_name", "m.model_version", "m.score"
    )
    return out.withColumn("prediction", F.when(F.col("score").isNotNull(), (F.col("score") > threshold).cast("int")))


def find_model(registry: DataFrame, model_name: str, version: str) -> dict:
    """The ready logistic model ``model_name`` at ``version``; raises when there is none."""
    for m in ready_logistic_models(registry):
        if m["model_name"] == model_name and m["version"] == version:
            return m
    raise LookupError(f"no ready logistic model {model_name} {version}")


def replay_model_switches(
    requests: DataFrame, registry: DataFrame, start_model: str = "xg-boosted-tuned"
) -> DataFrame:
    """Replay switch requests in time order, keeping the current model on a refusal.

    A request is accepted when (workspace, model_name, version) equal, exactly,
    one READY registry row.  The active model after a request is the last
    accepted request at or before it, else the start model at its earliest
    ready version.
    """
    ready = (
        registry.where(F.col("status") == READY)
        .groupBy("workspace", "model_name", "version")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") == 1)
        .select("workspace", "model_name", "version", F.lit(True).alias("_ok"))
    )
    # The registry side is one row per registered version.
    checked = requests.join(F.broadcast(ready), ["workspace", "model_name", "version"], "left").withColumn(
        "accepted", F.coalesce(F.col("_ok"), F.lit(False))
    )
    start = (
        registry.where((F.col("status") == READY) & (F.col("model_name") == start_model))
        .agg(F.min_by("version", F.struct("registered_at", "version")).alias("v"))
        .select(F.lit(start_model).alias("start_name"), F.col("v").alias("start_version"))
    )
    named = F.struct("model_name", "version")
    switched = checked.withColumn("_switch", F.when(F.col("accepted"), named))
    out = last_so_far(switched, "_switch", ["requested_at", "request_id"], "_active")
    start_name = start.select("start_name").scalar()
    start_version = start.select("start_version").scalar()
    return out.select(
        "request_id",
        "requested_at",
        "accepted",
        F.coalesce(F.col("_active.model_name"), start_name).alias("active_model_name"),
        F.coalesce(F.col("_active.version"), start_version).alias("active_version"),
    )
