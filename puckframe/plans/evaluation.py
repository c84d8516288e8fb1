"""Jobs over the live scorer's prediction log: compaction, team xG and model evaluation.

The scored rows of every evaluation are the current (latest) score per shot
and model, matched to plays of kept games; the label is 1 when the play is
a goal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.operators import evaluation, orientation, players, predictions
from puckframe.operators import plays as plays_ops
from puckframe.plans import common
from puckframe.session import cut_lineage, dataset_dir, path_exists
from puckframe.sources import registry

PLAYER_MODEL = ("xg-logistic-distance-angle", "1.1.0")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.table(spark, data_dir, "prediction_log")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per shot and model with its play and label, materialized once.

    Every evaluation reads these rows in more than one branch (class totals
    and running counts, percentiles and bands), so they are written to the
    shared folder first and the game documents are read a single time.
    """
    current = predictions.compact_predictions(_log(spark, data_dir))
    return cut_lineage(predictions.scored_plays(current, common.plays(spark, data_dir)))


def prediction_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the keyed current-scores table and return the new snapshot."""
    table_dir = dataset_dir(spark, data_dir, "warehouse", "current_scores")
    return predictions.upsert_current_scores(spark, _log(spark, data_dir), table_dir)


def prediction_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.prediction_log_summary(_log(spark, data_dir))


def team_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.team_xg(scored_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(scored_rows(spark, data_dir))


def accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy_f1(evaluation.confusion_matrix(scored_rows(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(evaluation.confusion_matrix(scored_rows(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(scored_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(scored_rows(spark, data_dir))


def goal_rate_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.goal_rate_by_percentile(scored_rows(spark, data_dir))


def cumulative_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cumulative_goals(scored_rows(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    return evaluation.calibration_curve(scored_rows(spark, data_dir), n_bins=n_bins)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_curve(scored_rows(spark, data_dir), n_bins=40)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.log_loss(scored_rows(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str, run: str = "prediction-log") -> DataFrame:
    """Append the run's metrics to the metrics table (replacing an earlier copy of the run)."""
    table_dir = dataset_dir(spark, data_dir, "warehouse", "run_metrics")
    metrics = evaluation.metrics_long(scored_rows(spark, data_dir), run)
    evaluation.write_run_metrics(metrics, table_dir)
    stored = spark.read.schema(metrics.schema).parquet(table_dir)  # else a run named 001 is read as a number
    return stored.where(stored.run == run).select("run", "model_name", "model_version", "metric", "value")


def store_scored_shots(spark: SparkSession, data_dir: str, path: str, model: tuple[str, str] = PLAYER_MODEL) -> None:
    """Score all located shots with a registered logistic model and store them by season, with their players."""
    shots = plays_ops.shot_events(common.plays(spark, data_dir), keep=["players"])
    shots = cut_lineage(shots.withColumn("roles", players.players_in_roles(F.col("players"))).drop("players"))
    fitting = [m for m in registry.ready_logistic_models(common.table(spark, data_dir, "model_versions")) if (m["model_name"], m["version"]) == model]
    score = registry.logistic_score(fitting[0]) if fitting else F.lit(None).cast("double")  # an unknown model scores nothing
    scored = orientation.shot_geometry(shots, scope="all").withColumn("score", score).where("score IS NOT NULL")
    scored = scored.select("season", "game_id", "event_idx", "team_shot", "is_goal", "score", "roles").hint("rebalance", "season")
    scored.write.mode("overwrite").partitionBy("season").parquet(path)


def player_xg(spark: SparkSession, data_dir: str, season: int | None = None, team_shot: str | None = None, model: tuple[str, str] = PLAYER_MODEL) -> DataFrame:
    """Goals against expected goals for every shooter and goalie.

    Without a season, all shots are scored and stored anew. With one, only that
    season's stored shots are read; they are stored first if no run has done so.
    ``team_shot`` keeps the shots of one team.
    """
    path = dataset_dir(spark, data_dir, "warehouse", "scored_shots", "-".join(model))
    if season is None or not path_exists(spark, path):
        store_scored_shots(spark, data_dir, path, model)
    schema = "game_id BIGINT, event_idx INT, team_shot STRING, is_goal BOOLEAN, score DOUBLE, roles ARRAY<STRUCT<role: STRING, player_id: BIGINT, player_name: STRING>>, season INT"
    scored = spark.read.schema(schema).parquet(path)
    if season is not None:
        scored = scored.where(F.col("season") == season)
    if team_shot is not None:
        scored = scored.where(F.col("team_shot") == team_shot)
    return players.player_totals(scored)
