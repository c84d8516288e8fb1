"""Shot-map jobs: grid cells, team and league rates, excess and smoothed maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from puckframe.operators import shotmaps
from puckframe.plans import common
from puckframe.session import dataset_dir


def attack_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return shotmaps.attack_coordinates(common.shots(spark, data_dir)).select(
        "game_id",
        "event_idx",
        "x_att",
        "y_att",
        "goal_dist",
        "y_bin",
        "dist_bin",
        "y_mid",
        "goal_mid",
    )


def games_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return shotmaps.games_per_team(common.shots(spark, data_dir))


def league_shot_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = common.shots(spark, data_dir)
    return shotmaps.league_shot_rate(shotmaps.attack_coordinates(shots), shots)


def team_shot_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = common.shots(spark, data_dir)
    return shotmaps.team_shot_rate(
        shotmaps.attack_coordinates(shots), shotmaps.games_per_team(shots)
    )


def excess_shot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team minus league shot rate per cell; written partitioned by season.

    Returns the stored map, so later steps read it without recomputing.
    """
    table = shotmaps.excess_shot_map_from_shots(common.shots(spark, data_dir))
    out = dataset_dir(spark, data_dir, "warehouse", "excess_shot_map")
    table.write.mode("overwrite").partitionBy("season").parquet(out)
    return spark.read.parquet(out).select(
        "season",
        "team_shot",
        "y_mid",
        "goal_mid",
        "total",
        "games_per_team",
        "average_per_hour",
        "league_average",
        "raw_diff",
    )


def _excess(spark: SparkSession, data_dir: str) -> DataFrame:
    return shotmaps.excess_shot_map_from_shots(common.shots(spark, data_dir))


def smoothed_shot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return shotmaps.smoothed_shot_map(_excess(spark, data_dir))


def shot_map_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return shotmaps.shot_map_range(shotmaps.smoothed_shot_map(_excess(spark, data_dir)))


def shot_map_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return shotmaps.shot_map_matrix(shotmaps.smoothed_shot_map(_excess(spark, data_dir)))
