"""Inputs shared by the jobs: kept games, plays and shots read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from puckframe.operators import features, orientation
from puckframe.operators import plays as plays_ops
from puckframe.session import cut_lineage, read_table, table_path
from puckframe.sources import feeds


def game_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored game documents with the declared nested schema."""
    return feeds.read_game_feeds(spark, table_path(data_dir, "game_feeds"))


def all_game_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents of the regular seasons and of the playoffs kept apart."""
    return game_documents(spark, data_dir).unionByName(feeds.read_game_feeds(spark, table_path(data_dir, "playoff_feeds")))


def kept_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.kept_games(game_documents(spark, data_dir))


def game_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept games without their plays."""
    return feeds.kept_games(game_documents(spark, data_dir), with_plays=False)


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_ops.flatten_plays(kept_games(spark, data_dir))


def shared_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays materialized once to the shared folder.

    For jobs that read the plays in several branches (penalties, goals,
    shots): the documents are read, de-duplicated and exploded once, and
    each branch reads only the play columns it uses.
    """
    return cut_lineage(plays(spark, data_dir))


def shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located shots and goals of kept games."""
    return plays_ops.shot_events(plays(spark, data_dir))


def shots_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.shots_with_context(plays(spark, data_dir))


def shots_with_geometry(spark: SparkSession, data_dir: str, scope: str = "all") -> DataFrame:
    """Shots with net side, distance and angle.

    The whole-input orientation check reads the shots twice (its aggregate,
    then every row), so the shots are materialized once first and the game
    documents are read and de-duplicated a single time.
    """
    base = shots(spark, data_dir)
    if scope == "all":
        base = cut_lineage(base)
    return orientation.shot_geometry(base, scope=scope)


def tidy_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tidy_shots(shared_plays(spark, data_dir))


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.shot_features(tidy_shots(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
