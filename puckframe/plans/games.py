"""Jobs over game documents: ingest, quarantine, plays, shots and shot context.

Each job takes ``(spark, data_dir)``, reads the stored tables it needs from
``data_dir`` and returns one DataFrame.  Jobs that must leave a durable
table write it under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.operators import features, orientation, penalties, sequence
from puckframe.operators import plays as plays_ops
from puckframe.plans import common
from puckframe.session import cut_lineage, dataset_dir, table_path
from puckframe.sources import archive, exports, feeds, fetch, game_ids


def ingest_game_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate documents, keep the latest valid one per game, write games and plays.

    Writes ``games`` and ``plays`` partitioned by season and game type and
    ``feed_quarantine`` under the shared folder; a rerun overwrites them.
    Returns the games table read back from storage.
    """
    docs = common.game_documents(spark, data_dir)
    out = dataset_dir(spark, data_dir, "warehouse")
    feeds.feed_quarantine(docs).write.mode("overwrite").parquet(f"{out}/feed_quarantine")
    kept = feeds.kept_games(docs)
    feeds.write_games(kept, plays_ops.flatten_plays(kept).select(*plays_ops.PLAY_COLUMNS), out)
    return spark.read.parquet(f"{out}/games").select(
        "game_id",
        "season",
        "game_type",
        "game_number",
        "game_date",
        "home_team",
        "away_team",
        "n_plays",
        "fetched_at",
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_quarantine(common.game_documents(spark, data_dir))


def flatten_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.plays(spark, data_dir).select(*plays_ops.PLAY_COLUMNS)


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.game_summary(common.game_headers(spark, data_dir))


def season_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.season_catalog(feeds.game_header(common.game_headers(spark, data_dir)))


def missing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected game ids of every stored season that have no kept document."""
    docs = common.game_documents(spark, data_dir)
    kept = feeds.kept_games(docs, with_plays=False).select("game_id")
    seasons = docs.select(F.floor(F.col("gamePk") / 1000000).cast("int").alias("season"))
    return game_ids.missing_games(game_ids.expected_game_ids(seasons.distinct()), kept)


def fetch_feeds(spark: SparkSession, data_dir: str, url_template: str, ids: DataFrame | None = None) -> DataFrame:
    """Request one document per id (by default every missing game) and report each request.

    Returns ``game_id, url, status, body, error, attempts, fetched_at``; rows
    with status 200 carry the document, the rest say why there is none.
    Appending :func:`puckframe.sources.fetch.fetched_documents` of the result
    to the stored documents completes the next ingest.
    """
    wanted = missing_games(spark, data_dir).select("game_id") if ids is None else ids
    return fetch.fetch_documents(wanted, url_template)


def shot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.shots(spark, data_dir).select(*plays_ops.SHOT_COLUMNS)


def previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.shots_with_context(spark, data_dir).select(
        "game_id", "event_idx", *features.CONTEXT_COLUMNS
    )


def rebound_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.shots_with_context(spark, data_dir).select("game_id", "event_idx", "is_rebound")


def scorable_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.scorable(common.shots_with_context(spark, data_dir)).select(
        "game_id", "event_idx"
    )


def shot_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.shots_with_geometry(spark, data_dir, "all").select(
        "game_id", "event_idx", "net_side", "shot_distance", "shot_angle"
    )


def orient_shots_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.shots_with_geometry(spark, data_dir, "game").select(
        "game_id", "event_idx", "net_side", "shot_distance", "shot_angle"
    )


def orient_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return orientation.orient_per_game(common.shots(spark, data_dir))


def last_event_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.distance_and_speed(common.shots_with_context(spark, data_dir)).select(
        "game_id", "event_idx", "distance_from_last_event", "speed"
    )


def change_in_shot_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = orientation.shot_geometry(common.shots_with_context(spark, data_dir), scope="all")
    return features.change_in_shot_angle(shots).select(
        "game_id", "event_idx", "change_in_shot_angle"
    )


def penalty_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return penalties.penalty_intervals(common.shared_plays(spark, data_dir))


def skaters_on_ice(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = common.shared_plays(spark, data_dir)
    return penalties.skaters_on_ice(plays, penalties.penalty_intervals(plays))


def power_play_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = common.shared_plays(spark, data_dir)
    return penalties.power_play_clock(plays, penalties.penalty_intervals(plays))


def tidy_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidy shot table, written per season under the shared folder."""
    out = dataset_dir(spark, data_dir, "warehouse", "tidy_shots")
    common.tidy_shots(spark, data_dir).write.mode("overwrite").partitionBy("season").parquet(out)
    return spark.read.parquet(out)


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shot feature table, written per season under the shared folder."""
    out = dataset_dir(spark, data_dir, "warehouse", "shot_features")
    common.shot_features(spark, data_dir).write.mode("overwrite").partitionBy("season").parquet(
        out
    )
    return spark.read.parquet(out)


def basic_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic shot table, exported as CSV (coordinates as ``[x, y]`` text)."""
    table = features.basic_shots(common.shared_plays(spark, data_dir))
    out = dataset_dir(spark, data_dir, "exports", "basic_shots")
    (
        table.withColumns(
            {
                "goal_home_coordinates": F.to_json("goal_home_coordinates"),
                "coordinates": F.to_json("coordinates"),
            }
        )
        .write.mode("overwrite")
        .option("header", "true")
        .csv(out)
    )
    return table


def suspicious_goals(spark: SparkSession, data_dir: str, min_distance: int = 100) -> DataFrame:
    """Goals on a guarded net from over ``min_distance`` feet."""
    shots = common.shots_with_geometry(spark, data_dir, "all")
    return shots.where(
        F.col("is_goal") & ~F.col("empty_net") & (F.col("shot_distance") > min_distance)
    ).select(
        "game_id",
        "event_idx",
        "season",
        "team_shot",
        "period",
        "x_shot",
        "y_shot",
        "rink_side",
        "net_side",
        "shot_distance",
        "shooter",
        "goalie",
    )


def play_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = common.table(spark, data_dir, "prediction_log")
    return plays_ops.play_lookup(common.plays(spark, data_dir), keys)


def import_shot_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots of old CSV exports as one typed table.

    Lines that don't fit go to ``export_quarantine`` under the shared folder, with
    file name, line number and text; a rerun overwrites it.
    """
    latest = exports.latest_exports(common.table(spark, data_dir, "shot_exports"))
    lines = cut_lineage(exports.typed_lines(exports.export_lines(latest)))
    bad = lines.where("is_bad").select("file_name", "line_no", "line")
    bad.write.mode("overwrite").parquet(dataset_dir(spark, data_dir, "warehouse", "export_quarantine"))
    return lines.where("NOT is_bad").select(*exports.COLUMNS)


def archive_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw game documents as JSON by game type and season, and measure what the archive gives back."""
    docs = spark.read.parquet(table_path(data_dir, "game_feeds"))
    path = dataset_dir(spark, data_dir, "archive", "game_feeds")
    archive.archive_documents(docs, path)
    return archive.document_sizes(archive.restored_documents(spark, path, docs.schema))
