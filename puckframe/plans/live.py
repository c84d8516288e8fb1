"""Live jobs: poll quarantine, latest shot, and the streaming scorer's outputs.

Each streaming job runs the live stream over the stored polls with an
``availableNow`` trigger into a fresh folder under the shared checkpoint
location, then returns the table it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.plans import common
from puckframe.session import dataset_dir, scratch_dir, table_path
from puckframe.sources import registry
from puckframe.streaming import live

DEFAULT_MODEL = ("xg-logistic-distance-angle", "1.1.0")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("snapshot_id BIGINT, game_id BIGINT, polled_at TIMESTAMP, received_at TIMESTAMP, "
                             "http_status INT, body STRING").parquet(table_path(data_dir, "live_snapshots"))


def _run(spark: SparkSession, data_dir: str, with_model: bool = False, with_features: bool = False) -> live.LiveScorer:
    model = None
    if with_model:
        model = registry.find_model(common.table(spark, data_dir, "model_versions"), *DEFAULT_MODEL)
    scorer = live.LiveScorer(scratch_dir(spark, "live"), model=model, with_features=with_features)
    scorer.run(live.snapshot_stream(spark, table_path(data_dir, "live_snapshots")))
    return scorer


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.snapshot_quarantine(_polls(spark, data_dir))


def latest_shot(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.latest_shot(_polls(spark, data_dir))


def stream_new_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = _run(spark, data_dir)
    return scorer.first_shots(spark, "new_shots").select(*live.NEW_SHOT_COLUMNS)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = _run(spark, data_dir, with_model=True)
    return scorer.first_shots(spark, "scored_shots").select(
        "game_id", "event_idx", "model_name", "model_version", "shot_distance", "shot_angle", "xg"
    )


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = _run(spark, data_dir, with_model=True)
    return live.scoreboard(scorer.table(spark, "poll_summary"), scorer.first_shots(spark, "scored_shots"))


def stream_shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shot features of each game's newest poll across all batches of the stream."""
    scorer = _run(spark, data_dir, with_features=True)
    table = scorer.table(spark, "shot_features")
    newest = table.groupBy("game_id").agg(
        F.max_by("snapshot_id", F.struct("polled_at", "snapshot_id")).alias("snapshot_id")
    )
    return table.join(newest, ["game_id", "snapshot_id"], "left_semi").drop("batch_id")


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay model-switch requests and log each change or refusal."""
    log = registry.replay_model_switches(
        common.table(spark, data_dir, "model_requests"), common.table(spark, data_dir, "model_versions")
    )
    out = dataset_dir(spark, data_dir, "warehouse", "model_switch_log")
    log.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
