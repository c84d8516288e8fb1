"""Live scoring on Structured Streaming.

Polls of games in progress arrive as rows ``(snapshot_id, game_id,
polled_at, received_at, http_status, body)``, the body being the whole game
so far as JSON text.  A file stream of polls feeds ``foreachBatch``, which
reuses the batch operators on each micro-batch:

1. parse the body with the declared document schema and sort out unusable
   polls (HTTP errors, truncated JSON, invalid documents) to a quarantine;
2. derive shots, previous plays and geometry per poll (each poll is its own
   document: the operators are keyed by snapshot id while deriving, and the
   game id is restored afterwards);
3. keep each scorable shot the first time it appears: the shot table is the
   memory of the shots seen so far, and a batch writes a known shot again only
   where a late poll was received before the one it came from; score the new
   shots with a registry model and summarize the games touched.

Every sink is partitioned by ``batch_id``, each batch overwrites only its
own partition and remembers earlier batches only, so a batch
replayed after a failure rewrites the same rows instead of adding copies.
The stream's checkpoint lets a stopped query resume without gaps or repeats.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.functions import clock
from puckframe.operators import features, orientation, sequence
from puckframe.operators import plays as plays_ops
from puckframe.session import cut_lineage
from puckframe.sources import feeds, registry, schemas

HTTP_OK = 200
DOC_KEY = "game_id"


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each body and give the first reason a poll is unusable (NULL when usable)."""
    doc = F.from_json(
        "body", schemas.POLL_BODY_SCHEMA, {"columnNameOfCorruptRecord": schemas.CORRUPT_FIELD, "mode": "PERMISSIVE"}
    )
    parsed = polls.withColumn("doc", doc)
    # The parser skips text after a value, so the body is also read as one element of an array that ends behind it.
    elements = F.from_json(F.concat(F.lit("["), "body", F.lit(",0]")), "array<string>")
    one_object = (F.size(elements) == 2) & F.get(elements, F.lit(0)).startswith("{")
    reason = (
        F.when((F.col("http_status") != HTTP_OK) | F.col("body").isNull(), F.lit("http_error"))
        .when(
            F.col("doc").isNull() | ~F.coalesce(one_object, F.lit(False)),
            F.lit("bad_json"),
        )
        .otherwise(feeds.invalid_reason(F.col("doc")))
    )
    return parsed.withColumn("reason", reason)


def snapshot_quarantine(polls: DataFrame) -> DataFrame:
    """Unusable polls with the first reason; repeated polls each give a row."""
    return parse_polls(polls).where(F.col("reason").isNotNull()).select("snapshot_id", "game_id", "reason")


def poll_documents(parsed: DataFrame) -> DataFrame:
    """Usable polls in the shape of kept game documents, keyed by snapshot id.

    ``game_id`` holds the snapshot id so that the per-document operators
    treat each poll separately; ``live_game_id`` keeps the real game.
    """
    d = F.col("doc")
    live = d.getField("liveData")
    return parsed.where(F.col("reason").isNull()).select(
        F.col("snapshot_id").alias(DOC_KEY),
        F.col("game_id").alias("live_game_id"),
        "snapshot_id",
        "polled_at",
        "received_at",
        d.getField("gameData").getField("datetime").getField("dateTime").alias("start_text"),
        d.getField("gameData").getField("teams").getField("home").getField("triCode").alias("home_team"),
        d.getField("gameData").getField("teams").getField("away").getField("triCode").alias("away_team"),
        live.getField("linescore").getField("periods").alias("periods"),
        live.getField("linescore").getField("shootoutInfo").alias("shootout"),
        live.getField("plays").getField("currentPlay").getField("about").getField("goals").alias("final_goals"),
        live.getField("plays").getField("allPlays").alias("plays"),
    )


def _poll_meta(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(DOC_KEY).alias("_doc"), "live_game_id", "snapshot_id", "polled_at", "received_at")


def _restore_game(df: DataFrame, meta: DataFrame) -> DataFrame:
    """Swap the snapshot key back to the real game id and fix the season."""
    out = df.withColumnRenamed(DOC_KEY, "_doc").join(meta, "_doc", "inner").drop("_doc")
    out = out.withColumnRenamed("live_game_id", DOC_KEY)
    if "season" in out.columns:
        out = out.withColumn("season", clock.season_of(DOC_KEY))
    return out


def poll_shots(docs: DataFrame) -> DataFrame:
    """Located shots of every poll with previous play, rebound flag and per-poll geometry."""
    plays = plays_ops.flatten_plays(docs.drop("live_game_id", "snapshot_id", "polled_at", "received_at"))
    shots = features.shots_with_context(plays)
    shots = orientation.shot_geometry(shots, scope="game")
    return _restore_game(shots, _poll_meta(docs))


def first_appearances(candidates: DataFrame) -> DataFrame:
    """Per (game, play), the candidate from the first poll in stream order."""
    first = F.min_by(F.struct(*[c for c in candidates.columns]), F.struct("received_at", "snapshot_id"))
    return candidates.groupBy(DOC_KEY, "event_idx").agg(first.alias("r")).select("r.*")


NEW_SHOT_COLUMNS = [
    "game_id",
    "event_idx",
    "first_snapshot_id",
    "period",
    "period_time",
    "team_shot",
    "is_goal",
    "x_shot",
    "y_shot",
    "shot_type",
]

#: Columns of the shot table that tell which shots are known, and from which poll.
SEEN_SCHEMA = "game_id BIGINT, event_idx INT, first_snapshot_id BIGINT, received_at TIMESTAMP, batch_id BIGINT"


class LiveScorer:
    """Sinks and per-batch logic of the live scoring stream.

    ``root`` is a folder under the shared checkpoint location; the stream's
    own checkpoint, and every output live below it.
    """

    def __init__(self, root: str, model: dict | None = None, with_features: bool = False):
        self.root = root
        self.model = model
        self.with_features = with_features

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.path(name))

    def not_seen_before(self, shots: DataFrame, batch_id: int) -> DataFrame:
        """The shots that no earlier batch has written from a poll received before theirs."""
        known = shots.sparkSession.read.schema(SEEN_SCHEMA).parquet(self.path("new_shots")).where(F.col("batch_id") < batch_id)
        # Game ids grow with time, so these bounds skip the files of past games.
        games = shots.agg(F.min(DOC_KEY).alias("low"), F.max(DOC_KEY).alias("high")).first()
        known = known.where(F.col(DOC_KEY).between(games["low"], games["high"]))
        order = F.struct("received_at", "first_snapshot_id")
        firsts = known.groupBy(DOC_KEY, "event_idx").agg(F.min(order).alias("_seen"))
        joined = shots.join(firsts, [DOC_KEY, "event_idx"], "left")
        return joined.where(F.col("_seen").isNull() | (order < F.col("_seen"))).select(*shots.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_polls(batch).persist()
        try:
            self._write(
                parsed.where(F.col("reason").isNotNull()).select("snapshot_id", "game_id", "reason"),
                "snapshot_quarantine",
                batch_id,
            )
            docs = poll_documents(parsed)
            shots = poll_shots(docs).persist()
            candidates = sequence.scorable(shots).select(
                DOC_KEY, "event_idx", "snapshot_id", "received_at", "period", "period_time", "team_shot",
                "is_goal", "x_shot", "y_shot", "shot_type", "shot_distance", "shot_angle",
            )
            new = first_appearances(candidates).withColumnRenamed("snapshot_id", "first_snapshot_id")
            if batch_id > 0:
                new = self.not_seen_before(new, batch_id)
            self._write(new.select(*NEW_SHOT_COLUMNS, "received_at", "shot_distance", "shot_angle"), "new_shots", batch_id)
            if self.model is not None:
                xg = registry.logistic_score(self.model)
                scored = new.select(
                    DOC_KEY,
                    "event_idx",
                    "first_snapshot_id",
                    "received_at",
                    F.lit(self.model["model_name"]).alias("model_name"),
                    F.lit(self.model["version"]).alias("model_version"),
                    "shot_distance",
                    "shot_angle",
                    xg.alias("xg"),
                    "team_shot",
                    "is_goal",
                )
                self._write(scored, "scored_shots", batch_id)
            self._write(poll_summary(docs, shots), "poll_summary", batch_id)
            if self.with_features:
                self._write(newest_poll_features(docs), "shot_features", batch_id)
            shots.unpersist()
        finally:
            parsed.unpersist()

    def run(self, source: DataFrame, trigger_once: bool = True):
        """Run the stream over what is available now and wait for it to finish."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def first_shots(self, spark: SparkSession, name: str) -> DataFrame:
        """Each shot of a shot table once, from the poll that was received first.

        A shot is written again only when a late poll corrects it; its rows are
        settled here, however polls were grouped.
        """
        rows = self.table(spark, name).withColumnRenamed("first_snapshot_id", "snapshot_id")
        return first_appearances(rows).withColumnRenamed("snapshot_id", "first_snapshot_id")


def poll_summary(docs: DataFrame, shots: DataFrame) -> DataFrame:
    """Per poll: teams, period of the last play and clock of the last located shot."""
    last_play = F.element_at("plays", -1)
    meta = docs.select(
        F.col("live_game_id").alias(DOC_KEY),
        "snapshot_id",
        "polled_at",
        "received_at",
        "home_team",
        "away_team",
        last_play.getField("about").getField("period").alias("period"),
    )
    last_shot = shots.groupBy("snapshot_id").agg(
        F.max_by("period_time", "event_idx").alias("last_shot_time"),
        F.count("*").alias("n_shots"),
    )
    return meta.join(last_shot, "snapshot_id", "left")


def _stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file pattern."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def snapshot_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream of poll rows from Parquet files under ``path`` (a folder, a pattern or one file)."""
    reader = spark.readStream.schema(schemas.LIVE_SNAPSHOT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_stream_path(spark, path))


def scoreboard(summary: DataFrame, scored: DataFrame) -> DataFrame:
    """Per game and team: period, time left, cumulative xG, goals and difference."""
    newest = summary.groupBy(DOC_KEY).agg(
        F.max_by(
            F.struct("home_team", "away_team", "period", "last_shot_time"), F.struct("polled_at", "snapshot_id")
        ).alias("p")
    )
    teams = newest.select(
        DOC_KEY,
        F.col("p.period").alias("period"),
        clock.period_time_left(F.col("p.last_shot_time")).alias("time_left"),
        F.explode(
            F.array(
                F.struct(F.col("p.home_team").alias("team"), F.lit(True).alias("is_home")),
                F.struct(F.col("p.away_team").alias("team"), F.lit(False).alias("is_home")),
            )
        ).alias("t"),
    ).select(DOC_KEY, "t.team", "t.is_home", "period", "time_left")
    sums = scored.groupBy(DOC_KEY, F.col("team_shot").alias("team")).agg(
        F.sum("xg").alias("xg_raw"), F.count_if(F.col("is_goal")).alias("goals_raw")
    )
    out = teams.join(sums, [DOC_KEY, "team"], "left")
    xg = F.bround(F.coalesce(F.col("xg_raw"), F.lit(0.0)), 2)
    goals = F.coalesce(F.col("goals_raw"), F.lit(0)).cast("bigint")
    return out.select(
        DOC_KEY, "team", "is_home", "period", "time_left", xg.alias("xg"), goals.alias("goals"),
        (goals - xg).alias("diff"),
    )


def latest_shot(polls: DataFrame) -> DataFrame:
    """Last located shot and shot count per game from its newest usable poll (batch).

    All polls are parsed once to tell which are usable. Only the newest ones are
    parsed again, and stored, because several steps read them.
    """
    newest_ids = poll_documents(parse_polls(polls)).groupBy(F.col("live_game_id").alias("game_id")).agg(
        F.max_by("snapshot_id", F.struct("polled_at", "snapshot_id")).alias("snapshot_id")
    )
    newest = cut_lineage(poll_documents(parse_polls(polls.join(cut_lineage(newest_ids), ["game_id", "snapshot_id"], "left_semi"))))
    plays = plays_ops.flatten_plays(newest.drop("live_game_id", "snapshot_id", "polled_at", "received_at"))
    shots = _restore_game(plays_ops.shot_events(plays), _poll_meta(newest))
    agg = shots.groupBy(DOC_KEY).agg(
        F.count("*").alias("n_shots"),
        F.max_by(F.struct("event_idx", "period", "period_time", "team_shot", "is_goal"), "event_idx").alias("s"),
    )
    games = newest.select(F.col("live_game_id").alias(DOC_KEY), "snapshot_id")
    return games.join(agg, DOC_KEY, "left").select(
        DOC_KEY,
        "snapshot_id",
        F.coalesce(F.col("n_shots"), F.lit(0)).cast("bigint").alias("n_shots"),
        "s.event_idx",
        "s.period",
        "s.period_time",
        "s.team_shot",
        "s.is_goal",
    )


def newest_poll_features(docs: DataFrame) -> DataFrame:
    """The full shot feature table of the newest usable poll of each game in ``docs``."""
    newest_ids = docs.groupBy("live_game_id").agg(
        F.max_by("snapshot_id", F.struct("polled_at", "snapshot_id")).alias("snapshot_id")
    )
    newest = docs.join(newest_ids, ["live_game_id", "snapshot_id"], "left_semi")
    plays = plays_ops.flatten_plays(newest.drop("live_game_id", "snapshot_id", "polled_at", "received_at"))
    table = features.shot_features(features.tidy_shots(plays), scope="game")
    return _restore_game(table, _poll_meta(newest))
