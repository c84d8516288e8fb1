"""Game documents: read, validate, quarantine, keep one per game, write.

A stored document is one row with the nested game feed.  Invalid documents
(not-found payloads, games without plays, games without a first-period
home side) go to a quarantine table with the first rule they break.  Among
the valid documents of a game the latest stored one is kept.

The choice of the kept document is a ``groupBy(gamePk)`` with ``max_by``:
the aggregation is partial on the map side, so a game stored many times
still ships at most one candidate per map task across the shuffle.  The
kept table comes out hash-partitioned by ``game_id``, which the per-game
windows and joins downstream reuse without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.functions import clock
from puckframe.sources import schemas

NOT_FOUND_MESSAGE_NUMBER = 2


def read_game_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read stored game documents (Parquet) with the declared nested schema."""
    return spark.read.schema(schemas.STORED_DOCUMENT_SCHEMA).parquet(path)


def invalid_reason(doc: Column | None = None) -> Column:
    """First validation rule a document breaks, or NULL when it is valid.

    ``doc`` is a struct Column holding the document fields; by default the
    top-level columns of the row are used.
    """

    def field(name: str) -> Column:
        return doc.getField(name) if doc is not None else F.col(name)

    plays = field("liveData").getField("plays").getField("allPlays")
    periods = field("liveData").getField("linescore").getField("periods")
    return (
        F.when(
            F.coalesce(field("messageNumber") == NOT_FOUND_MESSAGE_NUMBER, F.lit(False))
            | field("gameData").isNull()
            | field("liveData").isNull(),
            F.lit("not_found"),
        )
        .when(plays.isNull() | (F.size(plays) <= 0), F.lit("no_plays"))
        .when(
            periods.isNull()
            | (F.size(periods) <= 0)
            | F.try_element_at(periods, F.lit(1)).getField("home").getField("rinkSide").isNull(),
            F.lit("no_rink_side"),
        )
    )


def feed_quarantine(docs: DataFrame) -> DataFrame:
    """Invalid documents with the first rule each breaks (one row per distinct case)."""
    return (
        docs.select(
            F.col("gamePk").alias("game_id"),
            "fetched_at",
            invalid_reason().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def _document_fields(with_plays: bool) -> Column:
    """The fields the jobs read from a document, as one struct."""
    live = F.col("liveData")
    plays = live.getField("plays").getField("allPlays")
    return F.struct(
        F.col("fetched_at"),
        F.col("gameData.datetime.dateTime").alias("start_text"),
        F.col("gameData.teams.home.triCode").alias("home_team"),
        F.col("gameData.teams.away.triCode").alias("away_team"),
        live.getField("linescore").getField("periods").alias("periods"),
        live.getField("linescore").getField("shootoutInfo").alias("shootout"),
        live.getField("plays").getField("currentPlay").getField("about").getField("goals").alias(
            "final_goals"
        ),
        F.size(plays).alias("n_plays"),
        *([plays.alias("plays")] if with_plays else []),
    )


def kept_games(docs: DataFrame, with_plays: bool = True) -> DataFrame:
    """One valid document per game: the one stored last.

    Identical copies of the same document count once.  Returns ``game_id``
    and the document fields used downstream (see :func:`_document_fields`).
    Jobs that only need header fields leave the play array out of the shuffle
    with ``with_plays=False``.
    """
    latest = (
        docs.where(invalid_reason().isNull())
        .groupBy(F.col("gamePk").alias("game_id"))
        .agg(F.max_by(_document_fields(with_plays), F.col("fetched_at")).alias("doc"))
    )
    return latest.select("game_id", "doc.*")


def game_header(kept: DataFrame) -> DataFrame:
    """The games table: ids split into parts, date, teams, play count."""
    return kept.select(
        "game_id",
        clock.season_of("game_id").alias("season"),
        clock.game_type_of("game_id").alias("game_type"),
        clock.game_number_of("game_id").alias("game_number"),
        clock.date_prefix("start_text").alias("game_date"),
        "home_team",
        "away_team",
        "n_plays",
        "fetched_at",
    )


def game_summary(kept: DataFrame) -> DataFrame:
    """Start time, teams, final score, regulation shots on goal and shootout."""
    first3 = F.slice(F.col("periods"), 1, 3)

    def sog(side: str) -> Column:
        return F.aggregate(
            first3,
            F.lit(0).cast("bigint"),
            lambda acc, p: acc + F.coalesce(p.getField(side).getField("shotsOnGoal"), F.lit(0)),
        )

    so = F.col("shootout")
    return kept.select(
        "game_id",
        clock.utc_timestamp("start_text").alias("start_time"),
        "home_team",
        "away_team",
        F.col("final_goals.home").alias("home_goals"),
        F.col("final_goals.away").alias("away_goals"),
        sog("home").alias("home_sog"),
        sog("away").alias("away_sog"),
        so.getField("home").getField("scores").alias("so_home_goals"),
        so.getField("home").getField("attempts").alias("so_home_attempts"),
        so.getField("away").getField("scores").alias("so_away_goals"),
        so.getField("away").getField("attempts").alias("so_away_attempts"),
    )


def season_catalog(games: DataFrame) -> DataFrame:
    """Kept games and teams seen per season and game type."""
    teams = F.explode(F.array("home_team", "away_team"))
    per_team = games.select("season", "game_type", "game_id", teams.alias("team"))
    team_sets = (
        per_team.where(F.col("team").isNotNull())
        .groupBy("season", "game_type")
        .agg(F.array_sort(F.collect_set("team")).alias("teams"))
    )
    counts = games.groupBy("season", "game_type").agg(F.count("*").alias("n_games"))
    return counts.join(team_sets, ["season", "game_type"], "left").select(
        "season",
        "game_type",
        "n_games",
        F.coalesce(F.col("teams"), F.array().cast("array<string>")).alias("teams"),
    )


def write_games(kept: DataFrame, plays: DataFrame, out_dir: str) -> None:
    """Write the games and plays tables partitioned by season and game type.

    Each run overwrites the previous output, so a rerun never doubles rows.
    Rows are gathered by season and game type before writing, and large seasons
    split again, so that tasks do not each leave a small file in every folder.
    """
    games = game_header(kept).hint("rebalance", "season", "game_type")
    games.write.mode("overwrite").partitionBy("season", "game_type").parquet(f"{out_dir}/games")
    (
        plays.withColumn("season", clock.season_of("game_id"))
        .withColumn("game_type", clock.game_type_of("game_id"))
        .hint("rebalance", "season", "game_type")
        .write.mode("overwrite")
        .partitionBy("season", "game_type")
        .parquet(f"{out_dir}/plays")
    )
