"""Expected game ids per season, and the ones still missing from the store.

A game id has 10 digits: season (4), game type (2: ``02`` regular season,
``03`` playoffs) and a 4-digit number.  Regular-season numbers run from 1
to the season's game count; playoff numbers are ``0`` + round + matchup +
game, with 8, 4, 2 and 1 matchups in rounds 1 to 4 and up to 7 games each.

Ids are generated with ``explode(sequence(...))`` next to each season row,
so the work is spread over the seasons and nothing is built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regular-season games per season: 1230 up to the 2016 season, 1271 after.
SHORT_SEASON_LAST = 2016
SHORT_SEASON_GAMES = 1230
LONG_SEASON_GAMES = 1271
# Playoff matchups in rounds 1 to 4, and the longest series.
PLAYOFF_MATCHUPS = (8, 4, 2, 1)
PLAYOFF_MAX_GAMES = 7


def regular_games_in(season: Column) -> Column:
    return F.when(season <= SHORT_SEASON_LAST, F.lit(SHORT_SEASON_GAMES)).otherwise(
        F.lit(LONG_SEASON_GAMES)
    )


def regular_game_ids(seasons: DataFrame, games: Column | None = None) -> DataFrame:
    """``season, game_id, game_type`` for every regular-season game of each season."""
    n = games if games is not None else regular_games_in(F.col("season"))
    number = F.explode(F.sequence(F.lit(1), n)).alias("number")
    return seasons.select("season", number).select(
        "season",
        (F.col("season").cast("bigint") * 1000000 + 20000 + F.col("number")).alias("game_id"),
        F.lit(2).alias("game_type"),
    )


def playoff_game_ids(seasons: DataFrame) -> DataFrame:
    """``season, game_id, game_type`` for every possible playoff game of each season."""
    slots = F.array(
        *[
            F.lit(100 * rnd + 10 * matchup + game)
            for rnd, n_matchups in enumerate(PLAYOFF_MATCHUPS, start=1)
            for matchup in range(1, n_matchups + 1)
            for game in range(1, PLAYOFF_MAX_GAMES + 1)
        ]
    )
    return seasons.select("season", F.explode(slots).alias("number")).select(
        "season",
        (F.col("season").cast("bigint") * 1000000 + 30000 + F.col("number")).alias("game_id"),
        F.lit(3).alias("game_type"),
    )


def expected_game_ids(seasons: DataFrame) -> DataFrame:
    """Regular-season and playoff ids for each ``season`` row."""
    return regular_game_ids(seasons).unionByName(playoff_game_ids(seasons))


def missing_games(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Expected ids with no stored (kept) game: an anti join on ``game_id``."""
    return expected.join(stored.select("game_id"), "game_id", "left_anti").select(
        "game_id", "season", "game_type"
    )
