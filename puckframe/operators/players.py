"""Goals against expected goals for shooters and goalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Player types that count in each role.
ROLES = {"shooter": ("Scorer", "Shooter"), "goalie": ("Goalie",)}


def players_in_roles(players: Column) -> Column:
    """The play's last shooter and last goalie as an array of role, player_id and player_name."""

    def last(role: str, types: tuple[str, ...]) -> Column:
        fitting = F.filter(players, lambda p: F.coalesce(p["playerType"].isin(*types), F.lit(False)))
        player = F.get(fitting, F.size(fitting) - 1)["player"]
        return F.struct(F.lit(role).alias("role"), player["id"].alias("player_id"), player["fullName"].alias("player_name"))

    return F.filter(F.array(*(last(role, types) for role, types in ROLES.items())), lambda p: p["player_id"].isNotNull())


def player_totals(scored: DataFrame) -> DataFrame:
    """Shots, goals and expected goals per season, role and player.

    ``scored`` has one row per scored shot: season, game_id, event_idx, is_goal,
    score and the players in their roles. A player's name is the one in the last
    of their plays. Players are told apart by id.
    """
    counted = scored.select("season", "game_id", "event_idx", "is_goal", "score", F.inline("roles"))
    return (
        counted.groupBy("season", "role", "player_id")
        .agg(
            F.max_by("player_name", F.struct("game_id", "event_idx")).alias("player_name"),
            F.count("*").alias("shots"),
            F.count_if("is_goal").alias("goals"),
            F.sum("score").alias("xg"),
        )
        .withColumn("goals_minus_xg", F.col("goals") - F.col("xg"))
    )
