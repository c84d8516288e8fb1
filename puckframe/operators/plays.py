"""Plays and shots from kept game documents.

``flatten_plays`` turns each document's ordered play array into one typed
row per play; the array position is the play index, which orders plays even
when their clocks tie.  ``shot_events`` keeps located shots and goals and
reads outcome, players and the shooting team's rink side.

All sequence logic runs over ``Window.partitionBy('game_id')``: the kept
documents are already hash-partitioned by game, so these windows sort
within partitions and add no exchange.  One game's plays are bounded by the
length of a game, so no window partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckframe.functions import clock

SHOT_EVENTS = ("Shot", "Goal")
LAST_SIDE_PERIOD = 4

PLAY_COLUMNS = [
    "game_id",
    "event_idx",
    "event",
    "period",
    "period_time",
    "game_seconds",
    "team",
    "x",
    "y",
    "home_goals",
    "away_goals",
]


def game_window() -> Window:
    return Window.partitionBy("game_id").orderBy("event_idx")


def flatten_plays(kept: DataFrame) -> DataFrame:
    """One row per play of every kept game.

    Besides the published play columns it carries the game's teams and
    date, the play's side entry from the line score and the raw result
    fields needed by shots and penalties.
    """
    exploded = kept.select(
        "game_id",
        "home_team",
        "away_team",
        "start_text",
        "periods",
        F.posexplode("plays").alias("event_idx", "play"),
    )
    p = F.col("play")
    period = p.getField("about").getField("period")
    period_entry = F.when(
        (period >= 1) & (period <= F.size("periods")), F.try_element_at("periods", period)
    )
    return exploded.select(
        "game_id",
        F.col("event_idx").cast("int").alias("event_idx"),
        p.getField("result").getField("event").alias("event"),
        period.alias("period"),
        p.getField("about").getField("periodTime").alias("period_time"),
        clock.game_seconds(period, p.getField("about").getField("periodTime")).alias(
            "game_seconds"
        ),
        p.getField("team").getField("triCode").alias("team"),
        p.getField("coordinates").getField("x").alias("x"),
        p.getField("coordinates").getField("y").alias("y"),
        p.getField("about").getField("goals").getField("home").alias("home_goals"),
        p.getField("about").getField("goals").getField("away").alias("away_goals"),
        p.getField("team").getField("name").alias("team_name"),
        p.getField("result").getField("description").alias("description"),
        p.getField("result").getField("secondaryType").alias("secondary_type"),
        p.getField("result").getField("emptyNet").alias("empty_net_flag"),
        p.getField("result").getField("penaltyMinutes").alias("penalty_minutes"),
        p.getField("result").getField("strength").getField("name").alias("strength_name"),
        p.getField("players").alias("players"),
        period_entry.alias("period_entry"),
        "home_team",
        "away_team",
        clock.season_of("game_id").alias("season"),
        clock.date_prefix("start_text").alias("game_date"),
        clock.utc_timestamp("start_text").alias("start_time"),
    )


def _last_player(players: Column, types: tuple[str, ...]) -> Column:
    chosen = F.filter(players, lambda pl: pl.getField("playerType").isin(*types))
    return F.when(F.size(chosen) > 0, F.try_element_at(chosen, F.lit(-1))).getField(
        "player"
    ).getField("fullName")


SHOT_COLUMNS = [
    "game_id",
    "event_idx",
    "season",
    "game_date",
    "period",
    "period_time",
    "game_seconds",
    "team_shot",
    "is_goal",
    "x_shot",
    "y_shot",
    "shot_type",
    "empty_net",
    "strength",
    "shooter",
    "goalie",
    "home_goal",
    "away_goal",
    "rink_side",
]


def shot_events(
    plays: DataFrame, carry_forward: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Located shots and goals with outcome, players, score and rink side.

    The rink side is the shooting team's own side in the line-score entry of
    the play's period, for periods 1 to 4.  For later periods, when the
    entry is missing, and for a missing shooter, the value of the previous
    shot row of the same game is used (``carry_forward=False`` leaves NULL).
    Extra columns ``home_team``, ``away_team`` and those named in ``keep``
    are passed through for later steps.
    """
    is_goal = F.col("event") == "Goal"
    shots = plays.where(
        F.col("event").isin(*SHOT_EVENTS) & F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    entry = F.col("period_entry")
    is_home = F.col("team") == F.col("home_team")
    side_known = (
        F.col("period").between(1, LAST_SIDE_PERIOD) & entry.isNotNull()
    )
    raw_side = F.when(
        side_known,
        F.when(is_home, entry.getField("home").getField("rinkSide")).otherwise(
            entry.getField("away").getField("rinkSide")
        ),
    )
    shooter = _last_player(F.col("players"), ("Scorer", "Shooter"))
    shots = shots.select(
        "*",
        is_goal.alias("is_goal"),
        side_known.alias("side_known"),
        raw_side.alias("raw_side"),
        shooter.alias("raw_shooter"),
    )
    if carry_forward:
        before = game_window().rowsBetween(Window.unboundedPreceding, -1)
        carried_side = F.last(
            F.when(F.col("side_known"), F.struct(F.col("raw_side").alias("v"))), ignorenulls=True
        ).over(before)
        rink_side = F.when(F.col("side_known"), F.col("raw_side")).otherwise(
            carried_side.getField("v")
        )
        shooter_col = F.coalesce(
            F.col("raw_shooter"), F.last("raw_shooter", ignorenulls=True).over(before)
        )
    else:
        rink_side = F.col("raw_side")
        shooter_col = F.col("raw_shooter")
    return shots.select(
        "game_id",
        "event_idx",
        "season",
        "game_date",
        "period",
        "period_time",
        "game_seconds",
        F.col("team").alias("team_shot"),
        "is_goal",
        F.col("x").alias("x_shot"),
        F.col("y").alias("y_shot"),
        F.col("secondary_type").alias("shot_type"),
        F.when(F.col("is_goal"), F.coalesce(F.col("empty_net_flag"), F.lit(False)))
        .otherwise(F.lit(False))
        .alias("empty_net"),
        F.when(F.col("is_goal"), F.col("strength_name")).alias("strength"),
        shooter_col.alias("shooter"),
        _last_player(F.col("players"), ("Goalie",)).alias("goalie"),
        F.col("home_goals").alias("home_goal"),
        F.col("away_goals").alias("away_goal"),
        rink_side.alias("rink_side"),
        "home_team",
        "away_team",
        *(keep or []),
    )


def play_lookup(plays: DataFrame, keys: DataFrame) -> DataFrame:
    """Details of the plays named by ``keys`` (game_id, event_idx).

    Repeated keys give one row; keys without a play give none.  The key
    table is reduced to distinct pairs with a partial aggregation first, so
    a game that dominates the keys ships few rows.
    """
    distinct_keys = keys.select("game_id", "event_idx").distinct()
    return plays.join(distinct_keys, ["game_id", "event_idx"], "left_semi").select(
        "game_id",
        "event_idx",
        "event",
        "period",
        "period_time",
        "team",
        "x",
        "y",
        "description",
    )
