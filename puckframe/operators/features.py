"""Shot tables: tidy shots, engineered features and the basic export table.

``tidy_shots`` joins each located shot with its previous play, rebound flag,
skaters on ice and power-play clock.  ``shot_features`` adds the attacked
net side, distance, angle, angle change, distance from the previous play
and speed; orientation runs first because every geometric feature reads
the corrected side.  ``basic_shots`` is the older, simpler table with a
per-game orientation check and unrounded distance.

Skaters and the power-play clock are computed for shot rows only: penalty
intervals are joined to shots, never to every play, which keeps the widest
join of the pipeline proportional to shots times penalties per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckframe.functions import geometry as G
from puckframe.operators import orientation, penalties, plays as plays_ops, sequence

CONTEXT_COLUMNS = [
    "last_event_type",
    "x_last_event",
    "y_last_event",
    "time_from_last_event",
]


def shots_with_context(plays: DataFrame, carry_forward: bool = True) -> DataFrame:
    """Shot events with their previous play and rebound flag."""
    ctx = sequence.with_previous_play(plays)
    shots = plays_ops.shot_events(ctx, carry_forward=carry_forward, keep=CONTEXT_COLUMNS + [
        "last_event_team"
    ])
    return shots.withColumn("is_rebound", sequence.rebound_flag("team_shot")).drop(
        "last_event_team"
    )


def distance_and_speed(shots: DataFrame) -> DataFrame:
    """Rounded distance from the previous play and the implied speed."""
    d = G.rounded(G.distance("x_shot", "y_shot", "x_last_event", "y_last_event"))
    out = shots.withColumn("distance_from_last_event", d)
    speed = F.when(
        F.col("time_from_last_event") != 0,
        G.rounded(F.col("distance_from_last_event") / F.col("time_from_last_event")),
    )
    return out.withColumn("speed", speed)


def _sign(c) -> F.Column:
    return F.signum(c)


def change_in_shot_angle(shots: DataFrame) -> DataFrame:
    """Angle swing of a rebound relative to the previous play's position.

    Needs ``shot_angle`` and ``net_side`` (see :mod:`orientation`).
    """
    nx = G.net_x("net_side")
    prev_angle = G.shot_angle("x_last_event", "y_last_event", nx)
    same_sign = _sign(F.col("y_shot")) == _sign(F.col("y_last_event"))
    swing = F.when(same_sign, F.abs(F.col("shot_angle") - prev_angle)).otherwise(
        F.col("shot_angle") + prev_angle
    )
    usable = (
        F.col("is_rebound")
        & F.col("x_last_event").isNotNull()
        & F.col("y_last_event").isNotNull()
        & F.col("net_side").isNotNull()
    )
    return shots.withColumn(
        "change_in_shot_angle",
        F.when(usable, swing).otherwise(F.lit(0)).cast("int"),
    )


TIDY_COLUMNS = [
    "season",
    "game_date",
    "period",
    "period_time",
    "game_id",
    "home_team",
    "away_team",
    "is_goal",
    "team_shot",
    "x_shot",
    "y_shot",
    "shooter",
    "goalie",
    "shot_type",
    "empty_net",
    "strength",
    "home_goal",
    "away_goal",
    "is_rebound",
    "rink_side",
    "game_seconds",
    "last_event_type",
    "x_last_event",
    "y_last_event",
    "time_from_last_event",
    "num_player_home",
    "num_player_away",
    "time_power_play",
]


def tidy_shots(plays: DataFrame, carry_forward: bool = True) -> DataFrame:
    """The 28-column tidy shot table, keyed by ``(game_id, event_idx)``."""
    shots = shots_with_context(plays, carry_forward=carry_forward)
    intervals = penalties.penalty_intervals(plays)
    keys = shots.select("game_id", "event_idx", "game_seconds")
    skaters = penalties.skaters_on_ice(keys, intervals)
    clock = penalties.power_play_clock(keys, intervals)
    out = shots.join(skaters, ["game_id", "event_idx"], "left").join(
        clock, ["game_id", "event_idx"], "left"
    )
    return out.select("event_idx", *TIDY_COLUMNS)


FEATURE_COLUMNS = [
    "net_side",
    "shot_distance",
    "shot_angle",
    "change_in_shot_angle",
    "distance_from_last_event",
    "speed",
]


def shot_features(tidy: DataFrame, scope: str = "all") -> DataFrame:
    """Tidy shots plus net side and the five engineered features."""
    geo = orientation.shot_geometry(tidy, scope=scope)
    return distance_and_speed(change_in_shot_angle(geo))


BASIC_COLUMNS = [
    "season",
    "game_time",
    "period",
    "period_time",
    "game_id",
    "home_team",
    "away_team",
    "goal",
    "team_shot",
    "goal_home_coordinates",
    "coordinates",
    "shooter",
    "goalie",
    "shot_type",
    "empty_net",
    "strength",
    "home_goal",
    "away_goal",
    "rebound",
    "shot_distance",
    "rink_side",
]


def basic_shots(plays: DataFrame) -> DataFrame:
    """The 21-column basic table with per-game orientation and unrounded distance.

    The home team's own net starts at x = 89 and swaps each period; when a
    game's summed distance is smaller with x mirrored, its distances and
    the home net position flip.  ``empty_net`` is NULL on non-goals, and the
    rebound flag marks a shot right after the same team's blocked shot.
    """
    ctx = sequence.with_previous_play(plays)
    shots = plays_ops.shot_events(ctx, keep=["last_event_type", "last_event_team", "start_time"])
    shots = shots.withColumn("rebound", sequence.basic_rebound_flag("team_shot"))
    flips = orientation.orient_per_game(shots).select("game_id", "flipped")
    home = F.col("team_shot") == F.col("home_team")
    target = orientation.attacked_net_x(F.col("period"), home)
    home_own = F.when(F.pmod(F.col("period"), F.lit(2)) == 1, F.lit(G.NET_X)).otherwise(
        F.lit(-G.NET_X)
    )
    flipped = F.coalesce(F.col("flipped"), F.lit(False))
    dist = F.when(flipped, G.distance(-F.col("x_shot"), "y_shot", target)).otherwise(
        G.distance("x_shot", "y_shot", target)
    )
    home_x = F.when(flipped, -home_own).otherwise(home_own)
    return (
        shots.join(flips, "game_id", "left")
        .select(
            "event_idx",
            "season",
            F.col("start_time").alias("game_time"),
            "period",
            "period_time",
            "game_id",
            "home_team",
            "away_team",
            F.col("is_goal").alias("goal"),
            "team_shot",
            F.array(home_x, F.lit(0.0)).alias("goal_home_coordinates"),
            F.array("x_shot", "y_shot").alias("coordinates"),
            "shooter",
            "goalie",
            "shot_type",
            F.when(F.col("is_goal"), F.col("empty_net")).alias("empty_net"),
            "strength",
            "home_goal",
            "away_goal",
            "rebound",
            dist.alias("shot_distance"),
            "rink_side",
        )
    )
