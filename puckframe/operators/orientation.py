"""Which net a shot attacks, and the distance and angle to it.

The rink side stored with a shot is the shooting team's own side, yet the
distance rule reads it as the attacked net.  One orientation check over the
input repairs that: when mirroring x makes the mean rounded distance
strictly smaller, every side flips.  In batch the check runs once over the
whole input (``scope='all'``); a live game is checked on its own
(``scope='game'``), so one mirrored game is repaired without touching the
others.

The whole-input check is a one-row aggregate joined back through a
broadcast on a constant key: the single row goes to every task, the shots
are not shuffled, and nothing is gathered on the driver.  The per-game
check is a window over the game partition, which the shot table already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckframe.functions import geometry as G


def _flip_distances(shots: DataFrame) -> DataFrame:
    nx = G.net_x("rink_side")
    return shots.select(
        "*",
        G.rounded(G.distance("x_shot", "y_shot", nx)).alias("_d"),
        G.rounded(G.distance(-F.col("x_shot"), "y_shot", nx)).alias("_d_flip"),
    )


def shot_geometry(shots: DataFrame, scope: str = "all", geometric: bool = False) -> DataFrame:
    """Add ``net_side``, ``shot_distance`` and ``shot_angle`` to shot rows.

    ``scope`` is 'all' (one check over the input) or 'game' (one per game).
    """
    with_d = _flip_distances(shots)
    if scope == "all":
        check = with_d.where(F.col("rink_side").isNotNull()).agg(
            F.coalesce(F.avg("_d_flip") < F.avg("_d"), F.lit(False)).alias("_flip")
        )
        # A one-row table: broadcast and joined on a constant key.
        with_d = with_d.withColumn("_one", F.lit(1)).join(
            F.broadcast(check.withColumn("_one", F.lit(1))), "_one"
        ).drop("_one")
        flip = F.col("_flip")
    elif scope == "game":
        by_game = Window.partitionBy("game_id")
        sided = F.col("rink_side").isNotNull()
        mean_d = F.avg(F.when(sided, F.col("_d"))).over(by_game)
        mean_flip = F.avg(F.when(sided, F.col("_d_flip"))).over(by_game)
        flip = F.coalesce(mean_flip < mean_d, F.lit(False))
    else:
        raise ValueError(f"scope must be 'all' or 'game', not {scope!r}")
    net_side = F.when(flip, G.opposite_side("rink_side")).otherwise(F.col("rink_side"))
    out = with_d.withColumn("net_side", net_side).drop("_d", "_d_flip", "_flip")
    nx = G.net_x("net_side")
    return out.withColumns(
        {
            "shot_distance": G.rounded(G.distance("x_shot", "y_shot", nx)),
            "shot_angle": G.shot_angle("x_shot", "y_shot", nx, geometric=geometric),
        }
    )


def attacked_net_x(period, team_is_home) -> F.Column:
    """x of the net the shooting team attacks under the period-parity rule.

    The home team's own net is at x = 89 in period 1 and swaps ends at each
    later period; a team attacks the net opposite its own.
    """
    home_own = F.when(F.pmod(period, F.lit(2)) == 1, F.lit(G.NET_X)).otherwise(F.lit(-G.NET_X))
    return F.when(team_is_home, -home_own).otherwise(home_own)


def orient_per_game(shots: DataFrame) -> DataFrame:
    """Per game, whether its x coordinates look mirrored.

    Sums the unrounded distances to the attacked nets as the coordinates
    stand and with x negated; ``flipped`` only when the latter is strictly
    smaller.
    """
    target = attacked_net_x(F.col("period"), F.col("team_shot") == F.col("home_team"))
    return (
        shots.select(
            "game_id",
            G.distance("x_shot", "y_shot", target).alias("d"),
            G.distance(-F.col("x_shot"), "y_shot", target).alias("d_flip"),
        )
        .groupBy("game_id")
        .agg(F.sum("d").alias("distance_as_is"), F.sum("d_flip").alias("distance_flipped"))
        .withColumn(
            "flipped", F.coalesce(F.col("distance_flipped") < F.col("distance_as_is"), F.lit(False))
        )
    )
