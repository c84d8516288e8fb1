"""Per-shot context from the play sequence: previous play, rebound, scorability.

Every play of a game is one row of the plays table keyed by
``(game_id, event_idx)``; "previous" means ``event_idx - 1`` of the same
game, whatever its type, across periods.  The windows partition by game,
matching the partitioning of the kept documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckframe.operators.plays import game_window

REBOUND_SOURCES = ("Shot", "Blocked Shot")
REBOUND_SECONDS = 5


def with_previous_play(plays: DataFrame) -> DataFrame:
    """Add the previous play's type, team, location and elapsed seconds.

    ``x_last_event`` and ``y_last_event`` are both NULL unless both exist.
    The first play of a game has NULL for all of them.
    """
    w = game_window()
    prev_x = F.lag("x").over(w)
    prev_y = F.lag("y").over(w)
    both = prev_x.isNotNull() & prev_y.isNotNull()
    return plays.withColumns(
        {
            "last_event_type": F.lag("event").over(w),
            "last_event_team": F.lag("team").over(w),
            "x_last_event": F.when(both, prev_x),
            "y_last_event": F.when(both, prev_y),
            "time_from_last_event": (F.col("game_seconds") - F.lag("game_seconds").over(w)).cast(
                "int"
            ),
        }
    )


def rebound_flag(team_col: str = "team") -> F.Column:
    """True when the previous play is the same team's shot or blocked shot under 5 s earlier."""
    return F.coalesce(
        F.col("last_event_type").isin(*REBOUND_SOURCES)
        & (F.col("last_event_team") == F.col(team_col))
        & (F.col("time_from_last_event") < REBOUND_SECONDS),
        F.lit(False),
    )


def basic_rebound_flag(team_col: str = "team") -> F.Column:
    """The basic table's rebound: the previous play is the same team's blocked shot."""
    return F.coalesce(
        (F.col("last_event_type") == "Blocked Shot")
        & (F.col("last_event_team") == F.col(team_col)),
        F.lit(False),
    )


def scorable(shots: DataFrame) -> DataFrame:
    """Shots a live scorer can score: positive elapsed time and a located previous play."""
    return shots.where(
        (F.col("time_from_last_event") > 0)
        & F.col("x_last_event").isNotNull()
        & F.col("y_last_event").isNotNull()
    )
