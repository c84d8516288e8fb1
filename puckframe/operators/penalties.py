"""Penalty intervals, skaters on ice and the power-play clock.

A penalty's end depends only on later goals of its game, never on other
penalties, so intervals come from one join of penalties to later goals and
conditional ``min``/``max`` aggregates; no loop over plays is needed:

* ``end = start + 60 m``; for 4 minutes, goals before ``start + 120`` move
  the end to the last such goal + 120 s.
* ``release_idx`` is the first later goal before the end (for 4 minutes at
  or after ``start + 120``; never for 5 minutes).

A penalty is active on a play of its game when ``event_idx >= penalty idx``,
``game_seconds < end`` and ``event_idx <= release_idx`` when set.

Both joins are equi-joins on ``game_id`` plus a range condition.  Their
per-key work is bounded by one game's penalties times its goals or plays,
which does not grow with the number of games; both sides arrive
hash-partitioned by ``game_id`` from the kept documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FULL_SKATERS = 5
DOUBLE_MINOR = 4
MAJOR = 5
DOUBLE_MINOR_FIRST_PART = 120


def penalty_intervals(plays: DataFrame, release_on: str = "any") -> DataFrame:
    """One interval per penalty play with a team, a clock and a length.

    ``release_on='any'`` lets a goal by either team end a penalty;
    ``'opponent'`` only a goal by the other team.
    """
    pens = plays.where(
        (F.col("event") == "Penalty")
        & F.col("team").isNotNull()
        & F.col("game_seconds").isNotNull()
        & F.col("penalty_minutes").isNotNull()
    ).select(
        "game_id",
        "event_idx",
        "team",
        (F.col("team") == F.col("home_team")).alias("is_home"),
        F.col("penalty_minutes").alias("minutes"),
        F.col("game_seconds").alias("start_seconds"),
    )
    goals = plays.where(F.col("event") == "Goal").select(
        "game_id",
        F.col("event_idx").alias("g_idx"),
        F.col("game_seconds").alias("g_sec"),
        F.col("team").alias("g_team"),
    )
    p, g = pens.alias("p"), goals.alias("g")
    cond = (F.col("p.game_id") == F.col("g.game_id")) & (F.col("g.g_idx") > F.col("p.event_idx"))
    if release_on == "opponent":
        cond = cond & ~F.col("g.g_team").eqNullSafe(F.col("p.team"))
    elif release_on != "any":
        raise ValueError("release_on must be 'any' or 'opponent'")
    joined = p.join(g, cond, "left")

    start = F.col("p.start_seconds")
    minutes = F.col("p.minutes")
    early = (minutes == DOUBLE_MINOR) & (F.col("g.g_sec") < start + DOUBLE_MINOR_FIRST_PART)
    per_pen = joined.groupBy(
        F.col("p.game_id").alias("game_id"),
        F.col("p.event_idx").alias("event_idx"),
        F.col("p.team").alias("team"),
        F.col("p.is_home").alias("is_home"),
        F.col("p.minutes").alias("minutes"),
        F.col("p.start_seconds").alias("start_seconds"),
    ).agg(
        F.max_by(F.col("g.g_sec"), F.when(early, F.col("g.g_idx"))).alias("last_early_goal"),
        F.collect_list(F.struct(F.col("g.g_idx").alias("i"), F.col("g.g_sec").alias("s"))).alias(
            "goals"
        ),
    )
    end = F.when(
        (F.col("minutes") == DOUBLE_MINOR) & F.col("last_early_goal").isNotNull(),
        F.col("last_early_goal") + DOUBLE_MINOR_FIRST_PART,
    ).otherwise(F.col("start_seconds") + 60 * F.col("minutes"))
    per_pen = per_pen.withColumn("end_seconds", end.cast("int"))

    def releases(goal):
        ok = goal.getField("s") < F.col("end_seconds")
        return (
            F.when(F.col("minutes") == MAJOR, F.lit(False))
            .when(
                F.col("minutes") == DOUBLE_MINOR,
                ok & (goal.getField("s") >= F.col("start_seconds") + DOUBLE_MINOR_FIRST_PART),
            )
            .otherwise(ok)
        )

    candidates = F.filter("goals", releases)
    release_idx = F.array_min(F.transform(candidates, lambda x: x.getField("i")))
    return per_pen.select(
        "game_id",
        "event_idx",
        "team",
        "is_home",
        "minutes",
        "start_seconds",
        "end_seconds",
        release_idx.cast("int").alias("release_idx"),
    )


def active_penalties(plays: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per play, the number of active home and away penalties."""
    pl = plays.select("game_id", "event_idx", "game_seconds").alias("pl")
    iv = intervals.alias("iv")
    cond = (
        (F.col("pl.game_id") == F.col("iv.game_id"))
        & F.col("pl.game_seconds").isNotNull()
        & (F.col("pl.event_idx") >= F.col("iv.event_idx"))
        & (F.col("pl.game_seconds") < F.col("iv.end_seconds"))
        & (F.col("iv.release_idx").isNull() | (F.col("pl.event_idx") <= F.col("iv.release_idx")))
    )
    joined = pl.join(iv, cond, "left")
    return joined.groupBy(
        F.col("pl.game_id").alias("game_id"), F.col("pl.event_idx").alias("event_idx")
    ).agg(
        F.count_if(F.col("iv.is_home")).alias("home_active"),
        F.count_if(~F.col("iv.is_home")).alias("away_active"),
    )


def skaters_on_ice(
    plays: DataFrame, intervals: DataFrame, min_skaters: int | None = None
) -> DataFrame:
    """Skaters per side at every play: five minus active penalties."""
    act = active_penalties(plays, intervals)
    home = F.lit(FULL_SKATERS) - F.col("home_active")
    away = F.lit(FULL_SKATERS) - F.col("away_active")
    if min_skaters is not None:
        home = F.greatest(home, F.lit(min_skaters))
        away = F.greatest(away, F.lit(min_skaters))
    return act.select(
        "game_id",
        "event_idx",
        home.cast("int").alias("num_player_home"),
        away.cast("int").alias("num_player_away"),
    )


def spell_starts(intervals: DataFrame) -> DataFrame:
    """Penalties that begin a spell: no earlier penalty of the game is active on them."""
    p, q = intervals.alias("p"), intervals.alias("q")
    cond = (
        (F.col("p.game_id") == F.col("q.game_id"))
        & (F.col("q.event_idx") < F.col("p.event_idx"))
        & (F.col("p.start_seconds") < F.col("q.end_seconds"))
        & (F.col("q.release_idx").isNull() | (F.col("p.event_idx") <= F.col("q.release_idx")))
    )
    return p.join(q, cond, "left_anti").select("game_id", "event_idx", "start_seconds")


def power_play_clock(plays: DataFrame, intervals: DataFrame) -> DataFrame:
    """Seconds since the current unbroken penalty spell began, else 0.

    A spell starts at a penalty play on which no earlier penalty is active
    and lasts while at least one penalty is active; it also runs when both
    sides are short.  ``plays`` may be any subset of plays (all plays, or
    only shots): spell starts come from the intervals themselves and are
    carried forward with ``last(..., ignorenulls)`` over the game window.
    """
    act = active_penalties(plays, intervals)
    rows = plays.select(
        "game_id",
        "event_idx",
        "game_seconds",
        F.lit(True).alias("is_play"),
        F.lit(None).cast("int").alias("spell_start"),
    )
    spells = spell_starts(intervals).select(
        "game_id",
        "event_idx",
        F.lit(None).cast("int").alias("game_seconds"),
        F.lit(False).alias("is_play"),
        F.col("start_seconds").alias("spell_start"),
    )
    w = Window.partitionBy("game_id").orderBy("event_idx", "is_play").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = (
        rows.unionByName(spells)
        .withColumn("current", F.last("spell_start", ignorenulls=True).over(w))
        .where(F.col("is_play"))
        .join(act, ["game_id", "event_idx"], "left")
    )
    active = F.coalesce(F.col("home_active") + F.col("away_active"), F.lit(0)) > 0
    clock = F.when(
        active & F.col("game_seconds").isNotNull() & F.col("current").isNotNull(),
        F.col("game_seconds") - F.col("current"),
    ).otherwise(F.lit(0))
    return marked.select("game_id", "event_idx", clock.cast("int").alias("time_power_play"))
