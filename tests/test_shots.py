"""Geometry, sequence context, penalties and shot maps on hand-written games."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedkit import AWAY, HOME, clock_of, document, play, stored
from puckframe.functions import geometry as G
from puckframe.operators import features, orientation, penalties, shotmaps
from puckframe.operators import plays as plays_ops
from puckframe.sources import feeds


def _plays(spark, docs):
    return plays_ops.flatten_plays(feeds.kept_games(stored(spark, docs)))


@pytest.mark.parametrize(
    "x,y,side,dist,angle",
    [
        (86, 4, "right", 5, 53),
        (46, 25, "right", 50, 30),
        (79, 0, "right", 10, 0),
        (89, 5, "right", 5, 90),
        (92, 4, "right", 5, 143),
        (95, 0, "right", 6, 0),
        (81, 2, "left", 170, 1),
    ],
)
def test_distance_and_angle(spark, x, y, side, dist, angle):
    df = spark.createDataFrame([(float(x), float(y), side)], "x double, y double, side string")
    nx = G.net_x("side")
    row = df.select(
        G.rounded(G.distance("x", "y", nx)).alias("d"), G.shot_angle("x", "y", nx).alias("a")
    ).first()
    assert (row.d, row.a) == (dist, angle)


def test_geometric_angle_behind_net(spark):
    df = spark.createDataFrame([(92.0, 4.0), (95.0, 0.0)], "x double, y double")
    got = [r.a for r in df.select(G.shot_angle("x", "y", F.lit(89.0), geometric=True).alias("a")).collect()]
    assert got == [127, 180]


def test_speed_and_angle_change(spark):
    df = spark.createDataFrame(
        [(1, 5.0, 0.0, 0.0, 0.0, 2), (2, 7.0, 0.0, 0.0, 0.0, 2), (3, 5.0, 0.0, 0.0, 0.0, 0)],
        "k int, x_shot double, y_shot double, x_last_event double, y_last_event double, time_from_last_event int",
    )
    got = {r.k: r.speed for r in features.distance_and_speed(df).collect()}
    assert got == {1: 2, 2: 4, 3: None}
    shots = spark.createDataFrame(
        [(1, 79.0, 10.0, 79.0, -10.0, True, "right"), (2, 86.0, 4.0, 79.0, 10.0, True, "right"),
         (3, 86.0, 4.0, 79.0, 10.0, False, "right")],
        "k int, x_shot double, y_shot double, x_last_event double, y_last_event double, is_rebound boolean, net_side string",
    )
    shots = shots.withColumn("shot_angle", G.shot_angle("x_shot", "y_shot", G.net_x("net_side")))
    got = {r.k: r.change_in_shot_angle for r in features.change_in_shot_angle(shots).collect()}
    assert got == {1: 90, 2: 8, 3: 0}


def test_validation_and_latest_document(spark):
    good = document(2019020001, [play("Faceoff"), play("Shot", x=80, y=2)])
    later = document(2019020001, [play("Faceoff"), play("Shot", x=70, y=2)])
    nf = {"gamePk": 2019020002, "messageNumber": 2, "message": "Game data couldn't be found"}
    empty = document(2019020003, [])
    noside = document(2019020004, [play("Shot", x=1, y=1)],
                      periods=[{"home": {"rinkSide": None}, "away": {"rinkSide": "left"}}])
    docs = stored(spark, [good, good, nf, empty, noside]).unionByName(
        stored(spark, [later], fetched_at=__import__("datetime").datetime(2022, 2, 1))
    )
    q = {(r.game_id, r.reason) for r in feeds.feed_quarantine(docs).collect()}
    assert q == {(2019020002, "not_found"), (2019020003, "no_plays"), (2019020004, "no_rink_side")}
    kept = feeds.kept_games(docs)
    assert kept.count() == 1
    shot = plays_ops.shot_events(plays_ops.flatten_plays(kept)).first()
    assert shot.x_shot == 70.0


def test_shot_events_edge_cases(spark):
    plays = [
        play("Shot", x=80, y=2, team=HOME),                      # first play: no predecessor
        play("Shot", x=None, y=None, team=HOME, clock="00:02"),  # no coordinates: dropped
        play("Shot", x=70, y=3, team=HOME, clock="00:04"),       # rebound: 2 s after own shot
        play("Goal", x=75, y=1, team=AWAY, clock="00:10", shooter=None, goalie=None),
        play("Shot", x=60, y=1, team=AWAY, period=5, clock="00:00"),
    ]
    p = _plays(spark, [document(2019020001, plays)])
    shots = {r.event_idx: r for r in features.shots_with_context(p).collect()}
    assert sorted(shots) == [0, 2, 3, 4]
    assert shots[0].last_event_type is None and shots[0].time_from_last_event is None
    assert shots[2].last_event_type == "Shot" and shots[2].x_last_event is None
    assert shots[2].is_rebound is True
    assert shots[3].goalie is None and shots[3].empty_net is False and shots[3].shot_type is None
    assert shots[3].shooter == "Shooter One"           # carried from the previous shot
    assert shots[4].rink_side == shots[3].rink_side    # period 5 keeps the previous side


def _skater_rows(spark, events):
    """Plays given as (event, team, game second[, minutes]); returns home/away/clock per shot or goal."""
    plays = [play("Faceoff", clock="00:00")]
    for ev in events:
        kind, team, sec = ev[0], ev[1], ev[2]
        period, clock = clock_of(sec)
        if kind == "Penalty":
            plays.append(play("Penalty", period=period, clock=clock, team=team, minutes=ev[3]))
        else:
            plays.append(play(kind, period=period, clock=clock, team=team, x=50, y=1))
    p = _plays(spark, [document(2019020001, plays)])
    iv = penalties.penalty_intervals(p)
    sk = {r.event_idx: r for r in penalties.skaters_on_ice(p, iv).collect()}
    pp = {r.event_idx: r.time_power_play for r in penalties.power_play_clock(p, iv).collect()}
    out = []
    for i, ev in enumerate(events, start=1):
        if ev[0] in ("Shot", "Goal"):
            out.append(f"{sk[i].num_player_home}/{sk[i].num_player_away}/{pp[i]}")
    return out


@pytest.mark.parametrize(
    "events,expected",
    [
        ([("Penalty", HOME, 100, 2), ("Shot", HOME, 150), ("Shot", HOME, 230), ("Shot", HOME, 240), ("Shot", HOME, 250)],
         ["4/5/50", "5/5/0", "5/5/0", "5/5/0"]),
        ([("Penalty", HOME, 100, 2), ("Goal", HOME, 130), ("Shot", HOME, 140), ("Shot", HOME, 150)],
         ["4/5/30", "5/5/0", "5/5/0"]),
        ([("Penalty", HOME, 100, 4), ("Goal", AWAY, 150), ("Shot", HOME, 260), ("Shot", HOME, 280), ("Shot", HOME, 290)],
         ["4/5/50", "4/5/160", "5/5/0", "5/5/0"]),
        ([("Penalty", HOME, 100, 4), ("Goal", AWAY, 250), ("Shot", HOME, 260)],
         ["4/5/150", "5/5/0"]),
        ([("Penalty", HOME, 100, 5), ("Goal", AWAY, 150), ("Shot", HOME, 200)],
         ["4/5/50", "4/5/100"]),
        ([("Penalty", HOME, 100, 2), ("Penalty", AWAY, 180, 2), ("Shot", HOME, 230), ("Shot", HOME, 240), ("Shot", HOME, 250)],
         ["5/4/130", "5/4/140", "5/4/150"]),
    ],
)
def test_penalty_cases(spark, events, expected):
    assert _skater_rows(spark, events) == expected


def test_power_play_clock_on_shot_subset_matches_all_plays(spark):
    events = [("Penalty", HOME, 100, 2), ("Penalty", AWAY, 180, 2), ("Shot", HOME, 230), ("Shot", AWAY, 240)]
    plays = [play("Faceoff")]
    for kind, team, sec, *m in events:
        period, clock = clock_of(sec)
        plays.append(play(kind, period=period, clock=clock, team=team, minutes=m[0] if m else None, x=50, y=1))
    p = _plays(spark, [document(2019020001, plays)])
    iv = penalties.penalty_intervals(p)
    full = {r.event_idx: r.time_power_play for r in penalties.power_play_clock(p, iv).collect()}
    shots = p.where(F.col("event") == "Shot")
    part = {r.event_idx: r.time_power_play for r in penalties.power_play_clock(shots, iv).collect()}
    assert all(full[k] == v for k, v in part.items()) and len(part) == 2


def test_excess_shot_map_example(spark):
    rows = [
        (2019020001, 0, 2019, "A", 80.0, 2.0, "left"),
        (2019020001, 1, 2019, "B", -80.0, -2.0, "right"),
        (2019020002, 0, 2019, "A", 80.0, 2.0, "left"),
        (2019020002, 1, 2019, "C", -89.0, 0.0, "right"),
    ]
    shots = spark.createDataFrame(
        rows, "game_id long, event_idx int, season int, team_shot string, x_shot double, y_shot double, rink_side string"
    )
    m = shotmaps.excess_shot_map_from_shots(shots)
    assert m.count() == 1380
    cell = {r.team_shot: r for r in m.where("y_mid = -3 and goal_mid = 10").collect()}
    assert cell["A"].league_average == pytest.approx(0.75)
    assert {t: round(r.raw_diff, 9) for t, r in cell.items()} == {"A": 0.25, "B": 0.25, "C": -0.75}
    others = m.where("not (y_mid = -3 and goal_mid = 10)").agg(F.max(F.abs("raw_diff"))).first()[0]
    assert others == 0.0
    sm = shotmaps.smoothed_shot_map(m)
    sums = {r.team_shot: r.s for r in sm.groupBy("team_shot").agg(F.sum("smoothed").alias("s")).collect()}
    assert sums["A"] == pytest.approx(0.25) and sums["C"] == pytest.approx(-0.75)


def test_smoothing_keeps_constant_grid(spark):
    cells = shotmaps._with_cells(spark.createDataFrame([(2019, "A")], "season int, team_shot string"))
    flat = cells.withColumn("raw_diff", F.lit(1.5))
    got = shotmaps.smoothed_shot_map(flat).agg(F.min("smoothed"), F.max("smoothed")).first()
    assert got[0] == pytest.approx(1.5) and got[1] == pytest.approx(1.5)
    mx = shotmaps.shot_map_matrix(shotmaps.smoothed_shot_map(flat)).first()
    assert len(mx.matrix) == 23 and len(mx.matrix[0]) == 20
    assert mx.goal_mids == sorted(mx.goal_mids) and mx.y_mids[0] == -39.0


def test_orientation_scopes(spark):
    rows = [(1, i, x, 1.0, "right") for i, x in enumerate([80.0, 70.0, 60.0])] + [
        (2, i, x, 1.0, "right") for i, x in enumerate([-80.0, -70.0])
    ]
    shots = spark.createDataFrame(rows, "game_id long, event_idx int, x_shot double, y_shot double, rink_side string")
    by_game = {(r.game_id, r.event_idx): r.net_side for r in orientation.shot_geometry(shots, "game").collect()}
    assert by_game[(1, 0)] == "right" and by_game[(2, 0)] == "left"
    overall = {r.net_side for r in orientation.shot_geometry(shots, "all").collect()}
    assert overall == {"right"}
