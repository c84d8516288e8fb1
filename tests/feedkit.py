"""Builders for small hand-written game documents used by the tests.

Every game, team and player here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from puckframe.sources import schemas

HOME, AWAY = "HOM", "AWY"


def play(event, period=1, clock="00:00", team=HOME, x=None, y=None, shot_type=None,
         minutes=None, empty_net=None, strength=None, shooter="Shooter One", goalie="Goalie One",
         goals=(0, 0), description=None):
    players = []
    if event in ("Shot", "Goal"):
        if shooter is not None:
            players.append({"playerType": "Scorer" if event == "Goal" else "Shooter",
                            "player": {"fullName": shooter}})
        if goalie is not None:
            players.append({"playerType": "Goalie", "player": {"fullName": goalie}})
    coords = {}
    if x is not None:
        coords["x"] = float(x)
    if y is not None:
        coords["y"] = float(y)
    return {
        "result": {"event": event, "description": description, "secondaryType": shot_type,
                   "emptyNet": empty_net, "penaltyMinutes": minutes,
                   "strength": {"code": None, "name": strength} if strength else None},
        "about": {"period": period, "periodTime": clock,
                  "goals": {"home": goals[0], "away": goals[1]}},
        "coordinates": coords,
        "team": {"triCode": team, "name": team + " Name"} if team else None,
        "players": players,
    }


def clock_of(seconds: int) -> tuple[int, str]:
    """Period and MM:SS text for a game second."""
    period = seconds // 1200 + 1
    s = seconds % 1200
    return period, f"{s // 60:02d}:{s % 60:02d}"


def document(game_id, plays, periods=None, home=HOME, away=AWAY, start="2019-10-02T23:00:00Z",
             shootout=None, final=(0, 0)):
    if periods is None:
        periods = [
            {"home": {"rinkSide": "left" if i % 2 == 0 else "right", "shotsOnGoal": 10},
             "away": {"rinkSide": "right" if i % 2 == 0 else "left", "shotsOnGoal": 8}}
            for i in range(3)
        ]
    return {
        "gamePk": game_id,
        "gameData": {"datetime": {"dateTime": start},
                     "teams": {"home": {"triCode": home, "abbreviation": home},
                               "away": {"triCode": away, "abbreviation": away}}},
        "liveData": {"linescore": {"periods": periods, "shootoutInfo": shootout},
                     "plays": {"currentPlay": {"about": {"goals": {"home": final[0], "away": final[1]}}},
                               "allPlays": plays}},
    }


def stored(spark: SparkSession, docs, fetched_at=None) -> DataFrame:
    """Stored documents as the game_feeds table holds them."""
    when = fetched_at or dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    lines = []
    for d in docs:
        d = dict(d)
        d.setdefault("fetched_at", when.isoformat())
        lines.append(json.dumps(d))
    rdd = spark.sparkContext.parallelize(lines, 2)
    return spark.read.schema(schemas.STORED_DOCUMENT_SCHEMA).json(rdd)
