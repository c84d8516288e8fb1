"""Declared schemas of the raw game documents and live polls.

Only the fields the jobs use are declared.  Reading Parquet or JSON with
these schemas lets Spark prune every other nested field at the scan.
"""

from __future__ import annotations


PLAY_DDL = """
    result: STRUCT<
        event: STRING, description: STRING, secondaryType: STRING,
        emptyNet: BOOLEAN, penaltyMinutes: INT, strength: STRUCT<code: STRING, name: STRING>>,
    about: STRUCT<period: INT, periodTime: STRING, goals: STRUCT<home: INT, away: INT>>,
    coordinates: STRUCT<x: DOUBLE, y: DOUBLE>,
    team: STRUCT<triCode: STRING, name: STRING>,
    players: ARRAY<STRUCT<playerType: STRING, player: STRUCT<id: BIGINT, fullName: STRING>>>
"""

SIDE_DDL = "STRUCT<rinkSide: STRING, shotsOnGoal: INT>"

DOCUMENT_DDL = f"""
    gamePk BIGINT,
    messageNumber INT,
    message STRING,
    gameData STRUCT<
        datetime: STRUCT<dateTime: STRING>,
        teams: STRUCT<
            home: STRUCT<triCode: STRING, abbreviation: STRING>,
            away: STRUCT<triCode: STRING, abbreviation: STRING>>>,
    liveData STRUCT<
        linescore: STRUCT<
            periods: ARRAY<STRUCT<home: {SIDE_DDL}, away: {SIDE_DDL}>>,
            shootoutInfo: STRUCT<
                home: STRUCT<scores: INT, attempts: INT>,
                away: STRUCT<scores: INT, attempts: INT>>>,
        plays: STRUCT<
            currentPlay: STRUCT<about: STRUCT<goals: STRUCT<home: INT, away: INT>>>,
            allPlays: ARRAY<STRUCT<{PLAY_DDL}>>>>
"""


def _compact(ddl: str) -> str:
    return " ".join(ddl.split())


# Schemas are DDL text, accepted by ``DataFrameReader.schema`` and ``from_json``.

# A game document as it arrives from the league service.
DOCUMENT_SCHEMA = _compact(DOCUMENT_DDL)

# A stored game document: the document plus the time it was stored.
STORED_DOCUMENT_SCHEMA = _compact(DOCUMENT_DDL + ", fetched_at TIMESTAMP")

CORRUPT_FIELD = "_corrupt_record"

# A live poll body parsed as JSON; the extra field keeps unparsable text.
POLL_BODY_SCHEMA = _compact(DOCUMENT_DDL + f", {CORRUPT_FIELD} STRING")

LIVE_SNAPSHOT_SCHEMA = (
    "snapshot_id BIGINT, game_id BIGINT, polled_at TIMESTAMP, received_at TIMESTAMP, "
    "http_status INT, body STRING"
)

PREDICTION_LOG_SCHEMA = (
    "prediction_id BIGINT, logged_at TIMESTAMP, batch_id BIGINT, model_name STRING, "
    "model_version STRING, game_id BIGINT, event_idx INT, score DOUBLE"
)
