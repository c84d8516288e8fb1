"""Game headers, the season catalog, missing games and repeated ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from feedkit import document, play, stored

from puckframe.plans import games

PLAYOFF_GAME = 2019030111


def _folder(spark) -> str:
    """Made-up documents: one game stored twice, one playoff game, one without plays."""
    early, late = (dt.datetime(2022, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    old = stored(spark, [document(2019020001, [play("Shot")], final=(1, 0)), document(2019020002, [])], early)
    new = stored(spark, [document(2019020001, [play("Shot"), play("Goal")], final=(2, 1)), document(PLAYOFF_GAME, [play("Shot")], home="AAA")], late)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old.union(new).write.parquet(os.path.join(folder, "game_feeds.parquet"))
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_headers_use_the_latest_document_and_leave_plays_behind(spark):
    folder = _folder(spark)
    summary = games.game_summary(spark, folder)
    assert {r["game_id"]: (r["home_goals"], r["away_goals"], r["home_sog"]) for r in summary.collect()} == {2019020001: (2, 1, 30), PLAYOFF_GAME: (0, 0, 30)}
    catalog = games.season_catalog(spark, folder)
    assert sum(r["n_games"] for r in catalog.collect()) == 2
    assert {t for r in catalog.collect() for t in r["teams"]} == {"HOM", "AWY", "AAA"}
    for df in (summary, catalog):
        kept = [line for line in _plan(df).splitlines() if "max_by" in line]
        assert kept and not any("AS plays" in line or ", plays," in line for line in kept)


def test_missing_games_leave_out_kept_ones_only(spark):
    missing = {r["game_id"] for r in games.missing_games(spark, _folder(spark)).collect()}
    assert 2019020002 in missing and 2019030112 in missing
    assert not missing & {2019020001, PLAYOFF_GAME}


def test_a_second_ingest_adds_no_rows(spark):
    folder = _folder(spark)
    for _ in range(2):
        rows = {r["game_id"]: r["n_plays"] for r in games.ingest_game_feeds(spark, folder).collect()}
        assert rows == {2019020001: 2, PLAYOFF_GAME: 1}
        assert games.ingest_game_feeds(spark, folder).count() == 2
