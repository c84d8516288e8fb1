"""Downloading documents by id from a file mirror: parsed bodies and recorded failures."""

from __future__ import annotations

import json
import os
import tempfile

from puckframe.sources import fetch


def test_fetch_records_failures_and_parses_bodies(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up documents for the test: one game, one not-found payload, one cut-off body.
    game = {"gamePk": 2019020001, "gameData": {"datetime": {"dateTime": "2019-10-02T23:00:00Z"}}}
    not_found = {"messageNumber": 2, "message": "Game data couldn't be found"}
    with open(os.path.join(folder, "2019020001.json"), "w") as fh:
        json.dump(game, fh)
    with open(os.path.join(folder, "2019020002.json"), "w") as fh:
        json.dump(not_found, fh)
    with open(os.path.join(folder, "2019020003.json"), "w") as fh:
        fh.write('{"gamePk": 2019020003, "gameDa')
    ids = spark.createDataFrame([(2019020001,), (2019020002,), (2019020003,), (2019020004,), (2019020001,)], "game_id long")
    out = fetch.fetch_documents(ids, "file://" + folder + "/{game_id}.json", partitions=3).cache()
    rows = {r["game_id"]: r for r in out.collect()}
    assert sorted(rows) == [2019020001, 2019020002, 2019020003, 2019020004]
    assert rows[2019020004]["status"] is None and "No such file" in rows[2019020004]["error"]
    assert rows[2019020001]["status"] == 200 and json.loads(rows[2019020001]["body"]) == game
    docs = {r["gamePk"]: r for r in fetch.fetched_documents(out).collect()}
    assert docs[2019020001]["gameData"]["datetime"]["dateTime"] == "2019-10-02T23:00:00Z"
    assert docs[2019020002]["messageNumber"] == 2
    assert 2019020003 not in docs
    failures = {r["game_id"]: r for r in fetch.fetch_failures(out).collect()}
    assert sorted(failures) == [2019020003, 2019020004]
    assert failures[2019020003]["status"] == 200 and "not a whole JSON" in failures[2019020003]["error"]


def test_fetched_documents_are_handed_on_a_few_at_a_time():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = list(range(2019020001, 2019020001 + 3 * fetch.HELD_DOCUMENTS + 1))
    frames = list(fetch.fetched_batches(ids, "file://" + folder + "/{game_id}.json"))
    assert [len(f) for f in frames] == [fetch.HELD_DOCUMENTS] * 3 + [1]
    assert [i for f in frames for i in f["game_id"]] == ids
