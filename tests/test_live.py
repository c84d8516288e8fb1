"""Live scoring: the same polls give the same shots however they arrive, and only whole JSON objects count."""

from __future__ import annotations

from pyspark.sql import functions as F

from puckframe.session import read_table
from puckframe.streaming import live


def _new_shots(spark, folder, root, max_files=None):
    scorer = live.LiveScorer(str(root))
    scorer.run(live.snapshot_stream(spark, str(folder), max_files))
    rows = scorer.first_shots(spark, "new_shots").select(*live.NEW_SHOT_COLUMNS).collect()
    return sorted(map(str, rows))


def test_new_shots_do_not_depend_on_batches(spark, sf0001, tmp_path):
    polls = read_table(spark, sf0001, "live_snapshots").select("snapshot_id", "game_id", "polled_at", "received_at", "http_status", "body")
    polls.coalesce(1).write.parquet(str(tmp_path / "one"))
    late_first = polls.withColumn("part", F.when(F.col("snapshot_id") % 3 == 0, 0).otherwise(1))
    for part in (1, 0):
        late_first.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "several"))
    whole = _new_shots(spark, tmp_path / "one", tmp_path / "a")
    assert whole
    assert whole == _new_shots(spark, tmp_path / "several", tmp_path / "b", max_files=1)


def test_known_shots_are_written_again_only_when_an_earlier_poll_arrives_late(spark, sf0001, tmp_path):
    polls = read_table(spark, sf0001, "live_snapshots").select("snapshot_id", "game_id", "polled_at", "received_at", "http_status", "body")
    polls = polls.where(F.col("game_id") == polls.agg(F.min("game_id")).first()[0]).coalesce(1).cache()
    scorer = live.LiveScorer(str(tmp_path / "out"))
    written = []
    # The same polls, then copies received a day later, then copies received a day earlier.
    for shift, days in ((0, 0), (1_000_000, 1), (2_000_000, -1)):
        copies = polls.withColumn("snapshot_id", F.col("snapshot_id") + shift).withColumn("received_at", F.col("received_at") + F.make_dt_interval(F.lit(days)))
        copies.write.mode("append").parquet(str(tmp_path / "polls"))
        scorer.run(live.snapshot_stream(spark, str(tmp_path / "polls")))
        written.append(scorer.table(spark, "new_shots").count())
    assert written[0] > 0 and written == [written[0], written[0], 2 * written[0]]
    firsts = scorer.first_shots(spark, "new_shots")
    assert firsts.count() == written[0] and firsts.where("first_snapshot_id < 2000000").isEmpty()


def test_only_one_complete_object_is_valid_json(spark):
    # Made-up bodies.
    bodies = {1: '{"gamePk": 1} more', 2: '{"gamePk": 1}{"gamePk": 2}', 3: '{"gamePk": 1', 4: "[1]", 5: '\n{"gamePk": 1}', 6: '{"gamePk": "text"}', 7: '{"gamePk": 1, "a": 2, "a": {"b": 3}}', 8: '{"gamePk": 1}, {"gamePk": 2}', 9: '{"gamePk": 1}]'}
    polls = spark.createDataFrame([(i, 1, 200, b) for i, b in bodies.items()], "snapshot_id long, game_id long, http_status int, body string")
    reasons = {r.snapshot_id: r.reason for r in live.snapshot_quarantine(polls).collect()}
    assert [i for i in bodies if reasons.get(i) == "bad_json"] == [1, 2, 3, 4, 8, 9]


def test_latest_shot_parses_polls_before_its_steps(spark, sf0001):
    found = live.latest_shot(read_table(spark, sf0001, "live_snapshots"))
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == found.select("game_id").distinct().count() > 0
