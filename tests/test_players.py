"""Goals against expected goals by player."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from puckframe.operators import players
from puckframe.plans import evaluation
from puckframe.session import dataset_dir

PLAYERS = "players array<struct<playerType: string, player: struct<id: bigint, fullName: string>>>"


def test_the_last_player_of_a_role_counts(spark):
    # Made-up players.
    rows = [
        ([("Shooter", (1, "Ann")), ("Goalie", (2, "Bo")), ("Scorer", (3, "Cy"))],),
        ([("Shooter", (1, "Ann")), ("Shooter", (None, "No Id"))],),
        ([("Goalie", None), ("Assist", (4, "Di"))],),
        ([],),
        (None,),
    ]
    found = spark.createDataFrame(rows, PLAYERS).select(players.players_in_roles(F.col("players")).alias("roles")).collect()
    assert [[tuple(p) for p in r.roles or []] for r in found] == [[("shooter", 3, "Cy"), ("goalie", 2, "Bo")], [], [], [], []]


def test_players_are_told_apart_by_id_and_named_by_their_last_play(spark):
    shot = lambda game, idx, goal, score, *roles: (2019, game, idx, goal, score, list(roles))
    rows = [
        shot(1, 5, True, 0.25, ("shooter", 7, "Ann Able"), ("goalie", 9, "Bo")),
        shot(2, 1, False, 0.5, ("shooter", 7, "Ann Baker"), ("goalie", 8, "Bo")),
        shot(1, 9, False, 0.125, ("shooter", 7, "Ann Able")),
    ]
    kinds = "season int, game_id long, event_idx int, is_goal boolean, score double, roles array<struct<role: string, player_id: bigint, player_name: string>>"
    found = {tuple(r) for r in players.player_totals(spark.createDataFrame(rows, kinds)).collect()}
    assert found == {(2019, "shooter", 7, "Ann Baker", 3, 1, 0.875, 0.125), (2019, "goalie", 9, "Bo", 1, 1, 0.25, 0.75), (2019, "goalie", 8, "Bo", 1, 0, 0.5, -0.5)}


def test_one_season_reads_one_folder_and_gives_its_rows(spark, sf001):
    rounded = lambda df: {(*tuple(r)[:6], round(r.xg, 9)) for r in df.collect()}
    full = rounded(evaluation.player_xg(spark, sf001))
    season = max(r[0] for r in full)
    part = evaluation.player_xg(spark, sf001, season=season)
    assert rounded(part) == {r for r in full if r[0] == season}
    path = dataset_dir(spark, sf001, "warehouse", "scored_shots", "-".join(evaluation.PLAYER_MODEL))
    assert {f.split("/season=")[1].split("/")[0] for f in spark.read.parquet(path).where(F.col("season") == season).inputFiles()} >= {str(season)}
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and f"season#" in plan


def test_an_unknown_model_scores_nobody(spark, sf0001):
    assert evaluation.player_xg(spark, sf0001, model=("no-such-model", "1")).collect() == []


@pytest.mark.parametrize("team", ["NOBODY"])
def test_a_team_without_shots_has_no_players(spark, sf0001, team):
    assert evaluation.player_xg(spark, sf0001, team_shot=team).collect() == []
