"""Import of old CSV shot tables: hand-written files, made up for the tests, against Python's own CSV reader."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest

from puckframe.plans import games
from puckframe.session import dataset_dir
from puckframe.sources import exports

HEADER = "season,game time,period,period time,game id,home team,away team,goal,team shot,coordinates,shooter,goalie,shot type,empty net,strength,home goal,away goal"
LINE = '1996,1997-01-13T23:00:00Z,1,02:37,1996020001,ENL,HTJ,False,HTJ,"[36.0, 21.5]",Ann Able,Bo Baker,Wrist Shot,,,0,0'


def _day(n: int) -> dt.datetime:
    return dt.datetime(2016, 1, n, tzinfo=dt.timezone.utc)


def _import(spark, *files: str) -> tuple[list, dict]:
    rows = [(i, _day(1), f"f{i}.csv", content) for i, content in enumerate(files)]
    table = spark.createDataFrame(rows, "export_id long, exported_at timestamp, file_name string, content string")
    lines = exports.typed_lines(exports.export_lines(exports.latest_exports(table))).collect()
    good = sorted((r for r in lines if not r.is_bad), key=lambda r: (r.file_name, r.line_no))
    return good, {(r.file_name, r.line_no): r.line for r in lines if r.is_bad}


def test_headers_in_any_order_case_and_spacing(spark):
    names, values = HEADER.split(","), next(csv.reader([LINE]))
    quoted = [f'"{v}"' if "," in v else v for v in values]
    turned = "\ufeff" + ", ".join(n.title() for n in reversed(names)) + "\r\n" + ",".join(reversed(quoted)) + "\r\n"
    good, bad = _import(spark, f"{HEADER}\n{LINE}\n", turned, HEADER.replace(" ", "_") + "\n" + LINE)
    assert not bad and len(good) == 3
    assert tuple(good[0])[1:-2] == tuple(good[1])[1:-2] == tuple(good[2])[1:-2]  # all but file and line text
    row = good[0]
    assert (row.season, row.game_id, row.is_goal, row.x_shot, row.y_shot, row.shooter) == (1996, 1996020001, False, 36.0, 21.5, "Ann Able")
    assert (row.empty_net, row.strength, row.home_goal, row.line_no) == (None, None, 0, 1)


def test_quotes_commas_and_absent_columns(spark):
    text = 'shooter,coordinates,goalie\n"Able, Jr.","[1.0, ]"," spaced "\n\n"Ann ""Ace"" Able","[, 2]",\n"",,""\n'
    good, bad = _import(spark, text)
    assert not bad
    assert [(r.line_no, r.shooter, r.x_shot, r.y_shot, r.goalie) for r in good] == [
        (1, "Able, Jr.", 1.0, None, " spaced "),
        (2, 'Ann "Ace" Able', None, 2.0, None),
        (3, None, None, None, None),
    ]
    assert {r.season for r in good} == {None}


@pytest.mark.parametrize(
    "line",
    [
        ",".join(LINE.split(",")[:9]),  # cut off
        LINE + ",one more",
        LINE.replace("1996,", "n/a,", 1),
        LINE.replace(",1,02:37", ",1.5,02:37"),
        LINE.replace("False", "maybe"),
        LINE.replace("[36.0, 21.5]", "[left, 21.5]"),
        LINE.replace("[36.0, 21.5]", "36.0; 21.5"),
        LINE.replace("1997-01-13T23:00:00Z", "yesterday"),
        LINE.replace("Ann Able", '"Ann" Able'),
        LINE.replace("Ann Able", '"Ann Able'),
    ],
)
def test_lines_that_do_not_fit_are_set_aside(spark, line):
    good, bad = _import(spark, f"{HEADER}\n{line}\n{LINE}\n")
    assert bad == {("f0.csv", 1): line}
    assert [r.line_no for r in good] == [2]


def test_the_newest_export_of_a_file_counts(spark):
    table = [(1, _day(2), "a", "shooter\nnew"), (2, _day(1), "a", "shooter\nold"), (3, _day(1), "b", "shooter\nlow"), (4, _day(1), "b", "shooter\nhigh"), (5, _day(1), "c", ""), (6, _day(1), "d", "shooter")]
    exported = spark.createDataFrame(table, "export_id long, exported_at timestamp, file_name string, content string")
    lines = exports.typed_lines(exports.export_lines(exports.latest_exports(exported)))
    assert sorted((r.file_name, r.shooter) for r in lines.collect()) == [("a", "new"), ("b", "high")]


def test_stored_exports_match_the_csv_reader(spark, sf001):
    rows = games.import_shot_exports(spark, sf001).collect()
    bad = spark.read.parquet(dataset_dir(spark, sf001, "warehouse", "export_quarantine")).collect()
    latest = {}
    for r in spark.read.parquet(os.path.join(sf001, "shot_exports.parquet")).orderBy("exported_at", "export_id").collect():
        latest[r.file_name] = r.content
    found = {(r.file_name, r.line_no): r for r in rows}
    n_lines = 0
    for name, content in latest.items():
        reader = csv.reader(io.StringIO(content.removeprefix("\ufeff")))
        header = [h.strip().lower().replace(" ", "_") for h in next(reader)]
        for number, values in enumerate(reader, 1):
            n_lines += 1
            if (name, number) in found:
                given, row = dict(zip(header, values, strict=True)), found[name, number]
                assert (row.shooter, row.goalie, row.shot_type) == tuple(given[c] or None for c in ("shooter", "goalie", "shot_type"))
                assert (str(row.is_goal), str(row.game_id), str(row.period)) == (given["goal"], given["game_id"], given["period"])
                assert given["coordinates"] == f"[{row.x_shot}, {'' if row.y_shot is None else row.y_shot}]"
    assert n_lines == len(rows) + len(bad)
