"""Periodic runs against a plain search, on texts that the tests make up."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from puckframe.llm import periodic_runs


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Try every period: maximal stretches of words equal to those one period on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    draw = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x y " * 6, "\x0b".join("ab" * 9)]
    for k in (1, 2, 3, 8):
        texts += [draw.choice((" ", "\n")).join(draw.choice("abcdefgh"[:k]) for _ in range(draw.randrange(60))) for _ in range(150)]
    for _ in range(200):  # prose with repeated phrases inside
        words = [f"w{draw.randrange(50)}" for _ in range(draw.randrange(80))]
        for _ in range(draw.randrange(1, 4)):
            phrase = [f"w{draw.randrange(50)}" for _ in range(draw.randrange(1, 7))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = (phrase * 7)[: draw.randrange(3 * len(phrase), 7 * len(phrase))]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def texts(spark):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in rows + rows[4:6]], "doc_id long, text string, runs int, collapsed string")
    return docs.repartition(3), dict(rows)


def test_runs_match_a_plain_search(texts):
    docs, given = texts
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == len(given) + 2
    for row in found:
        words = (given[row.doc_id] or "").encode().split()
        runs = _plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.n_words == len(words)
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_sums_up_the_runs(texts):
    docs, given = texts
    for row in periodic_runs.run_report(docs).collect():
        words = (given[row.doc_id] or "").encode().split()
        runs = _plain_runs(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()


def test_every_run_lies_in_a_repeating_stretch():
    draw = random.Random(9)
    for _ in range(300):
        words = periodic_runs.np.array([draw.randrange(3) for _ in range(40)] + [1, 2] * draw.randrange(5))
        stretches = list(periodic_runs.repeating_stretches(words, periodic_runs.np.array([0, len(words)])))
        for start, length, _ in periodic_runs.runs_of(words):
            assert any(a <= start and start + length <= b for a, b in stretches)


def test_an_empty_table_has_no_rows(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_very_long_text(spark):
    text = "begin " + "one two three " * 100_000 + "end"
    row = periodic_runs.find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert ([tuple(r) for r in row.runs], row.collapsed) == ([(1, 300_000, 3)], "begin one two three end")
