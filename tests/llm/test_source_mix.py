"""The source mix against a plain version, on rows that the tests make up."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from puckframe.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, draw string, copies int"


def _targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out by weight, give back what is above twice a source's size, and repeat."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, targets, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level >= 2 * sizes[s]}
        if not above:
            return targets | {s: weight[s] * level for s in free}
        targets |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        free -= above
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n", "one", "x " * 5000, "## $$ %% 12"] + [f"word{i} " * (3 + i % 40) + "and some other text" for i in range(600)]
    rows = [(i, t, None if i % 11 == 0 else ("big" if i % 3 else f"s{i % 5}é"), "a", "b", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[20:22] + [(None, "no id here", "s1é", None, None, None)], SCHEMA)


def test_sources_come_near_their_targets(docs):
    rows = source_mix.mix_report(docs).collect()
    given = docs.collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in rows) == Counter((r.doc_id, r.source, len((r.text or "").split())) for r in given)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    sizes = {s: sum(r["size"] for r in own) for s, own in by_source.items()}
    targets = _targets(sizes)
    for source, own in by_source.items():
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(sizes[source], round(targets[source], 6))}
        assert abs(sum(r.taken for r in own) - targets[source]) <= max(r["size"] for r in own)
        assert all(r.taken == r.copies * r["size"] <= 2 * r["size"] for r in own)
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1  # whole epochs come first


def test_mix_does_not_depend_on_partitions(docs):
    as_set = lambda df: Counter(map(tuple, df.select("doc_id", "taken").collect()))
    assert as_set(source_mix.mix_report(docs.repartition(7))) == as_set(source_mix.mix_report(docs.coalesce(1)))
    assert as_set(source_mix.mix_report(docs, seed=1)) != as_set(source_mix.mix_report(docs))


def test_mixed_documents_repeat_whole_rows(docs):
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    expected = Counter()
    for r in source_mix.mix_report(docs).collect():
        expected[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == +expected


def test_better_documents_are_drawn_first(spark):
    rows = [(i, ("plain words of different kinds make good prose " if i % 2 else "## 11 ") * 8, "a" if i < 2000 else "b", "", "", 0) for i in range(2200)]
    copies = defaultdict(int)
    for r in source_mix.mix_report(spark.createDataFrame(rows, SCHEMA), weights=(1, 9), share=0.5).collect():
        copies[r.source, r.doc_id % 2] += r.copies
    assert copies["a", 1] > 2 * copies["a", 0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert source_mix.mix_report(empty).collect() == source_mix.mixed_documents(empty).collect() == []
    wordless = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    assert [(r["size"], r.target, r.taken) for r in source_mix.mix_report(wordless).collect()] == [(0, 0.0, 0)]
