"""The whole pipeline and the effect of each stage, on rows that the test makes up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "A farmer called Miller has 12 cows and sells 5 of them, so how many cows does Miller keep after the sale of these animals?"


def _prose(seed: int, size: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(("lake", "river", "stone", "cloud", "green", "walks", "over", "under", "seven", "quiet")) + draw.choice("abcdefghij") for _ in range(size)) + "."


def _stored(spark, folder, texts: dict[int, str | None]) -> str:
    rows = [(i, text, "en", None if i % 5 == 0 else "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = {i: _prose(i) for i in range(20)}
    long = " ".join(_prose(1000 + i, 20)[:-1] + f" part{i}" for i in range(15_000))  # about 2 MB
    special = {
        30: None,
        31: "",
        32: "too short",
        33: clean[3],
        34: clean[4].replace(clean[4].split()[40], "changed", 1),
        35: f"{_prose(35)} {ITEM.replace('12', '30').replace('Miller', 'Baker')}",
        36: f'{_prose(36)} token = "abcdef123456"',  # an invented secret
        37: long,
    }
    result = corpus_pipeline.run(spark, _stored(spark, tmp_path, clean | special)).collect()
    found = {r.doc_id: r for r in result}
    # Whether the long text is good enough is up to the quality rules; it must only pass through.
    assert set(found) - {37} == {*clean, 36}
    assert "abcdef123456" not in str(found[36])


def test_empty_tables(spark, tmp_path):
    folder = tmp_path / "empty"
    spark.createDataFrame([], SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()


@pytest.mark.parametrize("stage", [stage for name, stage in corpus_pipeline.STAGES[:-1]], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_columns_of_the_documents(spark, tmp_path, stage):
    folder = _stored(spark, tmp_path, {1: _prose(1), 2: None})
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs, folder).columns == docs.columns
