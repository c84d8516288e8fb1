"""The document archive gives every value back, and a rerun adds nothing."""

from __future__ import annotations

import os
from collections import Counter
from glob import glob

from puckframe.plans import games
from puckframe.session import dataset_dir, scratch_dir
from puckframe.sources import archive
from tests import feedkit


def _texts(df) -> Counter:
    return Counter(str(r) for r in df.collect())


def test_documents_come_back_unchanged_twice_in_a_row(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "game_feeds.parquet"))
    path = dataset_dir(spark, sf0001, "archive", "game_feeds")
    kept = _texts(docs.where("messageNumber IS NULL"))
    first = _texts(games.archive_feeds(spark, sf0001))
    files = sorted(glob(f"{path}/**/part-*", recursive=True))
    assert _texts(archive.restored_documents(spark, path, docs.schema)) == kept
    assert _texts(games.archive_feeds(spark, sf0001)) == first
    assert sorted(glob(f"{path}/**/part-*", recursive=True)) == files
    assert all("game_type=" in f and "season=" in f for f in files)


def test_only_missing_copies_are_added(spark):
    # Made-up games with odd texts.
    odd = feedkit.play("Goal", x=1.5, y=-2.25, description="é\n\"quoted\"   " + "x" * 200_000)
    a = feedkit.document(2019020001, [odd])
    b = feedkit.document(2019030001, [])
    path = scratch_dir(spark, "archive-test")
    one, all_docs = feedkit.stored(spark, [a, b]), feedkit.stored(spark, [a, a, b, {"gamePk": 2019020002, "messageNumber": 2}])
    archive.archive_documents(one, path)
    archive.archive_documents(all_docs, path)
    archive.archive_documents(one, path)
    restored = archive.restored_documents(spark, path, one.schema)
    assert _texts(restored) == _texts(feedkit.stored(spark, [a, a, b]))
    sizes = {(r.game_id, r.game_type, r.n_plays, r.n_players, r.description_length) for r in archive.document_sizes(restored).collect()}
    assert sizes == {(2019020001, 2, 1, 2, 200_013), (2019030001, 3, 0, 0, 0)}
