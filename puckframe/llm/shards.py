"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

Documents with equal texts form a group that should stay in one shard. Tasks
each difference the groups of one hash range into bundles: the two partial
partitions with the largest spread are combined in opposite order, largest part
to smallest, until one is left. The bundles of all ranges are then differenced
into shards in the same way. Their number depends on the ranges alone, so no
task sees all groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckframe.session import cut_lineage, read_table


#: Bundles that a range makes, by turns. Small bundles level out what large ones leave.
BUNDLES = (16, 128)


def differenced(sizes: np.ndarray) -> np.ndarray:
    """Place partial partitions into shared shards.

    ``sizes`` has a row for each partial partition and a column for each of its
    parts. The result has the same shape and names each part's shard; the parts
    of a row get different shards.
    """
    count, shards = sizes.shape
    order = np.argsort(-sizes, axis=1, kind="stable")
    sums = [tuple(row) for row in np.take_along_axis(sizes, order, axis=1).tolist()]
    waiting = [(row[-1] - row[0], i) for i, row in enumerate(sums)]
    heapq.heapify(waiting)
    joined: list[tuple[int, int, list[int]]] = []
    while len(waiting) > 1:
        _, a = heapq.heappop(waiting)
        _, b = heapq.heappop(waiting)
        total = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        ranked = sorted(range(shards), key=total.__getitem__, reverse=True)
        sums.append(tuple(total[i] for i in ranked))
        joined.append((a, b, ranked))
        heapq.heappush(waiting, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    shard_of: dict[int, list[int]] = {len(sums) - 1: list(range(shards))}
    for node, (a, b, ranked) in zip(range(len(sums) - 1, count - 1, -1), reversed(joined), strict=True):
        own, left = shard_of.pop(node), [0] * shards
        for place, i in enumerate(ranked):
            left[i] = own[place]
        shard_of[a], shard_of[b] = left, left[::-1]
    placed = np.empty_like(order)
    for i, own in shard_of.items():
        placed[i, order[i]] = own
    return placed


def sharded_documents(docs: DataFrame, shards: int = 16, ranges: int | None = None) -> DataFrame:
    """A shard for every document: doc_id, size, text_crc32, shard, slot.

    Shards get nearly equal bytes. ``size`` is the text's UTF-8 length plus one
    for its end; a null text counts as empty. Equal texts share a shard; where
    their bytes exceed a fair share, the other shards are levelled around it. ``slot`` numbers a
    shard's documents from 0 in ascending doc_id order within hash ranges.
    Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(
        F.col("doc_id").cast("long"), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key"),
    )
    keyed = cut_lineage(keyed)
    whole = keyed.agg((F.sum("size") / (2 * shards)).alias("many_bytes"), (F.count("*") / (2 * shards)).alias("many_rows"))
    groups = cut_lineage(keyed.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies")))
    parts = groups.select("text_key", "bytes", F.pmod(F.xxhash64("text_key"), F.lit(ranges)).cast("int").alias("range"))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["bytes", "text_key"], ascending=False)
        frame["part"] = _placed(frame["bytes"], BUNDLES[frame["range"].iloc[0] % len(BUNDLES)])
        return frame[["text_key", "range", "part", "bytes"]]

    placed = cut_lineage(parts.groupBy("range").applyInPandas(place, "text_key string, range int, part int, bytes long"))

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(frames)
        if len(frame):
            frame = frame.sort_values(["bytes", "range", "part"], ascending=False)
            yield frame.assign(shard=_placed(frame["bytes"], shards))[["range", "part", "shard"]]

    sums = placed.groupBy("range", "part").agg(F.sum("bytes").alias("bytes"))  # one row a bundle
    shard_of_part = cut_lineage(sums.coalesce(1).mapInPandas(combine, "range int, part int, shard int"))
    shard_of_text = cut_lineage(placed.join(shard_of_part, ["range", "part"]).select("text_key", "shard"))
    # Texts with very many copies, at most 4 * shards of them, stay out of the shuffle.
    frequent = groups.join(F.broadcast(whole), (F.col("bytes") > F.col("many_bytes")) | (F.col("copies") > F.col("many_rows"))).select("text_key")  # one row
    frequent = cut_lineage(shard_of_text.join(F.broadcast(frequent), "text_key"))
    others = keyed.join(F.broadcast(frequent), "text_key", "left_anti").join(shard_of_text, "text_key")
    located = cut_lineage(keyed.join(F.broadcast(frequent), "text_key").unionByName(others).select("doc_id", "size", "text_crc32", "shard"))
    return _numbered(located, ranges)


def _placed(sizes: pd.Series, parts: int) -> np.ndarray:
    """A part for each of these sizes."""
    alone = np.zeros((len(sizes), parts), np.int64)
    alone[:, 0] = sizes
    return differenced(alone)[:, 0]


def _numbered(located: DataFrame, ranges: int) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard, counted range by range."""
    dealt = located.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)).cast("int"))
    counts = dealt.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id")) - 1
    return dealt.withColumn("place", own).join(F.broadcast(offsets), ["shard", "range"]).select(  # ranges * shards rows
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    placed = sharded_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))
