"""Word language model by deleted interpolation, scored over whole texts.

The probability of a word mixes its share after the previous word, its share in
the corpus and a uniform floor. How much each counts depends on how often the
previous word occurs: every frequency bucket has its own weights, learned by
expectation-maximisation on counts from which the predicted word was deleted.

Counting and scoring both walk the documents in the same chunks. A chunk sends
each distinct word and word pair once, by hash range. The ranges add up the
counts and return them, and the next pass reads only its own chunks' counts from
the shared folder, so texts are never shuffled.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.llm.words import hashed_words, mix, packed, range_edges, text_slices, unpacked
from puckframe.session import read_table, scratch_dir

#: Words that a task holds at a time: about 150 MB with all that is worked out from them.
CHUNK_WORDS = 1_000_000
#: Bytes of text that are split into words at a time.
_SLICE_BYTES = 2_000_000
#: Stored counts lie in blocks of about this many bytes, so that a task reads little besides its own.
_STORED_BLOCK = 4 << 20
#: Frequency buckets are powers of two; ratios for the weights are counted in steps of a quarter power.
RATIO_STEPS = 4
EM_ROUNDS = 60

_END = np.uint64(0x13198A2E03707344)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def is_held_out(doc_id: int) -> bool:
    """Whether a document is kept out of the model: one in seven, by its id."""
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


class _Chunk:
    """Tokens of some documents: their words, each text closed by an end token."""

    def __init__(self, held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.doc_ids, words, lengths = (np.concatenate(x) for x in zip(*held, strict=True))
        self.lengths = lengths + 1
        ends = np.cumsum(self.lengths) - 1
        tokens = np.empty(len(words) + len(lengths), np.uint64)
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[inner], tokens[ends] = words, _END
        before = np.concatenate([[_END], tokens[:-1]])
        before[np.concatenate([[0], ends[:-1] + 1])] = _END  # a text begins after another's end
        self.held_out = np.array([is_held_out(i) for i in self.doc_ids.tolist()])
        self.trained = np.repeat(~self.held_out, self.lengths)
        self.words, self.word_at = _numbered(tokens)
        self.pairs, self.pair_at = _numbered(mix(before * _PAIR + tokens))
        self.before_at = np.searchsorted(self.words, before).astype(np.int32)
        self.starts = ends + 1 - self.lengths
        content = mix(tokens + np.arange(len(tokens), dtype=np.uint64)).sum(dtype=np.uint64) ^ mix(self.doc_ids.astype(np.uint64)).sum(dtype=np.uint64)
        self.name = int(content.view(np.int64))

    def counts(self, at: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(at[self.trained], minlength=size).astype(np.uint64)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them."""
    distinct, places = np.unique(values, return_inverse=True)
    return distinct, places.astype(np.int32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    held, count = [], 0
    for part in (batch.slice(i, j - i) for batch in batches for i, j in text_slices(batch.column(1), _SLICE_BYTES)):
        words, first = hashed_words(part.column(1))
        held.append((part.column(0).to_numpy(zero_copy_only=False), words, np.diff(first)))
        count += len(words)
        if count >= CHUNK_WORDS:
            yield _Chunk(held)
            held, count = [], 0
    if held and sum(len(x[0]) for x in held):
        yield _Chunk(held)


_COUNTED = "bucket int, chunk long, pairs boolean, keys binary, counts binary, tokens long, types long"


def _count(docs: DataFrame, buckets: int) -> DataFrame:
    """Counts over all training texts for each chunk's distinct words and pairs, in the chunk's own order."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            rows = []
            for pairs, keys, at in ((False, chunk.words, chunk.word_at), (True, chunk.pairs, chunk.pair_at)):
                counts, edges = chunk.counts(at, len(keys)), range_edges(keys, buckets)
                rows += [(b, chunk.name, pairs, packed(keys[i:j]), packed(counts[i:j]), 0, 0) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
            yield _batch(rows)

    def add_up(table: pa.Table) -> pa.Table:
        rows, out = table.to_pylist(), []
        for pairs in (False, True):
            own = [r for r in rows if r["pairs"] == pairs]
            if own:
                keys = [unpacked(r["keys"]) for r in own]
                _, at = np.unique(np.concatenate(keys), return_inverse=True)
                counts = np.concatenate([unpacked(r["counts"]) for r in own])
                order = np.argsort(at, kind="stable")
                begins = np.flatnonzero(np.diff(at[order], prepend=-1))
                sums = np.add.reduceat(counts[order], begins)
                totals = (0, 0) if pairs else (int(sums.sum()), int((sums > 0).sum()))
                for r, found in zip(own, np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1]), strict=True):
                    out.append((r["bucket"], r["chunk"], pairs, None, packed(found), *totals))
                    totals = (0, 0)
        return pa.Table.from_batches([_batch(out)])

    return docs.mapInArrow(deal, _COUNTED).groupBy("bucket").applyInArrow(add_up, _COUNTED).drop("keys")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], [x.split()[0] for x in _COUNTED.split(", ")])


def _own_counts(chunk: _Chunk, folder: str, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: counts of the pair that it ends, of the word before it and of itself."""
    store, root = fs.FileSystem.from_uri(folder)
    slot = posixpath.join(root, f"slot={chunk.name % slots}")
    stored = pq.read_table(slot, filesystem=store, partitioning=None, columns=["bucket", "pairs", "counts"], filters=[("chunk", "=", chunk.name)]).to_pylist()
    found = []
    for pairs, keys in ((False, chunk.words), (True, chunk.pairs)):
        own = {r["bucket"]: r["counts"] for r in stored if r["pairs"] == pairs}
        counts = np.concatenate([unpacked(own[b]) for b in sorted(own)])
        if len(counts) != len(keys):
            raise RuntimeError("the documents changed between counting and scoring")
        found.append(counts.astype(np.float64))
    words, pairs = found
    return pairs[chunk.pair_at], words[chunk.before_at], words[chunk.word_at]


def _bucket(frequency: np.ndarray) -> np.ndarray:
    return np.where(frequency > 0, np.floor(np.log2(np.maximum(frequency, 1))) + 1, 0).astype(np.int64)


def _step(ratio: np.ndarray) -> np.ndarray:
    """A ratio in quarter powers of two, shifted to stay positive; 0 stands for 0."""
    return np.where(ratio > 0, np.round(np.log2(np.maximum(ratio, 1e-30)) * RATIO_STEPS) + 1000, 0).astype(np.int64)


def learn_weights(ratios: np.ndarray) -> np.ndarray:
    """Weights of pair, word and floor for each frequency bucket.

    ``ratios`` has rows of bucket, pair step, word step and how many tokens have
    them; steps are those of the probabilities over the floor's.
    """
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    for bucket in np.unique(ratios[:, 0]):
        own = ratios[ratios[:, 0] == bucket]
        parts = np.column_stack([*(np.where(own[:, k] > 0, 2.0 ** ((own[:, k] - 1000) / RATIO_STEPS), 0) for k in (1, 2)), np.ones(len(own))])
        mixed = np.array([0.0, 0.5, 0.5]) if bucket == 0 else np.full(3, 1 / 3)
        for _ in range(EM_ROUNDS):
            shares = parts * mixed
            mixed = ((shares / shares.sum(axis=1, keepdims=True)) * own[:, 3:]).sum(axis=0) / own[:, 3].sum()
        weights[bucket] = 0.999 * mixed + 0.001 * np.array([0, 0, 1])  # unseen words stay possible
    for bucket in set(range(1, 65)) - set(np.unique(ratios[:, 0]).tolist()):
        weights[bucket] = weights[max((b for b in np.unique(ratios[:, 0]) if b < bucket), default=0)]
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the documents that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words
    alone, add-one smoothed) and score (the interpolated model). Only doc_id and
    text are read. A null or empty text is one end token. With no training
    documents every token has the floor's probability. An empty table gives no
    rows. The documents must come from files or a checkpoint, in stable order.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    folder = scratch_dir(spark, "word-counts")
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = _count(docs, 4 * slots).withColumn("slot", F.pmod("chunk", F.lit(slots)))
    counted.repartition(slots, "slot").sortWithinPartitions("slot", "chunk").write.option("parquet.block.size", _STORED_BLOCK).partitionBy("slot").parquet(folder)
    kinds = "bucket int, chunk long, pairs boolean, counts binary, tokens long, types long, slot int"
    totals = spark.read.schema(kinds).parquet(folder).agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    tokens, types = map(int, totals)
    floor = 1 / (types + 1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            pair, before, word = (x[chunk.trained] - 1 for x in _own_counts(chunk, folder, slots))  # the predicted token is deleted
            after = np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0)
            steps = np.column_stack([_bucket(before), _step(after / floor), _step(word / max(tokens - 1, 1) / floor)])
            coded, rows = np.unique(steps @ np.array([1 << 24, 1 << 12, 1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(coded >> 24), pa.array((coded >> 12) & 4095), pa.array(coded & 4095), pa.array(rows)], ["bucket", "pair", "word", "rows"])

    # At most one row for each combination of steps, whatever the size of the corpus.
    tallied = docs.mapInArrow(tally, "bucket long, pair long, word long, rows long").groupBy("bucket", "pair", "word").agg(F.sum("rows")).collect()
    weights = learn_weights(np.array(sorted(map(tuple, tallied)), np.int64).reshape(-1, 4))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            pair, before, word = _own_counts(chunk, folder, slots)
            after = np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0)
            mixed = weights[_bucket(before)]
            model = np.log10(mixed[:, 0] * after + mixed[:, 1] * word / max(tokens, 1) + mixed[:, 2] * floor)
            base = np.log10((word + 1) / (tokens + types + 1))
            sums = [np.add.reduceat(x, chunk.starts) for x in ((word > 0).astype(np.int64), base, model)]
            columns = [chunk.doc_ids, chunk.held_out, chunk.lengths, sums[0], np.full(len(chunk.doc_ids), tokens), *sums[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, data_dir, "documents"))
