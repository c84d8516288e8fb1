"""Align the tokens of two tokenizers over a corpus and count which ones go together.

Texts become Arrow lists of tokens; words that repeat are encoded once per worker.
Flattened, with their document as parent, the tokens get running byte ends within each
document. A hash join on document and end lays both tokenizers' tokens side by side:
each row is a stretch of bytes that one token of either side covers, so it links the
two. Where a token of both sides ends, a group of equal text ends. Each task counts the
documents of its token pairs, Spark adds the counts up and hands every chunk of
documents the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.session import cut_lineage, read_table

#: Characters of text that are aligned at a time, and that share one chunk's table of pairs.
SLICE_CHARS = 2_500_000
CHUNK_CHARS = 12_000_000
#: Memory for the pieces of text that a worker has met and their ids; beyond it the worker starts afresh.
KEPT_BYTES = 32_000_000
#: Byte ends within a document take this many bits of a join key, the document's number the others.
_END_BITS = 40
#: White space as tokenizers see it. Neither tokenizer joins what comes before a space to it, unless that is white space too.
_WHITE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_WIDE_SPACE = re.compile(f"[{_WHITE}] ")
_CUT = re.compile(f"(?<=[^{_WHITE}])(?= )")

_CHUNKS = (
    "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
    "pairs array<long>, documents array<long>, n_pairs array<int>, pair_at array<int>, times array<int>"
)
_DOCUMENTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class TokenizerPair:
    """A byte-level BPE (A) and a piece BPE with byte fallback (B), both given by their files' content."""

    def __init__(self, byte_json: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_json), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level tokenizers write as themselves
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = {i: token for token, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(map(letters.get, vocabulary.get(i, ""))) for i in range(max(vocabulary) + 1)]
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in own]) for own in (self.bytes_a, self.bytes_b))
        self.all_a, self.all_b = (pa.array(own, pa.large_binary()) for own in (self.bytes_a, self.bytes_b))
        self.space_b = self.b.piece_to_id("▁")
        numbers = np.arange(max(len(self.bytes_a), len(self.bytes_b))).astype(str).astype(object)
        #: Each id in decimal with "," after it, then "|", then ";".
        self.written = pa.array(np.stack([numbers + mark for mark in ",|;"], axis=1).ravel(), pa.large_string())
        self.known = self._encoded(pa.array([], pa.string()))

    def places(self, pieces: pa.StringArray) -> pa.Array:
        """Where ``known`` has each of some distinct pieces, after encoding those that it lacks."""
        if self.known.nbytes > KEPT_BYTES:
            self.known = self.known.slice(0, 0)
        new = pieces.filter(pc.invert(pc.is_in(pieces, value_set=self.known["piece"])))
        if len(new):
            self.known = pa.concat_tables([self.known, self._encoded(new)]).combine_chunks()
        return pc.index_in(pieces, value_set=self.known["piece"])

    def _encoded(self, pieces: pa.StringArray) -> pa.Table:
        ids_a, ids_b, exact = self.encode(pieces.to_pylist())
        return pa.table({"piece": pieces, "a": ids_a, "b": ids_b, "exact": exact})

    def encode(self, pieces: list[str]) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """Ids of both tokenizers for each piece behind a space, and whether both give the piece's bytes."""
        spaced = [" " + p for p in pieces]
        ids_a = [found.ids for found in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        ids_b = [found or [self.space_b] for found in self.b.encode(pieces, num_threads=1)]
        lists_a, lists_b = (pa.array(ids, pa.list_(pa.int32())) for ids in (ids_a, ids_b))
        whole = pa.array(spaced, pa.large_string()).cast(pa.large_binary())
        return lists_a, lists_b, _spell(lists_a, self.all_a, whole) & _spell(lists_b, self.all_b, whole)


def _joined(parts: pa.LargeBinaryArray) -> np.ndarray:
    """The bytes of all parts, one after the other."""
    return np.frombuffer(parts.buffers()[2] or b"", np.uint8)[: pc.sum(pc.binary_length(parts)).as_py() or 0]


def _spell(lists: pa.ListArray, token_bytes: pa.LargeBinaryArray, whole: pa.LargeBinaryArray) -> np.ndarray:
    """Whether each list's tokens, joined, are the bytes of ``whole`` at its place."""
    tokens, sizes = token_bytes.take(lists.flatten()), pc.binary_length(whole).to_numpy()
    ends = np.append(0, np.cumsum(pc.binary_length(tokens).to_numpy()))[lists.offsets.to_numpy()]
    same = np.diff(ends) == sizes
    if not same.all():  # compare only lists of the right length
        tokens = token_bytes.take(lists.filter(pa.array(same)).flatten())
        whole = whole.filter(pa.array(same))
    differs = np.append(0, np.cumsum(_joined(tokens) != _joined(whole)))
    same[same] = np.diff(differs[np.append(0, np.cumsum(sizes[same]))]) == 0
    return same


@lru_cache(maxsize=2)
def _loaded(byte_json: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_json, piece_model)


def _pieces(texts: list[str]) -> pa.ListArray:
    """Parts of each text that encode on their own, each without the space before it."""
    wide = np.array([not text or text[0] == " " or _WIDE_SPACE.search(text) is not None for text in texts], bool)
    at_spaces = pc.split_pattern(pa.array(compress(texts, ~wide), pa.string()), " ")
    others = pa.array([[part[1:] for part in _CUT.split(" " + text)] if text else [] for text in compress(texts, wide)], pa.list_(pa.string()))
    return pa.concat_arrays([at_spaces, others]).take(pa.array(np.argsort(np.argsort(wide, kind="stable"))))


def _tokens(lists: pa.ListArray, sizes: np.ndarray, of_document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flattened token ids with their document's number and join key (document and byte end in it)."""
    ids = pc.list_flatten(lists).to_numpy()
    parents = of_document[pc.list_parent_indices(lists).to_numpy()]
    ends = np.cumsum(sizes[ids])
    first = np.flatnonzero(np.diff(parents, prepend=-1))
    before = np.repeat(np.append(0, ends[first[1:] - 1])[: len(first)], np.diff(np.append(first, len(ids))))
    return ids, parents, (parents.astype(np.int64) << _END_BITS) + ends - before


class AlignedSlice:
    """Some texts' tokens side by side: counts and group checksums by text, and its links by pair of ids."""

    def __init__(self, texts: list[str], tokenizers: TokenizerPair) -> None:
        split = _pieces(texts)
        of_document = pc.list_parent_indices(split).to_numpy()
        pieces = split.flatten().dictionary_encode()
        at = tokenizers.places(pieces.dictionary).take(pieces.indices).to_numpy()
        lists_a, lists_b, exact = (tokenizers.known[name].combine_chunks() for name in ("a", "b", "exact"))
        inexact = np.bincount(of_document, weights=~exact.to_numpy(zero_copy_only=False)[at], minlength=len(texts)) > 0
        used = ~inexact[of_document]
        at, of_document = pa.array(at[used]), of_document[used]
        a, in_a, key_a = _tokens(lists_a.take(at), tokenizers.sizes_a, of_document)
        b, in_b, key_b = _tokens(lists_b.take(at), tokenizers.sizes_b, of_document)

        tables = [pa.table({"key": key, name: ids}) for key, name, ids in ((key_a, "a", a), (key_b, "b", b))]
        both = tables[0].join(tables[1], "key", join_type="full outer", use_threads=False).combine_chunks().sort_by("key")
        ends_a, ends_b = (both[name].is_valid().to_numpy() for name in "ab")
        # The token that covers a stretch is the next one to end.
        pairs = pc.add(pc.shift_left(pc.fill_null_backward(both["a"]).cast(pa.int64()), 32), pc.fill_null_backward(both["b"]).cast(pa.int64()))
        links = pa.table({"document": pc.shift_right(both["key"], _END_BITS), "pair": pairs})

        count = lambda parents: np.bincount(parents, minlength=len(texts))
        self.n_a, self.n_b, self.n_links = count(in_a), count(in_b), count(links["document"].to_numpy())
        self.n_groups = count(links["document"].to_numpy()[ends_a & ends_b])
        self.links = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
        self.checksums = self._written_groups(tokenizers.written, a, b, ends_b[ends_a], ends_a[ends_b])

    def _written_groups(self, written: pa.Array, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        until_a, until_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + until_b[group_a]] = 3 * a.astype(np.int64) + last_a  # A's last id of a group ends in "|"
        order[np.arange(len(b)) + until_a[group_b]] = 3 * b.astype(np.int64) + 2 * last_b
        marked = written.take(pa.array(order))
        starts = np.frombuffer(marked.buffers()[1], np.int64)[: len(order) + 1] if len(order) else np.zeros(1, np.int64)
        text, ends = memoryview(marked.buffers()[2] or b""), starts[np.cumsum(self.n_a + self.n_b)].tolist()
        return [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str], bool]]:
    """Documents a slice at a time, and whether the slice ends its chunk."""
    ids, texts, size, in_chunk = [], [], 0, 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1]) + 10  # short texts fill a slice too
            if size >= SLICE_CHARS:
                in_chunk += size
                yield ids, texts, in_chunk >= CHUNK_CHARS
                ids, texts, size, in_chunk = [], [], 0, in_chunk % CHUNK_CHARS
    yield ids, texts, True


def _chunk(number: int, held: list[tuple[list[int | None], AlignedSlice]]) -> pa.RecordBatch:
    """One row for some slices: figures by document, their distinct pairs with documents, and where each document has them."""
    slices = [own for _, own in held]
    first = np.cumsum([0, *(len(ids) for ids, _ in held)])
    document = np.concatenate([own.links["document"].to_numpy() + i for own, i in zip(slices, first.tolist())])
    order = np.argsort(document, kind="stable")
    pairs, at, documents = np.unique(np.concatenate([own.links["pair"].to_numpy() for own in slices])[order], return_inverse=True, return_counts=True)
    times = np.concatenate([own.links["count_all"].to_numpy() for own in slices])[order]
    by_document = [np.concatenate([getattr(own, name) for own in slices]) for name in ("n_a", "n_b", "n_groups", "n_links")]
    checksums = [x for own in slices for x in own.checksums]
    n_pairs = np.bincount(document, minlength=int(first[-1]))
    columns = [[i for ids, _ in held for i in ids], *by_document, checksums, pairs, documents, n_pairs, at, times]
    names, kinds = zip(*(field.split() for field in _CHUNKS.split(", ")))
    arrow = {"array<long>": pa.int64(), "array<int>": pa.int32(), "array<string>": pa.string()}
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x).cast(arrow[kind])) for x, kind in zip(columns, kinds[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], list(names))


def align_chunks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align all texts and store them by chunk, with the documents that hold each of the chunk's pairs."""
    with open(byte_file, encoding="utf-8") as file:
        byte_json = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, held, number = _loaded(byte_json, piece_model), [], TaskContext.get().partitionId() << 32
        for ids, texts, last in _slices(batches):
            if ids:
                held.append((ids, AlignedSlice(texts, tokenizers)))
            if last and held:
                yield _chunk(number, held)
                held, number = [], number + 1

    return cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _CHUNKS))


def pair_counts(chunks: DataFrame) -> DataFrame:
    """Linked pairs of ids: pair, a, b, documents (that hold the pair) and best (no pair of a has more)."""
    rows = chunks.select(F.inline(F.arrays_zip("pairs", "documents")))
    counts = rows.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("documents"))
    counts = cut_lineage(counts.withColumn("a", F.shiftright("pair", 32).cast("int")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
    most = counts.groupBy(F.col("a").alias("of_a")).agg(F.max("documents").alias("most"))  # at most one row for each id of A
    return counts.join(most, F.col("a") == F.col("of_a")).select("pair", "a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _summed(chunk: pa.Table, totals: pa.Table) -> pa.Table:
    """Add up the links of each document of a chunk from the totals of the chunk's pairs."""
    row = {name: chunk.column(name).combine_chunks().flatten() for name in chunk.column_names if name != "chunk"}
    order = np.argsort(totals["pair"].to_numpy())  # pair_at counts the chunk's pairs in this order
    documents, best = (totals[name].to_numpy()[order].astype(np.int64) for name in ("documents", "best"))
    at, times = row["pair_at"].to_numpy(), row["times"].to_numpy().astype(np.int64)
    ends = np.append(0, np.cumsum(row["n_pairs"].to_numpy()))
    sums = [np.diff(np.append(0, np.cumsum(times * x[at]))[ends]) for x in (best, documents)]
    columns = [row[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [pa.array(x, pa.int64()) for x in sums] + [row["groups_sha256"]]
    return pa.table(columns, [field.split()[0] for field in _DOCUMENTS.split(", ")])


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every text.

    Returns doc_id, n_a and n_b (tokens), n_groups (of tokens that cover the same
    bytes), n_links (pairs of tokens that overlap), n_best (links whose pair is in
    as many documents as any of its A id), count_sum (documents of the links' pairs
    in the whole corpus, added up) and groups_sha256. Only doc_id and text are
    read. Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have no tokens. Repeated rows count as documents of their own; an empty
    table gives no rows.
    """
    chunks = align_chunks(docs, byte_file, piece_file)
    wanted = chunks.select(F.col("chunk").alias("of_chunk"), F.explode("pairs").alias("pair"))
    totals = wanted.join(pair_counts(chunks).select("pair", "documents", "best"), "pair")
    # A task holds one chunk with its totals at a time, however many chunks it gets.
    return chunks.drop("pairs", "documents").groupBy("chunk").cogroup(totals.groupBy("of_chunk")).applyInArrow(_summed, _DOCUMENTS)


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
