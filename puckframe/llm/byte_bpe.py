"""Byte-level BPE encoding with an index of where each pair occurs, and decoding.

New pieces of a batch are merged together: every mergeable pair is mapped to all
its positions, the lowest rank that occurs anywhere is applied to all its
positions from left to right, and the lists of the neighbouring pairs are
updated. Merges are read from a tokenizer file; nothing is trained.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.llm.pieces import encoded_texts
from puckframe.session import read_table

#: How byte-level tokenizers of this family split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
_SPLIT = regex.compile(SPLIT_PATTERN)
#: A space before more space or the end belongs to the space around it, so pieces aren't cut there.
_UNCUT_SPACE = re.compile(r" (?=\s|\Z)")
_CUT_SPACE = re.compile(r" (?!\s|\Z)")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str) -> None:
        stored = json.loads(tokenizer_json)
        letters, vocab = _byte_letters(), stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.first_ids = np.array([vocab[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        pairs = np.array([(a << 32) + b for a, b, _ in self.merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        return encoded_texts(texts, self._cut, self._encode_pieces, self.known)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _cut(self, text: str) -> list[str]:
        """Pieces that merge on their own: runs between single spaces, marked by a leading space."""
        if self.special_pattern and self.special_pattern.search(text):
            return [piece for part in self.special_pattern.split(text) for piece in ([part] if part in self.special else self._cut(part))]
        runs = _CUT_SPACE.split(text) if _UNCUT_SPACE.search(text) else text.split(" ")
        return [runs[0], *map(" ".__add__, runs[1:])]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        words = [[piece] if piece in self.special else _SPLIT.findall(piece) for piece in pieces]
        new = {word for own in words for word in own if word not in self.special}
        packed = dict(zip(new, self.merge([word.encode() for word in new]), strict=True))
        packed |= {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}
        for own in words:
            yield b"".join(map(packed.__getitem__, own))

    def merge(self, words: list[bytes]) -> Iterator[bytes]:
        """Packed ids of each word after all merges."""
        if not words:
            return
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1  # each word is closed by -1
        ids = np.full(ends[-1] + 1, -1, np.int64)
        ids[np.delete(np.arange(len(ids)), ends)] = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids))
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            """Enter the mergeable ones of these pairs into the index."""
            rank = self._ranks(left, right)
            found = np.flatnonzero(rank >= 0)
            if not len(found):
                return
            found = found[np.argsort(rank[found], kind="stable")]
            rank, at = rank[found], at[found]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
            for own, i, j in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if own not in places:
                    places[own] = []
                    heapq.heappush(active, own)
                places[own].append(at[i:j])

        note(np.arange(len(ids) - 1), ids[:-1], ids[1:])
        while active:
            now = heapq.heappop(active)
            left, right, merged = self.merges[now]
            at = np.unique(np.concatenate(places.pop(now)))
            at = at[(ids[at] == left) & (ids[after[at]] == right)]  # the others' neighbours took part in another merge
            if left == right:
                at = _without_overlap(at, after)
            gone = after[at]
            rest = after[gone]
            ids[at], ids[gone] = merged, -2
            after[at], before[rest] = rest, at
            prior = before[at]
            note(np.concatenate([prior, at]), np.concatenate([ids[prior], ids[at]]), np.concatenate([ids[at], ids[rest]]))
        kept = ids != -2
        sizes = np.cumsum(kept)[ends] - np.arange(1, len(words) + 1)
        packed = ids[ids >= 0].astype("<u4").tobytes()
        begin = 0
        for end in (4 * sizes).tolist():
            yield packed[begin:end]
            begin = end

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 if it never merges."""
        pairs = (left << 32) + right
        spot = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[spot] == pairs) & (left >= 0) & (right >= 0), self.pair_ranks[spot], -1)


def _without_overlap(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of one repeated id, those that merge when a word is read from the left."""
    taken, last = [], -1
    for i, j in zip(at.tolist(), after[at].tolist()):
        if i != last:
            taken.append(i)
            last = j
    return np.array(taken, np.int64)


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of whole texts: doc_id, token_ids (array<int>), decoded (the text that they give).

    A null text counts as empty and gets no ids. Only doc_id and text are read;
    repeated rows give repeated rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(tokenizer_json)
        for batch in batches:
            for part in _slices(batch):
                packed = [np.frombuffer(x, "<i4") for x in bpe.encode(part.column(1).fill_null("").to_pylist())]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in packed])])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(packed)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(map(bpe.decode, packed), pa.string())], ["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>, decoded string")


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; per document its number of ids and SHA-256 of ids and decoded text."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(1), batch.column(2)
            sizes = np.diff(ids.offsets.to_numpy())
            hashes = [hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes), pa.array(hashlib.sha256(t.as_py().encode()).hexdigest() for t in texts)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
