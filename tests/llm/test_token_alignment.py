"""Token alignment against a plain version, on texts that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from puckframe.llm import token_alignment

SPACES = [" ", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0 ", "\xa0  ", chr(0x3000) + "  ", chr(0x2003), " \n  "]
PARTS = ["word", "Haus", "don't", "naïve", "12", "3,50", "中文", "🙂", "<|endoftext|>", "<s>", "<0x41>", ");", "//", "ﬁ", "\x00", "\x1c", "á", "...", "Ж"]


@pytest.fixture(scope="module")
def files():
    pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = ["".join(x for _ in range(draw.randrange(30)) for x in (draw.choice(PARTS), draw.choice(SPACES))) for _ in range(400)]
    return [None, "", " ", "a", " a", "a ", "under▁score", "one two three", "one two three", "z" * 3000, *made]


def _plain(texts: list[str | None], files: list[str]) -> list[tuple]:
    """Encode whole texts and compare all pairs of tokens near each other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizers = token_alignment._loaded(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spans = []
        for own, size in zip(ids, (tokenizers.bytes_a, tokenizers.bytes_b)):
            if text and b"".join(size[i] for i in own) != (" " + text).encode():
                ids = [[], []]
            ends = [sum(len(size[i]) for i in own[: k + 1]) for k in range(len(own))]
            spans.append(list(zip([0, *ends], ends, own)))
        if not ids[0]:
            spans = [[], []]
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        both = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in own if begin < e <= end) for own in spans) for begin, end in zip([0, *both], both)]
        counts.update(set(links))
        found.append((len(ids[0]), len(ids[1]), len(both), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(na, nb, ng, len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), digest) for na, nb, ng, links, digest in found]


@pytest.mark.parametrize("slice_chars", [1_000_000, 400])
def test_alignment_matches_a_plain_version(spark, texts, files, monkeypatch, slice_chars):
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", slice_chars)
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 3 * slice_chars)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    found = {row.doc_id: tuple(row)[1:] for row in token_alignment.align_documents(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == _plain(texts, files)


def test_tables_without_tokens(spark, files):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert sorted(map(tuple, token_alignment.align_documents(docs, *files).collect()), key=str) == [(1, 0, 0, 0, 0, 0, 0, "")] * 2 + [(None, 0, 0, 0, 0, 0, 0, "")]
    assert token_alignment.align_documents(docs.limit(0), *files).collect() == []


def test_a_task_holds_one_chunk_at_a_time(spark, files, monkeypatch):
    # Made-up texts in many chunks: each group holds one of them, with just its own pairs.
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 100)
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 100)
    add_up = token_alignment._summed

    def checked(chunk, totals):
        assert chunk.num_rows == 1 and totals.num_rows == len(set(chunk["pair_at"][0].as_py()))
        return add_up(chunk, totals)

    monkeypatch.setattr(token_alignment, "_summed", checked)
    docs = spark.createDataFrame([(i, f"text {i} of some words " * 5) for i in range(60)], "doc_id long, text string").coalesce(1)
    assert token_alignment.align_documents(docs, *files).count() == 60


def test_a_worker_encodes_a_piece_once(files, monkeypatch):
    tokenizers = token_alignment.TokenizerPair(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    encoded, encode = [], tokenizers.encode
    monkeypatch.setattr(tokenizers, "encode", lambda pieces: encoded.extend(pieces) or encode(pieces))
    first, second = (token_alignment.AlignedSlice(texts, tokenizers).checksums for texts in (["one two", "two one two"], ["two one two", "", "one three"]))
    assert sorted(encoded) == ["one", "three", "two"] and second[:2] == [first[1], ""]
    # Without room for what it met, it starts afresh and finds the same.
    monkeypatch.setattr(token_alignment, "KEPT_BYTES", 0)
    assert token_alignment.AlignedSlice(["one two", "two one two"], tokenizers).checksums == first and len(encoded) == 5
